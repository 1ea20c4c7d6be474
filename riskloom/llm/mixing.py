"""Mix sources to target weights by budgets for a tree of domains, languages and sources.

A total of tokens is handed down the tree.  At each node, children share the
budget in proportion to their weights.  A child can use no more than its tokens
in all allowed epochs; what it can't use goes to its siblings first, and only
what a whole family can't use had already gone to its parent's siblings, since
a node's limit is the sum of its leaves'.  Each leaf then takes whole epochs and a
prefix of one more, in an order drawn anew for each epoch from the seed.

Sharing at a node is a running sum over its children in the order in which they
reach their limits, so any number of leaves is budgeted by joins and windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.exact_dedup import WHITE_SPACE_RUN
from riskloom.session import checkpoint_dir
from riskloom.sources.tables import read_table

LEVELS = ("domain", "lang", "source")
# An epoch's order is cut into 2**BUCKET_BITS parts; only the part in which a leaf's prefix ends
# matters in detail.
BUCKET_BITS = 12

# Target weights of domains; languages and sources within them weigh the same.
DOMAIN_WEIGHTS = {"crawl": 0.3, "reference": 0.4, "community": 0.3}
# Domain of a source by its number; the rest is crawled text.
REFERENCE_SOURCES = range(1, 8)
COMMUNITY_SOURCES = range(8, 14)

TOTAL_SHARE = 0.8
MAX_EPOCHS = 2
SEED = 20_240_501


def domain_of(source: Column) -> Column:
    """Domain of a source named by a number, such as ``src12``."""
    number = F.regexp_extract(source, r"([0-9]+)$", 1).try_cast("int")
    return (F.when(number.isin(*REFERENCE_SOURCES), "reference")
            .when(number.isin(*COMMUNITY_SOURCES), "community").otherwise("crawl"))


def word_count(text: Column) -> Column:
    """Words between white space; the size by which budgets are kept."""
    spaced = F.concat(F.lit(" "), F.coalesce(text.cast("string"), F.lit("")))
    return F.regexp_count(spaced, F.lit(WHITE_SPACE_RUN + r"[^\x20\x09-\x0D]")).cast("bigint")


def share_budgets(leaves: DataFrame, levels: Sequence[str], total: int,
                  weights: DataFrame | None = None) -> DataFrame:
    """Add ``budget`` to ``leaves``, which have a ``limit`` each.

    ``weights`` has a column for each level and ``weight``; a row with nulls below
    some level weighs that inner node.  Nodes without a row weigh 1.
    """
    nodes = None
    for depth in range(1, len(levels) + 1):
        path, parent = list(levels[:depth]), list(levels[:depth - 1])
        children = leaves.groupBy(*path).agg(F.sum("limit").alias("limit"))
        if weights is not None:
            own = weights.where(F.col(path[-1]).isNotNull())
            for below in levels[depth:]:
                own = own.where(F.col(below).isNull())
            children = children.join(own.groupBy(*path).agg(F.max("weight").alias("weight")), path, "left")
            children = children.withColumn("weight", F.coalesce("weight", F.lit(1.0)))
        else:
            children = children.withColumn("weight", F.lit(1.0))
        children = children.join(nodes, parent) if nodes else children.withColumn("budget", F.lit(float(total)))
        # In the order in which children fill up, the level at which the rest share what is left
        # rises while they do and falls afterwards: its peak is the level for all.
        full_at = F.when(F.col("weight") > 0, F.col("limit") / F.col("weight")).otherwise(F.lit(float("inf")))
        order = Window.partitionBy(*parent).orderBy("full_at", *path)
        before = order.rowsBetween(Window.unboundedPreceding, -1)
        after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        left = F.col("budget") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
        level = F.try_divide(left, F.sum("weight").over(after))
        nodes = (children.withColumn("full_at", full_at).withColumn("level", level)
                 .withColumn("level", F.max("level").over(Window.partitionBy(*parent)))
                 .withColumn("budget", F.when(F.col("weight") > 0, F.least(
                     "limit", F.greatest(F.lit(0.0), F.col("weight") * F.col("level")))).otherwise(0.0))
                 .select(*path, "budget"))
    return leaves.join(nodes, list(levels))


def mix(df: DataFrame, total_share: float = TOTAL_SHARE, max_epochs: int = MAX_EPOCHS, seed: int = SEED,
        weights: DataFrame | None = None, levels: Sequence[str] = LEVELS, key: str = "doc_id",
        tokens: str = "n_tokens") -> DataFrame:
    """Rows to train on: ``key``, ``levels``, ``tokens`` and ``epoch`` (from 1).

    The total is ``total_share`` of all tokens.  A leaf takes documents in the
    seeded order until its budget is reached; the one that crosses it is in.  A
    null level is a value of its own, written as an empty string.  Rows without
    tokens cost nothing and come with the prefix.  Equal rows count each.
    """
    checkpoint_dir(df.sparkSession)
    levelled = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in levels]
    rows = df.select(F.col(key).alias("key"), *levelled, F.coalesce(tokens, F.lit(0)).cast("bigint").alias("n"))
    leaf = list(levels)
    sizes = rows.groupBy(*leaf).agg(F.sum("n").alias("size")).checkpoint()
    total = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    budgets = share_budgets(sizes.withColumn("limit", F.col("size") * float(max_epochs)), levels,
                            int(total * total_share), weights)
    whole = F.when(F.col("size") > 0, F.floor(F.col("budget") / F.col("size"))).otherwise(F.lit(1)).cast("int")
    budgets = budgets.select(*leaf, whole.alias("whole"),
                             (F.col("budget") - whole * F.col("size")).alias("rest")).checkpoint()

    # A place in the last epoch's order, and the tokens of the parts of the order before it.
    drawn = rows.join(budgets, leaf).withColumn("draw", F.xxhash64(F.lit(seed), F.col("whole"), "key", "n"))
    drawn = drawn.withColumn("part", F.shiftright("draw", 64 - BUCKET_BITS))
    parts = drawn.groupBy(*leaf, "part").agg(F.sum("n").alias("in_part"))
    earlier = Window.partitionBy(*leaf).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*leaf, "part", F.coalesce(F.sum("in_part").over(earlier), F.lit(0)).alias("earlier"))
    inside = Window.partitionBy(*leaf, "part").orderBy("draw", "key").rowsBetween(Window.unboundedPreceding, -1)
    placed = drawn.join(parts, [*leaf, "part"]).withColumn(
        "before", F.col("earlier") + F.coalesce(F.sum("n").over(inside), F.lit(0)))
    epochs = F.col("whole") + (F.col("before") < F.col("rest")).cast("int")
    return (placed.withColumn("epochs", epochs).where("epochs > 0")
            .select(F.col("key").alias(key), *leaf, F.col("n").alias(tokens),
                    F.explode(F.sequence(F.lit(1), F.col("epochs"))).alias("epoch")))


def domain_weights(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(d, None, None, w) for d, w in DOMAIN_WEIGHTS.items()],
                                 "domain string, lang string, source string, weight double")


def with_tree(docs: DataFrame) -> DataFrame:
    """Documents with the columns by which they are mixed."""
    return docs.withColumn("domain", domain_of(F.col("source"))).withColumn("n_tokens", word_count(F.col("text")))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the training mix, once for each epoch in which they are read."""
    return mix(with_tree(read_table(spark, folder, "documents")), weights=domain_weights(spark))
