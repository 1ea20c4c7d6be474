"""Splitting and rebalancing: seeded hold-outs, stratified folds, class weights.

Draws come from a hash of (seed, row key), never from ``rand()``, so the
same seed gives the same assignment whatever the partitioning.  Exact
counts come from a global rank in hash order, computed with bucketed
windows (see ``riskloom.functions.ranking``), so no single task sorts the
whole table.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import fraction_parts
from riskloom.functions.ranking import bucketed_row_number, hash_bucket, seeded_hash, sorted_positions


def _hash_rank(df: DataFrame, key: str, seed: int, partition_by: list[str] | None = None,
               name: str = "_rank") -> DataFrame:
    h = seeded_hash(seed, F.col(key))
    d = df.withColumn("_h", h)
    out = bucketed_row_number(d, hash_bucket(F.col("_h")), [F.col("_h"), F.col(key)],
                              partition_by, name)
    return out.drop("_h")


def split_random(df: DataFrame, key: str, test_size: float = 0.2, seed: int = 42,
                 out: str = "split") -> DataFrame:
    """Mark exactly ceil(test_size·n) rows 'test' (lowest seeded hash), the rest 'train'."""
    num, den = fraction_parts(test_size)
    n = df.count()
    n_test = -(-n * num // den)
    ranked = _hash_rank(df, key, seed)
    return ranked.withColumn(out, F.when(F.col("_rank") <= n_test, F.lit("test"))
                             .otherwise(F.lit("train"))).drop("_rank")


def stratified_test_counts(class_counts: dict, test_size: float) -> dict:
    """Per-class test counts: floor(f·n_c), plus one for the largest remainders.

    The total is ceil(f·n) and each class stays within one row of f·n_c.
    """
    num, den = fraction_parts(test_size)
    n = sum(class_counts.values())
    target = -(-n * num // den)
    base = {c: (k * num) // den for c, k in class_counts.items()}
    rem = {c: (k * num) % den for c, k in class_counts.items()}
    extra = target - sum(base.values())
    order = sorted((c for c in class_counts if rem[c] > 0),
                   key=lambda c: (-rem[c], str(c)))
    for c in order[:extra]:
        base[c] += 1
    return base


def split_stratified(df: DataFrame, key: str, label: str, test_size: float = 0.2,
                     seed: int = 42, out: str = "split") -> DataFrame:
    """Hold-out that keeps class shares: per class the lowest-hash rows are 'test'."""
    counts = {r[label]: r["count"] for r in df.groupBy(label).count().collect()}
    quota = stratified_test_counts(counts, test_size)
    q = df.sparkSession.createDataFrame([(k, v) for k, v in quota.items()],
                                        f"{label} {df.schema[label].dataType.simpleString()}, "
                                        "_quota bigint")
    ranked = _hash_rank(df, key, seed, partition_by=[label])
    # One row per class: a bounded broadcast.
    joined = ranked.join(F.broadcast(q), ranked[label].eqNullSafe(q[label]), "left") \
        .drop(q[label])
    return joined.withColumn(out, F.when(F.col("_rank") <= F.col("_quota"), F.lit("test"))
                             .otherwise(F.lit("train"))).drop("_rank", "_quota")


def stratified_kfold(df: DataFrame, key: str, label: str, k: int = 5, seed: int = 42,
                     out: str = "fold", shuffle: bool = True) -> DataFrame:
    """Fold 0..k−1 per row, with equal class shares in every fold.

    Shuffled folds deal out each class in seeded hash order.  Otherwise a class is cut, in
    the order of ``key``, into k consecutive blocks, the first ones a row longer if need be.
    """
    if not shuffle:
        placed = sorted_positions(df, [F.col(key)], [label], "_rank")
        sizes = placed.groupBy(F.col(label).alias("_class")).agg(F.max("_rank").alias("_size"))
        short, longer = F.floor(F.col("_size") / k), F.col("_size") % k
        behind = F.col("_rank") - 1 - longer * (short + 1)
        fold = F.when(behind < 0, F.floor((F.col("_rank") - 1) / (short + 1))).otherwise(longer + F.floor(behind / short))
        # One row per class: a bounded table.
        return placed.join(F.broadcast(sizes), F.col(label).eqNullSafe(F.col("_class"))) \
            .withColumn(out, fold.cast("int")).drop("_rank", "_class", "_size")
    ranked = _hash_rank(df, key, seed, partition_by=[label])
    return ranked.withColumn(out, ((F.col("_rank") - 1) % k).cast("int")).drop("_rank")


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """Balanced weight n / (classes · n_class) per class and the positive-class weight n₀/n₁."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_class"))
    # One row per class: the totals are tiny and computed in one more pass.
    tot = counts.agg(F.sum("n_class").alias("n"), F.count(F.lit(1)).alias("m"),
                     F.sum(F.when(F.col(label) == 0, F.col("n_class"))).alias("n0"),
                     F.sum(F.when(F.col(label) == 1, F.col("n_class"))).alias("n1")).collect()[0]
    n, m = tot["n"] or 0, tot["m"] or 0
    n0, n1 = tot["n0"] or 0, tot["n1"]
    pos = (n0 / n1) if n1 else None
    return counts.select(label, F.col("n_class").cast("long"),
                         (F.lit(float(n)) / (F.lit(float(m)) * F.col("n_class"))).alias("weight"),
                         F.lit(pos).cast("double").alias("pos_weight"))


def union_splits(*parts: DataFrame) -> DataFrame:
    """Stack the parts again by column name, keeping duplicates."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def smote(df: DataFrame, key: str, label: str, features: list[str], k: int = 5, seed: int = 42,
          exact: bool = True, **knn_options) -> DataFrame:
    """Grow the minority class to the majority count with synthetic rows (Chawla et al., 2002).

    Each synthetic row is x + u·(y − x) for a minority row x, u in [0, 1) and
    y one of x's k nearest minority rows.  Bases are spread evenly: every
    distinct minority row gets ⌊S/m⌋ synthetic rows and the first S mod m in
    seeded hash order one more.  Neighbour choice and u are seeded hashes of
    (seed, key, draw number), so reruns give the same rows.  Input rows are
    kept unchanged with ``synthetic`` false; synthetic rows have a NULL key.
    """
    from riskloom.operators.neighbors import knn

    counts = {r[label]: r["count"] for r in df.groupBy(label).count().collect()}
    out = df.withColumn("synthetic", F.lit(False))
    if len(counts) < 2:
        return out
    ones = counts.get(1)
    minority = min(counts, key=lambda c: (counts[c], 0 if c == 1 else 1))
    majority = max(counts.values())
    need = majority - counts[minority]
    if ones is not None and counts[minority] == ones:
        minority = 1
    if need <= 0:
        return out
    mins = df.where(F.col(label) == minority).dropDuplicates([key]) \
        .select(key, F.array(*[F.col(f).cast("double") for f in features]).alias("vec")).cache()
    m = mins.count()
    per, extra = divmod(need, m)
    ranked = _hash_rank(mins, key, seed)
    bases = ranked.withColumn("copies", F.lit(per) + F.when(F.col("_rank") <= extra, 1)
                              .otherwise(0)).where(F.col("copies") > 0)
    nn = knn(mins, key, "vec", k, exact=exact, seed=seed, queries=bases, **knn_options)
    nbrs = nn.join(mins.select(F.col(key).alias("n"), F.col("vec").alias("nvec")), "n") \
        .groupBy("q").agg(F.array_sort(F.collect_list(F.struct("rank", "nvec"))).alias("nbrs"))
    draws = bases.join(nbrs, bases[key] == nbrs["q"], "left") \
        .select(key, "vec", F.coalesce("nbrs", F.array().cast(nbrs.schema["nbrs"].dataType))
                .alias("nbrs"), F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("j"))
    pick_h = seeded_hash(seed + 1, F.col(key), F.col("j"))
    u_h = seeded_hash(seed + 2, F.col(key), F.col("j"))
    u = u_h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)
    n_nb = F.size("nbrs")
    y = F.when(n_nb > 0, F.element_at("nbrs", (F.pmod(pick_h, n_nb) + 1).cast("int"))["nvec"]) \
        .otherwise(F.col("vec"))
    synth = draws.withColumn("_y", y).withColumn("_u", u).withColumn(
        "_s", F.zip_with("vec", "_y", lambda a, b: a + F.col("_u") * (b - a)))
    synth_rows = synth.select(
        F.lit(None).cast(df.schema[key].dataType).alias(key),
        F.lit(minority).cast(df.schema[label].dataType).alias(label),
        *[F.col("_s")[i].alias(f) for i, f in enumerate(features)],
        F.lit(True).alias("synthetic"))
    return out.unionByName(synth_rows, allowMissingColumns=True)
