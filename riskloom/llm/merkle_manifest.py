"""Fingerprint a table with a Merkle tree, and prove each row's place in it.

Every row is a leaf.  The leaves of a group form a tree, and the groups' roots form
the tree above them.  Trees are cut into superblocks of a few thousand consecutive
nodes.  On the way up, each superblock is reduced to one node, and those nodes are
dealt into superblocks in turn.  On the way down, the members of a superblock meet
the nodes outside it that their proofs need: one cogrouped task finishes the local
reduction, joins the two parts of each proof and folds it.  No task holds more than
one superblock, whatever the size of a group.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.ranking import sorted_positions
from riskloom.session import checkpoint_dir, scratch_path
from riskloom.sources.tables import read_table

# Consecutive nodes that have one parent.
RUN = 2
# Levels that a superblock spans; it holds RUN ** LEVELS nodes.
LEVELS = 12

# Trees up to this number are counted in a table that every worker gets.
FEW_TREES = 100_000

# One in so many documents is changed to show that a change is found.
TAMPERED = 7

# ``steps`` holds, for each level, the digests before and after the node in its run.
STEPS = "tree string, place bigint, digest string, subroot string, steps array<string>"


def leaf_digest(*values: Column) -> Column:
    """Digest of a row: each value with its length in bytes, so that no two rows read alike."""
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
             for v in (value.cast("string") for value in values)]
    return F.sha2(F.concat(*parts), 256)


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _reduce(nodes: list[str], count: int, height: int) -> list[list[str]]:
    """A superblock's levels from its members up to its root; its tree has ``count`` nodes like the members."""
    levels = [nodes]
    while (len(levels) <= height) if count > RUN ** height else (len(levels[-1]) > 1):
        levels.append([_hash("".join(levels[-1][i:i + RUN])) for i in range(0, len(levels[-1]), RUN)])
    return levels


def _steps(levels: list[list[str]], place: int) -> list[str]:
    """What stands before and after a member in its run, then before and after each of its parents."""
    steps = []
    for level in levels[:-1]:
        first = place - place % RUN
        steps += ["".join(level[first:place]), "".join(level[place + 1:first + RUN])]
        place //= RUN
    return steps


def _fold(node: str, steps: list[str]) -> str:
    for before, after in zip(steps[::2], steps[1::2]):
        node = _hash(before + node + after)
    return node


def _parent(height: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def reduce(members: pd.DataFrame) -> pd.DataFrame:
        members = members.sort_values("place")
        first, size = members.iloc[:1], RUN ** height
        root = _reduce(members["digest"].tolist(), int(first["nodes"].iloc[0]), height)[-1][0]
        return first[["tree"]].assign(place=first["place"] // size, digest=root, nodes=-(-first["nodes"] // size))
    return reduce


def _with_steps(members: pd.DataFrame, steps: list[list[str]]) -> pd.DataFrame:
    return members[["tree", "place", "digest"]].assign(steps=steps)


def _checked(members: pd.DataFrame, steps: list[list[str]]) -> pd.DataFrame:
    return members[["row", "digest"]].assign(
        proof=[_hash("".join(own)) for own in steps],
        folded=[_fold(node, own) for node, own in zip(members["claimed"], steps)])


def _superblock(height: int) -> Column:
    return F.floor(F.col("place") / RUN ** height).alias("superblock")


def _climb(nodes: DataFrame, height: int) -> list[DataFrame]:
    """``nodes`` and the tables above it; the last one has a single node for each tree."""
    sizes = nodes.groupBy("tree").agg(F.count(F.lit(1)).alias("nodes")).checkpoint()
    most = sizes.agg(F.max("nodes")).first()[0] or 1
    tables = [nodes.join(F.broadcast(sizes) if sizes.count() <= FEW_TREES else sizes, "tree")]
    while most > 1 or len(tables) == 1:
        tables.append(tables[-1].groupBy("tree", _superblock(height)).applyInPandas(
            _parent(height), "tree string, place bigint, digest string, nodes bigint").checkpoint())
        most = -(-most // RUN ** height)
    return tables


def _descend(tables: list[DataFrame], top: DataFrame, height: int, schema: str,
             finish: Callable[[pd.DataFrame, list[list[str]]], pd.DataFrame]) -> DataFrame:
    """What ``finish`` makes of the lowest nodes and their steps; ``top`` has the steps of each tree's root."""
    def exchange(last: Callable[[pd.DataFrame, list[list[str]]], pd.DataFrame]):
        def join(members: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
            members = members.sort_values("place")
            levels = _reduce(members["digest"].tolist(), int(members["nodes"].iloc[0]), height)
            above = list(outer["steps"].iloc[0])
            made = last(members, [_steps(levels, i) + above for i in range(len(members))])
            return made.assign(subroot=outer["subroot"].iloc[0])
        return join

    for i in range(len(tables) - 2, -1, -1):
        inside, outer = tables[i].groupBy("tree", _superblock(height)), top.groupBy("tree", "place")
        if i:
            top = inside.cogroup(outer).applyInPandas(exchange(_with_steps), STEPS).checkpoint()
        else:
            top = inside.cogroup(outer).applyInPandas(exchange(finish), schema)
    return top


def _placed(nodes: DataFrame, order: list[Column]) -> DataFrame:
    """Places from 0 within each tree."""
    return sorted_positions(nodes, order, ["tree"], "place").withColumn("place", F.col("place") - 1)


def prove_rows(df: DataFrame, key: str, group: str, leaf: str, claimed: str, levels: int = LEVELS) -> DataFrame:
    """``key``, ``leaf``, ``subroot``, ``root``, ``proof_sha256``, ``folded_root`` and ``verified`` of every row.

    The column ``leaf`` has each row's digest, and ``claimed`` the digest to be checked.
    With the true nodes beside it, the claim is folded up to ``folded_root``, which equals
    ``root`` only if the claim is true.  Rows of a ``group`` are ordered by ``key``, null
    first, and equal keys by their digests.  A null group is one of its own and comes
    before all others.  A table without rows gives none.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    # Digests are written first, so that the sort reads them and not the rows.
    path = scratch_path(spark, f"merkle-{uuid.uuid4().hex}")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    written = df.select(tree.alias("tree"), F.col(key).alias("row"), F.col(leaf).alias("digest"),
                        F.col(claimed).alias("claimed"))
    written.write.parquet(path)
    leaves = spark.read.schema(written.schema).parquet(path)
    tables = _climb(_placed(leaves, [F.col("row").asc_nulls_first(), F.col("digest")]), levels)

    subroots = tables[-1].select(F.lit("").alias("tree"), F.col("tree").alias("row"), "digest",
                                 F.col("digest").alias("claimed"))
    upper = _climb(_placed(subroots, [F.col("row")]), levels)
    root = upper[-1].select("digest").first()
    summit = upper[-1].select("tree", "place", F.col("digest").alias("subroot"),
                              F.array().cast("array<string>").alias("steps"))
    tops = _descend(upper, summit, levels, "row string, digest string, subroot string, steps array<string>",
                    lambda nodes, steps: nodes[["row", "digest"]].assign(steps=steps))
    tops = tops.select(F.col("row").alias("tree"), F.lit(0).cast("bigint").alias("place"),
                       F.col("digest").alias("subroot"), "steps").checkpoint()

    kind = df.schema[key].dataType.simpleString()
    proven = _descend(tables, tops, levels, f"row {kind}, digest string, proof string, folded string, subroot string",
                      _checked)
    root = F.lit(root["digest"] if root else None).cast("string")
    return proven.select(F.col("row").alias(key), F.col("digest").alias("leaf"), "subroot", root.alias("root"),
                         F.col("proof").alias("proof_sha256"), F.col("folded").alias("folded_root"),
                         (F.col("folded") == root).alias("verified"))


def document_manifest(spark: SparkSession, folder: str, levels: int = LEVELS) -> DataFrame:
    """Merkle proof of every document, one tree per language; a seventh of them is checked with a wrong length."""
    docs = read_table(spark, folder, "documents")
    # A wider type, so that the largest length can be raised as well.
    length = F.col("n_chars").cast("decimal(20,0)")
    before, text = [F.col(c) for c in ("doc_id", "source", "lang")], F.col("text")
    changed = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % TAMPERED == 0
    leaf = leaf_digest(*before, length, text)
    claimed = F.when(changed & length.isNotNull(), leaf_digest(*before, length + 1, text)).otherwise(F.col("leaf"))
    return prove_rows(docs.withColumn("leaf", leaf).withColumn("claimed", claimed), "doc_id", "lang", "leaf", "claimed",
                      levels)
