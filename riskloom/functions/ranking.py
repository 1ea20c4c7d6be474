"""Exact global ranks and running totals without a single-task window.

A window with no PARTITION BY (or one partitioned only by a binary label)
runs in one task.  These helpers sort over many tasks, or split the ordering
key into monotone buckets, total each part, turn the totals (a small table, one
row per part) into offsets, and run the window inside each part only.  The
result equals the global window, but the work is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import checkpoint_dir

# Number of hash buckets used for hash-ordered ranks: 2**HASH_BUCKET_BITS.
HASH_BUCKET_BITS = 12


def seeded_hash(seed: int, *cols: str | Column) -> Column:
    """Deterministic 64-bit draw from seed and row key, independent of partitioning."""
    return F.xxhash64(F.lit(int(seed)), *cols)


def hash_bucket(h: Column, bits: int = HASH_BUCKET_BITS) -> Column:
    """Monotone bucket of a signed 64-bit hash (its top ``bits`` bits)."""
    return F.shiftright(h, 64 - bits)


def _with_offsets(df: DataFrame, offsets: DataFrame, keys: list[str]) -> DataFrame:
    """Add the other columns of ``offsets`` by ``keys``, in which NULL equals NULL."""
    right = offsets.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys]
    return df.join(right, same, "inner").drop(*[f"_right_{k}" for k in keys])


def bucketed_row_number(df: DataFrame, bucket: Column, order: list[Column],
                        partition_by: list[str] | None = None,
                        name: str = "row_number") -> DataFrame:
    """1-based row number within ``partition_by`` following ``order``.

    ``bucket`` must be nondecreasing along ``order``.  Rows tied in ``order``
    are numbered in an unspecified but valid order.
    """
    parts = list(partition_by or [])
    d = df.withColumn("_bucket", bucket)
    offsets = (d.groupBy(*parts, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset", F.coalesce(
                   F.sum("_n").over(Window.partitionBy(*parts).orderBy("_bucket")
                                    .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
               .drop("_n"))
    w = Window.partitionBy(*parts, "_bucket").orderBy(*order)
    return (_with_offsets(d, offsets, parts + ["_bucket"])
            .withColumn(name, F.row_number().over(w) + F.col("_offset"))
            .drop("_bucket", "_offset"))


def sorted_positions(df: DataFrame, order: list[Column], partition_by: list[str] | None = None,
                     name: str = "position") -> DataFrame:
    """1-based position along ``order``, within ``partition_by`` if given.

    All rows are sorted once over as many tasks as the data needs.  A task may begin
    in the middle of a partition, so a hot one, or many rows of one time, spread as
    long as ``order`` ends with a key.  The sorted rows are checkpointed, because
    their places follow from where tasks begin.
    """
    checkpoint_dir(df.sparkSession)
    parts = list(partition_by or [])
    # The number of the task is in the upper bits, the row's place in the task in the lower 33.
    placed = df.orderBy(*parts, *order).withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    placed = placed.withColumns({"_task": F.shiftright("_id", 33), "_place": F.col("_id").bitwiseAND((1 << 33) - 1)})
    earlier = Window.partitionBy(*parts).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy(*parts, "_task").agg(F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_first"))
               .select(*parts, "_task", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1)
                       .alias("_offset")))
    return (_with_offsets(placed, offsets, parts + ["_task"])
            .withColumn(name, F.col("_place") + F.col("_offset")).drop("_id", "_task", "_place", "_offset"))


def running_totals(df: DataFrame, order_col: str, value_cols: list[str], descending: bool = True,
                   partition_by: list[str] | None = None) -> DataFrame:
    """Add ``cum_<v>``: inclusive running sums of ``value_cols`` along ``order_col``.

    ``df`` should hold one row per distinct ``order_col`` (per partition); ties would be
    summed in an unspecified order.  The rows are read once, sorted over as many tasks as
    they need, and checkpointed.  Each task's totals become the offsets of the later ones.
    """
    checkpoint_dir(df.sparkSession)
    parts = list(partition_by or [])
    key = F.col(order_col).desc() if descending else F.col(order_col).asc()
    placed = df.orderBy(*parts, key).withColumn("_task", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy(*parts).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy(*parts, "_task").agg(*[F.sum(v).alias(f"_t_{v}") for v in value_cols]).select(
        *parts, "_task", *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}") for v in value_cols])
    inside = Window.partitionBy(*parts, "_task").orderBy(key).rowsBetween(Window.unboundedPreceding, 0)
    out = _with_offsets(placed, offsets, parts + ["_task"])
    return out.withColumns({f"cum_{v}": F.sum(v).over(inside) + F.col(f"_o_{v}") for v in value_cols}) \
        .drop("_task", *[f"_o_{v}" for v in value_cols])
