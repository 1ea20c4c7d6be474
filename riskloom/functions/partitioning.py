"""Partition sizing and lineage cuts for iterative (training) inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import checkpoint_dir

# Rows per partition for inputs that iterative fits scan many times.
TRAINING_ROWS_PER_PARTITION = 100_000


def size_partitions(df: DataFrame, rows_per_partition: int = TRAINING_ROWS_PER_PARTITION) -> DataFrame:
    """Re-split a frame into about one partition per ``rows_per_partition`` rows.

    Iterative fits run one small job per step; each task start costs more than
    it saves when partitions hold a few thousand rows, while large inputs still
    get one task per ``rows_per_partition`` rows.
    """
    n = df.count()
    want = max(1, -(-n // max(1, rows_per_partition)))
    have = df.rdd.getNumPartitions()
    if want < have:
        return df.coalesce(want)
    if want > have:
        return df.repartition(want)
    return df


# JVM learners (MLlib) gain from spreading even modest inputs over many tasks.
JVM_MIN_ROWS_PER_PARTITION = 4_000
JVM_MAX_ROWS_PER_PARTITION = 1_000_000
JVM_PARTITIONS = 16


def spread_for_jvm(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Partitions for MLlib fits: a few thousand to a million rows in each.

    Their number depends on the rows alone, because a forest draws its samples by
    partition: the same seed then gives the same forest on any cluster.
    """
    n = df.count()
    want = max(-(-n // JVM_MAX_ROWS_PER_PARTITION),
               min(-(-n // JVM_MIN_ROWS_PER_PARTITION), JVM_PARTITIONS), 1)
    have = df.rdd.getNumPartitions()
    if want == have:
        return df
    return df.coalesce(want) if want < have else df.repartition(want)


def materialize(spark: SparkSession, df: DataFrame,
                rows_per_partition: int = TRAINING_ROWS_PER_PARTITION,
                for_jvm: bool = False) -> DataFrame:
    """Cut the lineage of a training input and keep it cached in right-sized partitions.

    ``checkpoint()`` writes to the session's shared checkpoint folder, so a lost
    executor re-reads the rows instead of replaying the whole preparation.
    """
    checkpoint_dir(spark)
    cut = df.checkpoint(eager=True)
    sized = spread_for_jvm(spark, cut) if for_jvm else size_partitions(cut, rows_per_partition)
    return sized.cache()


# Rows in a part while copies are dropped: so few, or more to stay within the number of parts that a task can
# write straight to files instead of sorting whole rows in memory, but never more than the last number.
PART_ROWS = 50_000
DIRECT_PARTS = 200
MAX_PART_ROWS = 500_000


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key, in parts of a bounded number of rows; rows that share a key are copies of one record.

    Copies of rows with text are found by sorting whole rows.  They are dealt out by key first, so that
    a task sorts one part only, and not all that it has read.
    """
    n = df.count()
    parts = max(min(-(-n // PART_ROWS), DIRECT_PARTS), -(-n // MAX_PART_ROWS), 1)
    return df.repartition(parts, key).dropDuplicates([key])
