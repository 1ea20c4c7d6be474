"""Summaries of columns that can be stored and merged, so that old rows needn't be read again."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Size of a quantile sketch; the rank error is about 0.4% with it.
SKETCH_SIZE = 800
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def summarise(df: DataFrame, values: dict[str, Column], period: str) -> DataFrame:
    """One row per ``period`` and name in ``values``: rows, and count, sum, extremes and a quantile sketch of the values."""
    entries = F.array(*[F.struct(F.lit(name).alias("feature"), c.cast("double").alias("value")) for name, c in values.items()])
    value = F.nanvl("value", F.lit(None).cast("double"))
    return df.select(period, F.inline(entries)).groupBy(period, "feature").agg(
        F.count(F.lit(1)).alias("rows"), F.count(value).alias("count"), F.sum(value).alias("sum"),
        F.min(value).alias("min"), F.max(value).alias("max"), F.kll_sketch_agg_double(value, SKETCH_SIZE).alias("sketch"))


def add_periods(df: DataFrame, values: dict[str, Column], period: str, store: str) -> DataFrame:
    """Summarise the periods of ``df`` that the table at ``store`` lacks, append them to it, and return it.

    Rows of the periods that it has are filtered out first.  NULL is a period of its own.
    """
    spark = df.sparkSession
    try:
        known = [r[0] for r in spark.read.parquet(store).select(period).distinct().collect()]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        known = []
    missing = F.col(period).isNull() if None not in known else F.lit(False)
    new = df.where(missing | ~F.col(period).isin([p for p in known if p is not None]))
    summarise(new, values, period).write.mode("append").parquet(store)
    return spark.read.parquet(store)


def running_profile(summaries: DataFrame, period: str) -> DataFrame:
    """For each period and feature, the profile of all values up to then; a NULL period comes last.

    The quartiles are values of the data with a rank close to the true one; everything else is exact.
    """
    so_far = Window.partitionBy("feature").orderBy(F.col(period).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    merged = summaries.select(
        period, "feature", *[F.sum(c).over(so_far).alias(c) for c in ("rows", "count", "sum")],
        F.min("min").over(so_far).alias("min"), F.max("max").over(so_far).alias("max"),
        F.kll_merge_agg_double(F.when(F.col("count") > 0, F.col("sketch"))).over(so_far).alias("sketch"))
    return merged.select(period, "feature", "rows", "count", F.try_divide("sum", "count").alias("mean"), "min", "max", *[
        F.when(F.col("count") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(q))).alias(name) for name, q in QUARTILES.items()])
