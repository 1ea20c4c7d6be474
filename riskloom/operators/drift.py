"""Compare the values that arrive with those a model learned from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.ranking import running_totals


def value_counts(df: DataFrame, values: dict[str, Column], by: list[str] | None = None) -> DataFrame:
    """Rows per ``by`` columns, feature and value; a NULL value stands for rows without one."""
    entries = F.array(*[F.struct(F.lit(name).alias("feature"), c.cast("double").alias("value"))
                        for name, c in values.items()])
    return df.select(*(by or []), F.inline(entries)).groupBy(*(by or []), "feature", "value") \
        .agg(F.count(F.lit(1)).alias("n"))


def _means(counts: DataFrame, by: list[str], name: str) -> DataFrame:
    return counts.groupBy(*by).agg(F.try_divide(F.sum(F.col("value") * F.col("n")), F.sum(
        F.when(F.col("value").isNotNull(), F.col("n")))).alias(name), F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("missing"))


def distribution_drift(live: DataFrame, reference: DataFrame, period: str) -> DataFrame:
    """Means, missing values and the Kolmogorov-Smirnov distance per period and feature.

    ``live`` and ``reference`` are counts from ``value_counts``, the first also by
    ``period``.  Between two neighbouring live values the live share stands still while the
    reference share can only grow, so the largest distance lies at a live value or just below
    one.  The reference is therefore looked up only there, by one running sum over both sets
    of values, and no pairs of values are formed.
    """
    present = live.where(F.col("value").isNotNull())
    known = reference.where(F.col("value").isNotNull()).select("feature", "value", "n")
    points = known.unionByName(present.select("feature", "value", F.lit(0).cast("long").alias("n"))) \
        .groupBy("feature", "value").agg(F.sum("n").alias("ref_n"))
    learned = running_totals(points, "value", ["ref_n"], descending=False, partition_by=["feature"])
    seen = running_totals(present, "value", ["n"], descending=False, partition_by=[period, "feature"])
    totals = known.groupBy("feature").agg(F.sum("n").alias("ref_total"))
    sizes = present.groupBy(F.col(period).alias("_period"), F.col("feature").alias("_feature")) \
        .agg(F.sum("n").alias("total"))
    at = seen.join(learned, ["feature", "value"]).join(totals, "feature") \
        .join(sizes, F.col(period).eqNullSafe(F.col("_period")) & (F.col("feature") == F.col("_feature")))
    live_share, ref_share = F.col("cum_n") / F.col("total"), F.col("cum_ref_n") / F.col("ref_total")
    below = (F.col("cum_n") - F.col("n")) / F.col("total") - (F.col("cum_ref_n") - F.col("ref_n")) / F.col("ref_total")
    distance = at.groupBy("_period", "_feature").agg(
        F.max(F.greatest(F.abs(live_share - ref_share), F.abs(below))).alias("ks"))
    rows = _means(live, [period, "feature"], "live_mean") \
        .join(_means(reference, ["feature"], "train_mean").select("feature", "train_mean"), "feature", "left")
    return rows.join(distance, F.col(period).eqNullSafe(F.col("_period")) & (F.col("feature") == F.col("_feature")),
                     "left").select(period, "feature", F.col("rows").alias("requests"), "missing", "live_mean",
                                    "train_mean", "ks")
