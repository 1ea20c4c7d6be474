"""Spread the smallest value over groups of linked nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.session import checkpoint_dir


def smallest_reachable(links: DataFrame, values: DataFrame, node: str, value: str) -> DataFrame:
    """``values`` with ``value`` replaced by the smallest one that ``node`` reaches over ``links``.

    ``links`` has columns ``src`` and ``dst``; direction doesn't matter.  ``values``
    has one row for each node.  Each step takes the smallest group label among a
    node's neighbours and then that label's own label, so the number of steps grows
    with the logarithm of a chain's length.  Only linked nodes take part, and each
    step is cut off in the session's checkpoint folder.
    """
    checkpoint_dir(links.sparkSession)
    both = links.select("src", "dst").union(links.select(F.col("dst"), F.col("src"))).checkpoint()
    if both.isEmpty():
        return values
    labels = both.groupBy(F.col("src").alias("n")).agg(F.least(F.col("n"), F.min("dst")).alias("label")).checkpoint()
    while True:
        near = (both.join(labels.withColumnRenamed("n", "dst"), "dst")
                .groupBy(F.col("src").alias("n")).agg(F.min("label").alias("near")))
        lower = labels.join(near, "n").select("n", "label", F.least("label", "near").alias("next"))
        jump = labels.select(F.col("n").alias("next"), F.col("label").alias("further"))
        moved = lower.join(jump, "next").select(
            "n", F.least("next", "further").alias("label"), (F.least("next", "further") < F.col("label")).alias("moved")
        ).checkpoint()
        labels = moved.select("n", "label")
        if moved.where("moved").isEmpty():
            break
    smallest = (labels.join(values.select(F.col(node).alias("n"), value), "n")
                .groupBy("label").agg(F.min(value).alias("smallest")))
    linked = labels.join(smallest, "label").select(F.col("n").alias(node), "smallest")
    return values.join(linked, node, "left").select(node, F.coalesce("smallest", value).alias(value))
