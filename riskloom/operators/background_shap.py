"""Attributions of a tree ensemble against background rows.

The worth of a set of features is the ensemble's mean output over the background when
those features take the explained row's values and the others keep the background
row's.  A leaf is then reached if every feature on its path passes the splits in the
row that it is taken from.  So all that matters of a row is its pattern: which of the
path's features pass.  One pass over the background counts the patterns at each leaf.
From the counts follows a table with the Shapley values of every pattern an explained
row can have there, and explaining a row is looking up one entry for each leaf.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.explain import leaf_paths

# A leaf's table has an entry for each pattern of its path, so paths may hold this many features.
MOST_PATH_FEATURES = 10


@dataclass
class Leaf:
    """A leaf's weighted value and, for each feature on its path, the interval (low, high] that passes."""

    value: float
    features: list[int]
    low: list[float]
    high: list[float]

    def patterns(self, x: np.ndarray) -> np.ndarray:
        """For each row, a number whose bits tell which features pass; a missing value goes right."""
        found = np.zeros(len(x), np.int64)
        for bit, (feature, low, high) in enumerate(zip(self.features, self.low, self.high)):
            column = x[:, feature]
            passes = ~(column <= low)
            if np.isfinite(high):
                passes &= column <= high
            found |= passes.astype(np.int64) << bit
        return found


def ensemble_leaves(trees: list[list[dict]], weights: list[float]) -> list[Leaf]:
    """Leaves of all trees, their values multiplied by the tree's weight."""
    leaves = []
    for nodes, weight in zip(trees, weights):
        for path in leaf_paths(nodes):
            names = list(path["feats"])
            if len(names) > MOST_PATH_FEATURES:
                raise ValueError(f"a path has {len(names)} features; {MOST_PATH_FEATURES} are possible")
            bounds = [path["feats"][name] for name in names]
            leaves.append(Leaf(weight * path["value"], names, [b[0] for b in bounds], [b[1] for b in bounds]))
    return leaves


def pattern_table(leaf: Leaf, patterns: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Shapley values of the leaf's features, one row for each pattern of an explained row.

    ``shares`` tells how much of the background has each of ``patterns``.
    """
    size = len(leaf.features)
    bits = np.arange(size)
    own = np.arange(1 << size)[:, None]
    only_own, only_other = own & ~patterns, patterns & ~own
    p, q = (((x[..., None] >> bits) & 1).sum(axis=-1) for x in (only_own, only_other))
    reached = shares * ((own | patterns) == (1 << size) - 1)
    # Weights of the orders in which all of p come before, or after, a member and all of q.
    gain = np.array([[factorial(max(i - 1, 0)) * factorial(j) / factorial(i + j) for j in range(size + 1)] for i in range(size + 1)])
    up, down = reached * gain[p, q], reached * gain[q, p]
    return leaf.value * np.stack([(up * (only_own >> b & 1) - down * (only_other >> b & 1)).sum(axis=1) for b in bits], axis=1)


def _rows(pdf: pd.DataFrame, features: list[str]) -> np.ndarray:
    return pdf[features].to_numpy(dtype="float64", na_value=np.nan)


def background_tables(background: DataFrame, features: list[str], leaves: list[Leaf]) -> tuple[list[np.ndarray], float]:
    """The pattern table of each leaf, and the ensemble's mean output over the background."""
    spark = background.sparkSession
    sent = spark.sparkContext.broadcast(leaves)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = [np.zeros(1 << len(leaf.features), np.int64) for leaf in sent.value]
        for pdf in batches:
            x = _rows(pdf, features)
            for leaf, total in zip(sent.value, totals):
                total += np.bincount(leaf.patterns(x), minlength=len(total))
        for number, total in enumerate(totals):
            some = np.flatnonzero(total)
            yield pd.DataFrame({"leaf": number, "pattern": some, "n": total[some]})

    def tabulate(counts: pd.DataFrame) -> pd.DataFrame:
        leaf = sent.value[counts["leaf"].iloc[0]]
        patterns, shares = counts["pattern"].to_numpy(), (counts["n"] / counts["n"].sum()).to_numpy()
        mean = leaf.value * shares[patterns == (1 << len(leaf.features)) - 1].sum()
        return pd.DataFrame({"leaf": counts["leaf"].iloc[:1], "mean": [mean],
                             "table": [pattern_table(leaf, patterns, shares).ravel()] if leaf.features else [[]]})

    counts = (background.select(*features).mapInPandas(count, "leaf int, pattern bigint, n bigint")
              .groupBy("leaf", "pattern").agg(F.sum("n").alias("n")))
    found = counts.groupBy("leaf").applyInPandas(tabulate, "leaf int, mean double, table array<double>").collect()
    if not found:
        raise ValueError("the background has no rows")
    tables = [np.zeros((1, 0))] * len(leaves)
    for row in found:
        tables[row["leaf"]] = np.array(row["table"]).reshape(-1, len(leaves[row["leaf"]].features)) if row["table"] else np.zeros((1, 0))
    return tables, sum(row["mean"] for row in found)


def shap_background(df: DataFrame, key: str, features: list[str], trees: list[list[dict]], weights: list[float],
                    background: DataFrame, output: str = "margin") -> DataFrame:
    """(``key``, feature, attribution, base_value, ``output``) for every row of ``df`` and feature.

    Attributions are exact Shapley values.  With ``base_value``, the ensemble's mean over the
    background, they add up to its ``output`` for the row.  The work grows with the rows of both
    tables, not with their product.
    """
    leaves = ensemble_leaves(trees, weights)
    tables, base = background_tables(background, features, leaves)
    sent = df.sparkSession.sparkContext.broadcast((leaves, tables))
    width = len(features)

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            x = _rows(pdf, features)
            values, total = np.zeros((len(x), width)), np.zeros(len(x))
            for leaf, table in zip(*sent.value):
                patterns = leaf.patterns(x)
                values[:, leaf.features] += table[patterns]
                total += leaf.value * (patterns == (1 << len(leaf.features)) - 1)
            yield pd.DataFrame({key: pdf[key].repeat(width).to_numpy(), "feature": np.tile(features, len(x)),
                                "attribution": values.ravel(), "base_value": base, output: total.repeat(width)})

    kind = df.schema[key].dataType.simpleString()
    return df.select(key, *features).mapInPandas(
        explain, f"{key} {kind}, feature string, attribution double, base_value double, {output} double")
