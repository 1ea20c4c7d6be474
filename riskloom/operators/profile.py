"""Profiling aggregations: the tables behind summary statistics and charts.

Every operator makes one or two passes over the data: wide aggregations
compute all columns at once, and per-value work (histograms, densities,
quantiles) runs on distinct (column, value) counts rather than raw rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from riskloom.operators.prepare import _unpivot_values, exact_quantiles, present


def _stack(df: DataFrame, cols: list[str], fields: list[str]) -> DataFrame:
    """Turn one wide row of ``<field>_<col>`` aggregates into one row per column."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), *[F.col(f"{f}_{c}").alias(f) for f in fields])
        for c in cols])).alias("r")).select("r.*")


def moments(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, sample std, min, max per column (NaN skipped), one row per column."""
    aggs = []
    for c in cols:
        x = present(df, c).cast("double")
        aggs += [F.count(x).alias(f"count_{c}"), F.avg(x).alias(f"mean_{c}"),
                 F.stddev_samp(x).alias(f"std_{c}"), F.min(x).alias(f"min_{c}"),
                 F.max(x).alias(f"max_{c}")]
    return _stack(df.agg(*aggs), cols, ["count", "mean", "std", "min", "max"])


def describe_columns(df: DataFrame, cols: list[str], approx: bool = False,
                     relative_error: float = 0.001) -> DataFrame:
    """count, mean, std, min, q25, q50, q75, max per column.

    Exact quartiles interpolate between order statistics; ``approx`` uses
    ``percentile_approx`` with the given rank error instead (one pass).
    """
    base = moments(df, cols)
    if approx:
        accuracy = int(math.ceil(1.0 / relative_error))
        qs = df.agg(*[F.percentile_approx(present(df, c).cast("double"), [0.25, 0.5, 0.75],
                                          accuracy).alias(f"q_{c}") for c in cols])
        q = _stack(qs, cols, ["q"]).select(
            "column", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
            F.col("q")[2].alias("q75"))
    else:
        q = (exact_quantiles(df, cols, [0.25, 0.5, 0.75])
             .groupBy("column").agg(
                 F.max(F.when(F.col("prob") == 0.25, F.col("value"))).alias("q25"),
                 F.max(F.when(F.col("prob") == 0.5, F.col("value"))).alias("q50"),
                 F.max(F.when(F.col("prob") == 0.75, F.col("value"))).alias("q75")))
    return (base.join(q, "column", "left")
            .select("column", F.col("count").cast("long").alias("count"), "mean", "std", "min",
                    "q25", "q50", "q75", "max"))


def _words(c) -> F.Column:
    return F.size(F.filter(F.split(c, r"\s+"), lambda w: w != ""))


def profile_columns(df: DataFrame) -> DataFrame:
    """Type, present and missing counts, missing share and mean word count per column."""
    total = F.count(F.lit(1))
    aggs = [total.alias("rows")]
    names = []
    for f in df.schema.fields:
        c = f.name
        names.append(c)
        x = present(df, c)
        aggs += [F.count(x).alias(f"nn_{c}")]
        if f.dataType.simpleString() == "string":
            aggs.append(F.avg(_words(F.col(c))).alias(f"w_{c}"))
        else:
            aggs.append(F.lit(None).cast("double").alias(f"w_{c}"))
    wide = df.agg(*aggs)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    rows = wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(types[c]).alias("data_type"),
                 F.col(f"nn_{c}").alias("non_null"),
                 (F.col("rows") - F.col(f"nn_{c}")).alias("nulls"),
                 F.col(f"w_{c}").alias("mean_words"), F.col("rows").alias("rows"))
        for c in names])).alias("r")).select("r.*")
    return rows.select("column", "data_type", F.col("non_null").cast("long"),
                       F.col("nulls").cast("long"),
                       F.coalesce(F.try_divide(F.col("nulls").cast("double"), F.col("rows")),
                                  F.lit(0.0)).alias("null_share"),
                       "mean_words")


def class_distribution(df: DataFrame, label: str) -> DataFrame:
    """Count and share of each label value (NULL is its own class)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy()))


def _bin_numbers(df: DataFrame, cols: list[str], stats: DataFrame, bins: int | str) -> DataFrame:
    """``stats`` with ``nbins`` per column: the given number, or the finer of two rules.

    Sturges' rule looks at the number of values only; that of Freedman and Diaconis sets the
    width from the distance between the quartiles and is left out where that is zero.
    """
    count = F.lit(bins)
    if bins == "auto":
        quartiles = exact_quantiles(df, cols, [0.25, 0.75]).groupBy("column").agg(
            (F.max("value") - F.min("value")).alias("between"))
        stats = stats.join(quartiles, "column")
        fine = (F.col("hi") - F.col("lo")) * F.pow(F.col("k").cast("double"), 1 / 3) / (2 * F.nullif("between", F.lit(0.0)))
        # Rounded first, so that a whole number stays one.
        count = F.ceil(F.round(F.greatest(F.log2(F.col("k").cast("double")) + 1, fine), 9)).cast("int")
    return stats.withColumn("nbins", F.when(F.col("hi") > F.col("lo"), count).otherwise(F.lit(1)))


def histogram(df: DataFrame, cols: list[str], bins: int | str = 30, groups: dict[str, Column] | None = None) -> DataFrame:
    """Equal-width bins between min and max per column, last bin closed, zeros kept.

    ``bins`` is their number, or "auto" to take it from each column's size and quartiles.  A
    constant column has one zero-width bin holding every value.  ``groups`` names conditions:
    then there is a count for each of them, instead of ``count`` and ``density``.
    """
    counted = groups or {"count": F.lit(True)}
    long = _unpivot_values(df, cols, [c.alias(name) for name, c in counted.items()])
    stats = long.groupBy("column").agg(F.min("value").alias("lo"), F.max("value").alias("hi"),
                                       F.count(F.lit(1)).alias("k"))
    stats = _bin_numbers(df, cols, stats, bins)
    # One stats row per column: a bounded table, broadcast to place each value.
    placed = long.join(F.broadcast(stats), "column").withColumn(
        "bin", F.when(F.col("hi") > F.col("lo"), F.least(
            F.floor((F.col("value") - F.col("lo")) * F.col("nbins") / (F.col("hi") - F.col("lo"))),
            F.col("nbins") - 1)).otherwise(F.lit(0)).cast("int"))
    counts = placed.groupBy("column", "bin").agg(*[F.count_if(name).alias(name) for name in counted])
    grid = stats.select("column", "lo", "hi", "k", "nbins",
                        F.explode(F.sequence(F.lit(0), F.col("nbins") - 1)).alias("bin"))
    width = (F.col("hi") - F.col("lo")) / F.col("nbins")
    out = grid.join(counts, ["column", "bin"], "left").select(
        "column", "bin",
        (F.col("lo") + F.col("bin") * width).alias("lower"),
        F.when(F.col("bin") == F.col("nbins") - 1, F.col("hi"))
        .otherwise(F.col("lo") + (F.col("bin") + 1) * width).alias("upper"),
        *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in counted],
        "k", width.alias("width"))
    if groups:
        return out.drop("k", "width")
    return out.select("column", "bin", "lower", "upper", "count",
                      F.when(F.col("width") > 0, F.col("count") / (F.col("k") * F.col("width")))
                      .alias("density"))


# Distances held at once while a task adds its values to the curves.
HELD_DISTANCES = 4_000_000


def kernel_density(df: DataFrame, cols: list[str], points: int = 200) -> DataFrame:
    """Gaussian KDE on a grid of ``points`` from min − 3h to max + 3h, h = s·k^(−1/5).

    Each task adds its distinct values to one vector per column, and only those vectors
    are summed up.
    """
    long = _unpivot_values(df, cols)
    bandwidth = F.col("s") * F.pow(F.col("k").cast("double"), -0.2)
    stats = {r["column"]: r for r in long.groupBy("column").agg(
        F.count(F.lit(1)).alias("k"), F.stddev_samp("value").alias("s"), F.min("value").alias("lo"),
        F.max("value").alias("hi")).where((F.col("k") >= 2) & (F.col("s") > 0)).withColumn("h", bandwidth).collect()}
    steps = np.arange(points)

    def start_and_length(r: Row) -> tuple[float, float]:
        start = r["lo"] - 3 * r["h"]
        return start, r["hi"] + 3 * r["h"] - start

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {name: np.zeros(points) for name in stats}
        for batch in batches:
            names = batch.column("column").dictionary_encode()
            of, value, n = names.indices.to_numpy(), batch.column("value").to_numpy(), batch.column("n").to_numpy()
            for number, name in enumerate(names.dictionary.to_pylist()):
                if name not in stats:
                    continue
                r = stats[name]
                start, length = start_and_length(r)
                x = start + length * steps / (points - 1)
                own = np.flatnonzero(of == number)
                for part in np.array_split(own, -(-len(own) * points // HELD_DISTANCES)):
                    z = (x[:, None] - value[part]) / r["h"]
                    sums[name] += np.exp(-0.5 * z * z) @ n[part]
        for name, total in sums.items():
            if total.any():
                yield pa.RecordBatch.from_arrays([pa.array([name] * points), pa.array(steps.astype(np.int32)), pa.array(total)],
                                                 ["column", "point", "sum"])

    values = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    sums = values.mapInArrow(add, "column string, point int, sum double").groupBy("column", "point").agg(F.sum("sum").alias("sum"))
    curves = df.sparkSession.createDataFrame(
        [(name, *map(float, (*start_and_length(r), r["h"], r["k"]))) for name, r in stats.items()],
        "column string, start double, length double, h double, k double")
    # One row per column: a bounded table.
    return sums.join(F.broadcast(curves), "column").select(
        "column", "point", (F.col("start") + F.col("length") * F.col("point") / F.lit(points - 1)).alias("x"),
        (F.col("sum") / math.sqrt(2 * math.pi) / (F.col("k") * F.col("h"))).alias("density"), F.col("h").alias("bandwidth"))


def normal_quantiles(points: int = 99) -> list[float]:
    """Standard normal quantiles of k/(points+1), k = 1..points."""
    nd = NormalDist()
    return [nd.inv_cdf(k / (points + 1)) for k in range(1, points + 1)]


def qq_normal(df: DataFrame, cols: list[str], points: int = 99) -> DataFrame:
    """Sample quantiles against normal quantiles, with the line through the quartiles."""
    probs = [k / (points + 1) for k in range(1, points + 1)]
    theo = normal_quantiles(points)
    theo_map = F.create_map(*[F.lit(x) for i, t in enumerate(theo) for x in (i + 1, t)])
    q = exact_quantiles(df, cols, probs).withColumn("k", F.round(F.col("prob") * (points + 1))
                                                    .cast("int"))
    q = q.withColumn("theoretical", F.element_at(theo_map, F.col("k")))
    nd = NormalDist()
    t25, t75 = nd.inv_cdf(0.25), nd.inv_cdf(0.75)
    line = exact_quantiles(df, cols, [0.25, 0.75]).groupBy("column").agg(
        F.max(F.when(F.col("prob") == 0.25, F.col("value"))).alias("s25"),
        F.max(F.when(F.col("prob") == 0.75, F.col("value"))).alias("s75"))
    line = line.withColumn("slope", (F.col("s75") - F.col("s25")) / F.lit(t75 - t25)) \
        .withColumn("intercept", F.col("s25") - F.col("slope") * F.lit(t25))
    return q.join(line, "column").select("column", "k", "theoretical",
                                         F.col("value").alias("sample"), "slope", "intercept")


def _pair_sums(batches, cols: list[str], shift: list[float]):
    """Per-partition pairwise sums for correlations with pairwise deletion.

    With M the presence mask and X the shifted values (0 where missing):
    n = MᵀM, Sx[a,b] = Σ x_a over rows where b is present, Sxx likewise for
    x_a², and Sxy = XᵀX.  Each partition emits one row of 14×14 matrices.
    """
    import numpy as np
    import pandas as pd

    k = len(cols)
    acc = {name: np.zeros((k, k)) for name in ("n", "sx", "sxx", "sxy")}
    for pdf in batches:
        x = pdf[cols].to_numpy(dtype="float64", na_value=np.nan)
        m = ~np.isnan(x)
        x = np.where(m, x - np.asarray(shift), 0.0)
        mf = m.astype("float64")
        acc["n"] += mf.T @ mf
        acc["sx"] += x.T @ mf
        acc["sxx"] += (x * x).T @ mf
        acc["sxy"] += x.T @ x
    yield pd.DataFrame({name: [a.ravel().tolist()] for name, a in acc.items()})


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are present.

    Each partition reduces its rows to four k×k matrices of sums (NumPy), and
    Spark adds those matrices up: one pass, no per-pair aggregate explosion.
    Values are shifted by the column means first for numerical stability.
    A constant column, or fewer than two shared rows, gives NULL.
    """
    k = len(cols)
    vals = df.select(*[present(df, c).cast("double").alias(c) for c in cols])
    means = vals.agg(*[F.avg(c).alias(c) for c in cols]).collect()[0]
    shift = [float(means[c]) if means[c] is not None else 0.0 for c in cols]
    schema = ", ".join(f"{n} array<double>" for n in ("n", "sx", "sxx", "sxy"))
    parts = vals.mapInPandas(lambda it: _pair_sums(it, cols, shift), schema)
    flat = parts.select(F.posexplode(F.arrays_zip("n", "sx", "sxx", "sxy")).alias("cell", "v"))
    sums = flat.groupBy("cell").agg(*[F.sum(f"v.{n}").alias(n) for n in ("n", "sx", "sxx", "sxy")])
    names = F.array(*[F.lit(c) for c in cols])
    t = sums.alias("t")
    mirror = sums.select((F.col("cell") % k * k + (F.col("cell") / k).cast("int")).alias("cell"),
                         F.col("sx").alias("sy"), F.col("sxx").alias("syy")).alias("u")
    both = t.join(mirror, "cell")
    n = F.col("n")
    cov = F.col("sxy") - F.try_divide(F.col("sx") * F.col("sy"), n)
    va = F.col("sxx") - F.try_divide(F.col("sx") * F.col("sx"), n)
    vb = F.col("syy") - F.try_divide(F.col("sy") * F.col("sy"), n)
    a = (F.col("cell") / k).cast("int")
    b = F.col("cell") % k
    r = F.when((n >= 2) & (va > 1e-12 * F.col("sxx")) & (vb > 1e-12 * F.col("syy")) & (va > 0)
               & (vb > 0), F.least(F.greatest(cov / F.sqrt(va * vb), F.lit(-1.0)), F.lit(1.0)))
    r = F.when(a == b, F.when(r.isNotNull(), F.lit(1.0))).otherwise(r)
    return both.select(F.element_at(names, a + 1).alias("col_a"), F.element_at(names, b + 1)
                       .alias("col_b"), n.cast("long").alias("n_pairs"), r.alias("corr"))


# Inclusive plausible ranges and allowed codes of the patient extract.
RANGES = {"age_years": (18, 85), "height": (140, 220), "weight": (40, 200),
          "ap_hi": (80, 220), "ap_lo": (40, 140)}
DOMAINS = {"gender": [1, 2], "cholesterol": [1, 2, 3], "gluc": [1, 2, 3], "smoke": [0, 1],
           "alco": [0, 1], "active": [0, 1], "cardio": [0, 1]}


def quality_report(df: DataFrame, key: str, ranges: dict | None = None,
                   domains: dict | None = None, categories: dict | None = None) -> DataFrame:
    """Count rows failing each data-quality check, one row per (check, column).

    Checks: missing values, out-of-range numbers, codes outside their domain,
    diastolic above systolic, and rows repeating an earlier key.  A NULL fails
    only the missing check.
    """
    ranges = RANGES if ranges is None else ranges
    domains = DOMAINS if domains is None else domains
    categories = categories or {}
    checks: list[tuple[str, str, F.Column]] = []
    for c in df.columns:
        checks.append(("missing", c, present(df, c).isNull()))
    for c, (lo, hi) in ranges.items():
        x = present(df, c)
        checks.append(("out_of_range", c, x.isNotNull() & ((x < lo) | (x > hi))))
    for c, allowed in domains.items():
        x = present(df, c)
        checks.append(("not_allowed", c, x.isNotNull() & ~x.isin(*allowed)))
    for c, allowed in categories.items():
        x = F.col(c)
        checks.append(("not_allowed", c, x.isNotNull() & ~x.isin(*allowed)))
    if "ap_lo" in df.columns and "ap_hi" in df.columns:
        checks.append(("lo_above_hi", "ap_lo", F.col("ap_lo") > F.col("ap_hi")))
    aggs = [F.count(F.lit(1)).alias("_rows"), F.count_distinct(F.col(key)).alias("_keys"),
            F.count(F.col(key)).alias("_keyed")]
    aggs += [F.count_if(F.coalesce(cond, F.lit(False))).alias(f"c{i}")
             for i, (_, _, cond) in enumerate(checks)]
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(chk).alias("check"), F.lit(c).alias("column"),
                        F.col(f"c{i}").cast("long").alias("rows"))
               for i, (chk, c, _) in enumerate(checks)]
    entries.append(F.struct(F.lit("repeated").alias("check"), F.lit(key).alias("column"),
                            (F.col("_keyed") - F.col("_keys")).cast("long").alias("rows")))
    out = wide.select("_rows", F.explode(F.array(*entries)).alias("e")).select("_rows", "e.*")
    return out.select("check", "column", "rows",
                      F.coalesce(F.try_divide(F.col("rows").cast("double"), F.col("_rows")),
                                 F.lit(0.0)).alias("share"))
