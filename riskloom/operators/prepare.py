"""Feature preparation: encoding, imputation, scaling, cleaning and decoding.

Fitted statistics (medians, modes, means, deviations) are computed in one
distributed aggregation each and come back as a handful of numbers, the
way MLlib estimators fit; applying them is pure column arithmetic.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.columns import nan_to_null
from riskloom.functions.ranking import running_totals
from riskloom.schemas import BP_CATEGORY_CODES

# Numeric types whose values can be NaN.
_FLOATING = (T.DoubleType, T.FloatType)


def present(df: DataFrame, column: str) -> Column:
    """The column with NaN turned into NULL (floating types only)."""
    if isinstance(df.schema[column].dataType, _FLOATING):
        return nan_to_null(F.col(column))
    return F.col(column)


def _unpivot_values(df: DataFrame, cols: list[str], keep: list[Column] | None = None) -> DataFrame:
    """Long form (column, value double) of the non-null, non-NaN values, with the ``keep`` columns first."""
    long = df.select(*(keep or []), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), present(df, c).cast("double").alias("value"))
        for c in cols])).alias("kv")).select("*", "kv.column", "kv.value").drop("kv")
    return long.where(F.col("value").isNotNull())


# ----------------------------------------------------------------- encoding

ENCODING_POLICIES = ("null", "minus_one", "zero", "mode", "four_levels")


def category_code(c: Column, mapping: dict[str, int] | None = None) -> Column:
    """Ordinal code of a category: exact name match, or a one-digit code '0'..'4'."""
    mapping = BP_CATEGORY_CODES if mapping is None else mapping
    lookup = F.create_map(*[F.lit(x) for k, v in mapping.items() for x in (k, v)])
    digit = F.when(c.rlike("^[0-4]$"), c.cast("int"))
    return F.coalesce(digit, F.element_at(lookup, c)).cast("int")


def fit_category_mode(df: DataFrame, column: str) -> int | None:
    """Most frequent known code of the column, smallest code on ties."""
    coded = df.select(category_code(F.col(column)).alias("code")).where(F.col("code").isNotNull())
    row = (coded.groupBy("code").count()
           .orderBy(F.col("count").desc(), F.col("code").asc()).limit(1).collect())
    return row[0]["code"] if row else None


def encode_ordinal(df: DataFrame, column: str, policy: str = "null", out: str | None = None,
                   mode_value: int | None = None) -> DataFrame:
    """Encode the blood-pressure category under one of the unknown-value policies.

    ``null``, ``minus_one`` and ``zero`` fill unknowns with NULL, -1 or 0;
    ``mode`` fills them with the most frequent known code; ``four_levels``
    knows only the first four names, so the crisis name and unknowns give 0.
    Digits '0'..'4' pass through under every policy.
    """
    out = out or f"{column}_numeric"
    c = F.col(column)
    if policy == "four_levels":
        four = {k: v for k, v in BP_CATEGORY_CODES.items() if v < 4}
        return df.withColumn(out, F.coalesce(category_code(c, four), F.lit(0)))
    code = category_code(c)
    if policy == "null":
        return df.withColumn(out, code)
    if policy == "minus_one":
        return df.withColumn(out, F.coalesce(code, F.lit(-1)))
    if policy == "zero":
        return df.withColumn(out, F.coalesce(code, F.lit(0)))
    if policy == "mode":
        if mode_value is None:
            mode_value = fit_category_mode(df, column)
        return df.withColumn(out, F.coalesce(code, F.lit(mode_value).cast("int")))
    raise ValueError(f"unknown policy {policy!r}; use one of {ENCODING_POLICIES}")


# ---------------------------------------------------------------- imputation

def fit_modes(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Most frequent value per column (smallest on ties), NaN counted as missing.

    Value counts are a distributed group-by on (column, value); only the
    winning value per column comes back.
    """
    counts = _unpivot_values(df, cols).groupBy("column", "value").count()
    best = counts.groupBy("column").agg(
        F.max_by("value", F.struct(F.col("count"), -F.col("value"))).alias("mode"))
    found = {r["column"]: r["mode"] for r in best.collect()}
    return {c: found.get(c) for c in cols}


def fit_medians_approx(df: DataFrame, cols: list[str],
                       relative_error: float = 0.001) -> dict[str, float | None]:
    """Approximate medians (rank error ``relative_error``) in one aggregation pass."""
    accuracy = int(math.ceil(1.0 / relative_error))
    row = df.agg(*[F.percentile_approx(present(df, c), 0.5, accuracy).alias(c)
                   for c in cols]).collect()[0]
    return {c: (None if row[c] is None else float(row[c])) for c in cols}


def exact_quantiles(df: DataFrame, cols: list[str], probs: list[float]) -> DataFrame:
    """Exact interpolated quantiles: (column, prob, value) for each column and prob.

    Position p·(k−1) between order statistics, as NumPy's default.  Values are
    first collapsed to distinct (column, value) counts; cumulative counts come
    from a distributed running sum, so no task sees a whole column.
    """
    long = _unpivot_values(df, cols)
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    cum = running_totals(counts, "value", ["n"], descending=False, partition_by=["column"])
    cum = cum.withColumn("start", F.col("cum_n") - F.col("n"))
    totals = cum.groupBy("column").agg(F.max("cum_n").alias("k"))
    targets = totals.select("column", "k", F.posexplode(
        F.array(*[F.lit(float(q)) for q in probs])).alias("pi", "prob"))
    targets = targets.withColumn("pos", F.col("prob") * (F.col("k") - 1)) \
        .withColumn("lo", F.floor("pos").cast("long")) \
        .withColumn("hi", F.least(F.col("lo") + 1, F.col("k") - 1)) \
        .withColumn("frac", F.col("pos") - F.col("lo"))
    ends = targets.select("column", "pi", F.explode(F.array(
        F.struct(F.lit("lo").alias("end"), F.col("lo").alias("rank")),
        F.struct(F.lit("hi").alias("end"), F.col("hi").alias("rank")))).alias("e")) \
        .select("column", "pi", "e.end", "e.rank")
    located = F.broadcast(ends).join(
        cum, (ends["column"] == cum["column"]) & (ends["rank"] >= cum["start"])
        & (ends["rank"] < cum["cum_n"])).select(ends["column"], "pi", "end", "value")
    pivot = located.groupBy("column", "pi").agg(
        F.max(F.when(F.col("end") == "lo", F.col("value"))).alias("v_lo"),
        F.max(F.when(F.col("end") == "hi", F.col("value"))).alias("v_hi"))
    return (targets.join(pivot, ["column", "pi"]).select(
        "column", "prob", (F.col("v_lo") + F.col("frac") * (F.col("v_hi") - F.col("v_lo")))
        .alias("value")))


def fit_medians_exact(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    rows = exact_quantiles(df, cols, [0.5]).collect()
    found = {r["column"]: r["value"] for r in rows}
    return {c: found.get(c) for c in cols}


def fill_with(df: DataFrame, values: dict[str, float | None]) -> DataFrame:
    """Replace NULL and NaN by a fitted value per column, keeping column types."""
    exprs = {}
    for c, v in values.items():
        dtype = df.schema[c].dataType
        col = present(df, c)
        if v is None:
            exprs[c] = col.cast(dtype)
        else:
            exprs[c] = F.coalesce(col, F.lit(v).cast(dtype))
    return df.withColumns(exprs)


def impute_mode(df: DataFrame, cols: list[str]) -> DataFrame:
    """Fill missing values with the column's most frequent value (smallest on ties)."""
    return fill_with(df, fit_modes(df, cols))


def impute_median(df: DataFrame, cols: list[str], exact: bool = False,
                  relative_error: float = 0.001) -> DataFrame:
    """Fill missing values with the column median, exact or approximate."""
    medians = fit_medians_exact(df, cols) if exact else fit_medians_approx(df, cols, relative_error)
    return fill_with(df, medians)


def drop_incomplete(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Keep rows with no NULL and no NaN in ``cols`` (all columns by default)."""
    cols = list(cols or df.columns)
    cond = F.lit(True)
    for c in cols:
        cond = cond & present(df, c).isNotNull()
    return df.where(cond)


def drop_nan_vectors(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose array is non-null with no NULL or NaN element (empty is kept)."""
    arr = F.col(column)
    return df.where(arr.isNotNull() & ~F.exists(arr, lambda x: x.isNull() | F.isnan(x)))


# ------------------------------------------------------------------- scaling

def fit_standardizer(df: DataFrame, cols: list[str], ddof: int = 1) -> dict[str, tuple]:
    """Mean and standard deviation per column (sample when ddof=1) in one pass."""
    dev = F.stddev_samp if ddof == 1 else F.stddev_pop
    row = df.agg(*[x for c in cols for x in (F.avg(c).alias(f"m_{c}"), dev(c).alias(f"s_{c}"))]) \
        .collect()[0]
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def standardize(df: DataFrame, stats: dict[str, tuple]) -> DataFrame:
    """z-score each column with fitted (mean, deviation); a constant column becomes 0."""
    exprs = {}
    for c, (mean, sd) in stats.items():
        x = F.col(c).cast("double")
        if mean is None:
            exprs[c] = x
        elif not sd:
            exprs[c] = F.when(x.isNotNull(), F.lit(0.0))
        else:
            exprs[c] = (x - F.lit(float(mean))) / F.lit(float(sd))
    return df.withColumns(exprs)


# ------------------------------------------------------------------ decoding

DISPLAY_WORDS = {
    "gender": {1: "Female", 2: "Male"},
    "cholesterol": {1: "Normal", 2: "Above Normal", 3: "Well Above Normal"},
    "gluc": {1: "Normal", 2: "Above Normal", 3: "Well Above Normal"},
    "smoke": {0: "No", 1: "Yes"},
    "alco": {0: "No", 1: "Yes"},
    "active": {0: "No", 1: "Yes"},
    "cardio": {0: "Absent", 1: "Present"},
}


def decode_labels(df: DataFrame, words: dict[str, dict[int, str]] | None = None) -> DataFrame:
    """Turn coded fields into display words; unknown codes stay as their text."""
    words = DISPLAY_WORDS if words is None else words
    exprs = {}
    for c, mapping in words.items():
        if c not in df.columns:
            continue
        lookup = F.create_map(*[F.lit(x) for k, v in mapping.items() for x in (k, v)])
        col = F.col(c)
        exprs[c] = F.coalesce(F.element_at(lookup, col.cast("int")), col.cast("string"))
    return df.withColumns(exprs)


# ------------------------------------------------------------------ sampling

def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int = 42,
                columns: list[str] | None = None) -> DataFrame:
    """Bernoulli sample decided by a hash of seed and row content.

    Unlike ``DataFrame.sample`` the draw does not depend on partitioning, and
    exact copies are kept or dropped together.
    """
    cols = columns or df.columns
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])
    u = h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)
    return df.where(u < F.lit(float(fraction)))


# ----------------------------------------------------------- feature lists

def pick_features(df: DataFrame, include: list[str] | None = None,
                  exclude: tuple[str, ...] = ("id", "cardio", "label"),
                  keep: tuple[str, ...] = ()) -> tuple[DataFrame, list[str]]:
    """Select features by allow-list, or every non-text column except ``exclude``.

    Returns the frame (``keep`` columns first, then the features in order) and
    the allow-listed names that are absent, which are skipped rather than failing.
    """
    if include is None:
        feats = [f.name for f in df.schema.fields
                 if f.name not in exclude and f.name not in keep
                 and f.dataType.simpleString() != "string"]
        missing = []
    else:
        feats = [c for c in include if c in df.columns]
        missing = [c for c in include if c not in df.columns]
    return df.select(*keep, *feats), missing


# A decimal number written as text, with an exponent if it has one.
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def cast_features(df: DataFrame, cols: list[str], unreadable: str | None = None) -> DataFrame:
    """Cast features to double; text that is not a number becomes NULL, not an error.

    ``unreadable`` names a new column for the features whose text is neither empty nor a number.
    """
    text = {c: df.schema[c].dataType.simpleString() == "string" for c in cols}
    casts = {c: F.when(F.col(c).rlike(NUMBER_TEXT), F.col(c)).try_cast("double") if text[c] else F.col(c).cast("double")
             for c in cols}
    if unreadable:
        bad = [F.when((F.col(c) != "") & ~F.col(c).rlike(NUMBER_TEXT), F.lit(c)) for c in cols if text[c]]
        casts[unreadable] = F.array_compact(F.array(*bad)).cast("array<string>")
    return df.withColumns(casts)
