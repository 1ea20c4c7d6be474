"""Preparation operators: encoding, imputation, quantiles, cleaning and sampling."""

import math

import numpy as np

from riskloom.operators import prepare


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(1)
    vals = rng.integers(0, 50, 301).astype(float)
    df = spark.createDataFrame([(float(v),) for v in vals] + [(None,), (float("nan"),)],
                               "x double").repartition(5)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {r["prob"]: r["value"] for r in prepare.exact_quantiles(df, ["x"], probs).collect()}
    for p in probs:
        assert math.isclose(got[p], float(np.quantile(vals, p)), rel_tol=1e-12)


def test_median_of_even_count_is_mean_of_middle(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    assert prepare.fit_medians_exact(df, ["x"]) == {"x": 2.5}


def test_mode_smallest_on_ties_and_nan_missing(spark):
    df = spark.createDataFrame([(3, 1.0), (1, float("nan")), (3, 2.0), (1, 2.0), (None, None)],
                               "a int, b double")
    modes = prepare.fit_modes(df, ["a", "b"])
    assert modes == {"a": 1.0, "b": 2.0}
    filled = prepare.impute_mode(df, ["a", "b"]).collect()
    assert filled[-1]["a"] == 1 and filled[1]["b"] == 2.0


def test_encoding_policies(spark):
    df = spark.createDataFrame([("Normal",), ("Hypertensive Crisis",), ("3",), ("normal",),
                                (None,), ("Elevated",), ("Elevated",)], "c string")
    want = {"null": [0, 4, 3, None, None, 1, 1], "minus_one": [0, 4, 3, -1, -1, 1, 1],
            "zero": [0, 4, 3, 0, 0, 1, 1], "mode": [0, 4, 3, 1, 1, 1, 1],
            "four_levels": [0, 0, 3, 0, 0, 1, 1]}
    for policy, expected in want.items():
        out = prepare.encode_ordinal(df, "c", policy, out="e").collect()
        assert [r["e"] for r in out] == expected, policy


def test_drop_nan_vectors(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [float("nan")]), (3, None), (4, []),
                                (5, [1.0, None])], "id int, v array<float>")
    assert [r["id"] for r in prepare.drop_nan_vectors(df, "v").collect()] == [1, 4]


def test_sample_independent_of_partitioning(spark):
    df = spark.range(20000).withColumnRenamed("id", "k")
    a = {r["k"] for r in prepare.sample_rows(df.repartition(3), 0.01, 42).collect()}
    b = {r["k"] for r in prepare.sample_rows(df.repartition(11), 0.01, 42).collect()}
    assert a == b
    assert abs(len(a) - 200) <= 4 * math.sqrt(200 * 0.99) + 1


def test_standardize_constant_column_is_zero(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    stats = prepare.fit_standardizer(df, ["a", "b"])
    out = prepare.standardize(df, stats).collect()
    assert [r["b"] for r in out] == [0.0, 0.0]
    assert math.isclose(out[0]["a"], -1 / math.sqrt(2))
