"""Profiling tables against NumPy on small inputs."""

import math

import numpy as np

from riskloom.operators import profile


def test_correlation_matches_numpy_with_pairwise_deletion(spark):
    rng = np.random.default_rng(2)
    a = rng.normal(size=200)
    b = a * 0.5 + rng.normal(size=200)
    rows = [(float(x), float(y) if i % 7 else None, 4.0) for i, (x, y) in enumerate(zip(a, b))]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    out = {(r["col_a"], r["col_b"]): r for r in
           profile.correlation_matrix(df, ["a", "b", "c"]).collect()}
    keep = [i for i in range(200) if i % 7]
    want = np.corrcoef(a[keep], b[keep])[0, 1]
    assert math.isclose(out[("a", "b")]["corr"], want, rel_tol=1e-9)
    assert out[("a", "b")]["n_pairs"] == len(keep)
    assert out[("a", "c")]["corr"] is None and out[("c", "c")]["corr"] is None
    assert out[("a", "a")]["corr"] == 1.0 and len(out) == 9


def test_histogram_counts_and_constant_column(spark):
    df = spark.createDataFrame([(float(i), 7.0) for i in range(31)], "x double, k double")
    rows = profile.histogram(df, ["x", "k"], bins=30).collect()
    xs = [r for r in rows if r["column"] == "x"]
    assert len(xs) == 30 and sum(r["count"] for r in xs) == 31
    assert max(xs, key=lambda r: r["bin"])["count"] == 2
    ks = [r for r in rows if r["column"] == "k"]
    assert len(ks) == 1 and ks[0]["count"] == 31 and ks[0]["density"] is None


def test_kernel_density_matches_direct_sum(spark):
    vals = [1.0, 2.0, 2.0, 5.0, 9.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    rows = sorted(profile.kernel_density(df, ["x"], points=200).collect(),
                  key=lambda r: r["point"])
    k = len(vals)
    h = np.std(vals, ddof=1) * k ** (-0.2)
    assert math.isclose(rows[0]["x"], min(vals) - 3 * h) and math.isclose(rows[-1]["x"],
                                                                             max(vals) + 3 * h)
    for r in rows[::37]:
        d = sum(math.exp(-0.5 * ((r["x"] - v) / h) ** 2) for v in vals) / (k * h * math.sqrt(
            2 * math.pi))
        assert math.isclose(r["density"], d, rel_tol=1e-9)


def test_qq_line_through_quartiles(spark):
    vals = list(range(1, 102))
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    rows = {r["k"]: r for r in profile.qq_normal(df, ["x"]).collect()}
    assert len(rows) == 99 and rows[50]["sample"] == 51.0 and abs(rows[50]["theoretical"]) < 1e-12
    s25, s75 = np.quantile(vals, 0.25), np.quantile(vals, 0.75)
    t25, t75 = rows[25]["theoretical"], rows[75]["theoretical"]
    assert math.isclose(rows[1]["slope"], (s75 - s25) / (t75 - t25))


def test_describe_and_profile(spark):
    df = spark.createDataFrame([(1, 2.0, "a b"), (2, float("nan"), ""), (None, 4.0, None)],
                               "i int, d double, s string")
    desc = {r["column"]: r for r in profile.describe_columns(df, ["i", "d"]).collect()}
    assert desc["d"]["count"] == 2 and desc["d"]["q50"] == 3.0 and desc["i"]["std"] > 0
    prof = {r["column"]: r for r in profile.profile_columns(df).collect()}
    assert prof["d"]["nulls"] == 1 and prof["s"]["mean_words"] == 1.0
    assert prof["i"]["data_type"] == "int" and prof["d"]["null_share"] == 1 / 3
