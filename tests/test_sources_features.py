"""File sources, feature lists and bulk lookups."""

from pyspark.sql import types as T

from riskloom.operators import accounts, prepare


def test_pick_and_cast_features(spark):
    df = spark.createDataFrame([(1, 0, "3", "x", 2.5)],
                               "id long, cardio int, a string, note string, b double")
    picked, missing = prepare.pick_features(df, ["a", "b", "zz"], keep=("id",))
    assert picked.columns == ["id", "a", "b"] and missing == ["zz"]
    auto, _ = prepare.pick_features(df)
    assert auto.columns == ["b"]
    cast = prepare.cast_features(spark.createDataFrame([("3",), ("x",)], "a string"), ["a"])
    assert [r["a"] for r in cast.collect()] == [3.0, None]


def test_lookup_by_key_flags_misses(spark):
    users = spark.createDataFrame([("u1", "ann"), ("u2", "bob")], "id string, username string")
    keys = spark.createDataFrame([("u2",), ("u9",), (None,), ("u2",)], "id string")
    out = {r["id"]: r for r in accounts.lookup_by_key(users, "id", keys).collect()}
    assert set(out) == {"u2", "u9"}
    assert out["u2"]["found"] and out["u2"]["username"] == "bob"
    assert not out["u9"]["found"] and out["u9"]["username"] is None
