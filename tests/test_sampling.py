"""Seeded splits, folds and weights: exact counts, class shares, repeatability."""

import math

from pyspark.sql import functions as F

from riskloom.operators import sampling


def labelled(spark, n, share=0.37, parts=4):
    rows = [(i, 1 if (i * 7919) % 100 < share * 100 else 0) for i in range(n)]
    return spark.createDataFrame(rows, "id long, label int").repartition(parts)


def test_random_split_exact_and_repeatable(spark):
    df = labelled(spark, 1003)
    a = sampling.split_random(df, "id", 0.2, 42)
    assert a.where("split = 'test'").count() == math.ceil(0.2 * 1003)
    b = sampling.split_random(df.repartition(9), "id", 0.2, 42)
    ta = {r["id"] for r in a.where("split = 'test'").collect()}
    tb = {r["id"] for r in b.where("split = 'test'").collect()}
    assert ta == tb
    other = sampling.split_random(df, "id", 0.2, 7)
    assert {r["id"] for r in other.where("split = 'test'").collect()} != ta


def test_exact_fraction_arithmetic(spark):
    df = labelled(spark, 15)
    assert sampling.split_random(df, "id", 0.2, 42).where("split = 'test'").count() == 3


def test_stratified_split_keeps_shares(spark):
    df = labelled(spark, 997)
    out = sampling.split_stratified(df, "id", "label", 0.2, 42)
    assert out.where("split = 'test'").count() == math.ceil(0.2 * 997)
    per = out.groupBy("label").agg(F.count("*").alias("n"),
                                   F.count_if(F.col("split") == "test").alias("t")).collect()
    for r in per:
        assert abs(r["t"] - 0.2 * r["n"]) < 1


def test_kfold_sizes_differ_by_at_most_one(spark):
    df = labelled(spark, 1001)
    out = sampling.stratified_kfold(df, "id", "label", 5, 42)
    sizes = out.groupBy("label", "fold").count().collect()
    for lab in (0, 1):
        counts = [r["count"] for r in sizes if r["label"] == lab]
        assert len(counts) == 5 and max(counts) - min(counts) <= 1


def test_class_weights(spark):
    df = spark.createDataFrame([(0,)] * 6 + [(1,)] * 2, "cardio int")
    rows = {r["cardio"]: r for r in sampling.class_weights(df, "cardio").collect()}
    assert rows[1]["weight"] == 8 / (2 * 2) and rows[0]["weight"] == 8 / (2 * 6)
    assert rows[0]["pos_weight"] == 3.0


def test_union_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, "train"), (1, "train")], "id long, split string")
    b = spark.createDataFrame([(2, "test")], "id long, split string")
    assert sampling.union_splits(a, b).count() == 3


def test_unshuffled_folds_are_blocks_in_key_order(spark):
    # Eleven rows of one class, four of another and two without one, their keys mixed.
    labels = [("a", "b", None)[(i % 4 == 3) + (i in (5, 9))] for i in range(16)]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(labels)], "id long, c string").repartition(4)
    found = {r.id: r.fold for r in sampling.stratified_kfold(df, "id", "c", 3, shuffle=False).collect()}
    for name in set(labels):
        ids = [i for i, c in enumerate(labels) if c == name]
        blocks = [len(range(f, len(ids), 3)) for f in range(3)]
        assert [found[i] for i in ids] == [f for f in range(3) for _ in range(blocks[f])]
