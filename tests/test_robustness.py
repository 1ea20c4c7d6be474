"""Unusual but valid input: missing pairs, large numbers, null labels, ties, reruns."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from riskloom.functions import json
from riskloom.operators import profile, sampling
from riskloom.operators.models import ModelBundle
from riskloom.plans import log


def test_columns_that_are_never_both_present(spark):
    rows = [(1.0, None, 1.0), (2.0, None, 3.0), (None, 1.0, 2.0), (None, 4.0, 5.0)]
    out = profile.correlation_matrix(spark.createDataFrame(rows, "a double, b double, c double"), ["a", "b", "c"])
    found = {(r.col_a, r.col_b): (r.n_pairs, r["corr"]) for r in out.collect()}
    assert found["a", "b"] == (0, None) and found["a", "c"][0] == 2 and found["b", "c"][1] == pytest.approx(1)


def test_whole_numbers_beyond_the_type_are_null(spark):
    bodies = ['{"n": 7}', '{"n": 5000000000}', '{"n": 1e300}', '{"n": 1.5}', '{"n": "7"}']
    df = spark.createDataFrame([(b,) for b in bodies], "body string").select(F.parse_json("body").alias("o"))
    assert [r[0] for r in df.select(json.whole_number_field(F.col("o"), "n")).collect()] == [7, None, None, None, None]


def test_unknown_model_names_lose_ties(spark):
    now = datetime.datetime(2025, 1, 1)
    rows = [(1, "zz_other", 0.9, None, now), (1, "logistic_regression", 0.9, 0.4, now), (2, "b", 0.5, None, now),
            (2, "a", 0.5, None, now)]
    out = log.best_model_per_run(spark.createDataFrame(
        rows, "run_id long, model_name string, auc double, optimal_threshold double, trained_at timestamp_ntz"))
    assert {r.run_id: r.model_name for r in out.collect()} == {1: "logistic_regression", 2: "a"}


def test_null_labels_stay_in_splits(spark):
    df = spark.createDataFrame([(i, None if i % 3 == 0 else i % 2) for i in range(60)], "id long, label int")
    split = sampling.split_stratified(df, "id", "label", 0.25, 1)
    assert split.count() == 60 and split.where("split = 'test'").count() == 15
    assert split.where("label is null and split = 'test'").count() == 5
    folds = sampling.stratified_kfold(df, "id", "label", 4, 1).groupBy("fold").count().collect()
    assert sorted(r["count"] for r in folds) == [15, 15, 15, 15]
