"""Reports over small built tables, against values worked out by hand or in plain Python."""

import datetime as dt
import os

import duckdb
import pytest

from riskloom.operators import evaluate, images, log
from riskloom.plans import log as log_jobs
from riskloom.plans.sql_log import ACCOUNT_ACTIVITY_SQL


def test_account_activity_matches_sql(spark, small):
    con = duckdb.connect()
    for name in ("users", "predictions"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{os.path.join(small, name)}.parquet'")
    found = log_jobs.account_activity(spark, small)
    expected = con.sql(ACCOUNT_ACTIVITY_SQL)
    assert found.columns == expected.columns
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected.fetchall(), key=str)


def test_trend_clamps_and_keeps_empty_tiers(spark):
    day = dt.datetime(2025, 3, 1, 23, 59)
    rows = [(day, '{"risk_level": "High", "probability": 0.2}'), (day, '{"risk_level": "Low", "probability": 0.9}'),
            (day, '{"risk_level": "Moderate", "probability": 0.1}'), (day, '{"risk_level": "high", "probability": 0.5}'),
            (day, '{"risk_level": "High", "probability": "0.9"}'), (None, "broken {"), (None, None)]
    out = log.assessment_trend(spark.createDataFrame(rows, "created_at timestamp_ntz, prediction_result string"))
    found = {(r.day, r.risk_level): (r.assessments, r.day_assessments, round(r.day_probability, 9)) for r in out.collect()}
    mean = round((0.7 + 0.29 + 0.3 + 0.5 + 0) / 5, 9)
    assert found == {(day.date(), "High"): (2, 5, mean), (day.date(), "Low"): (1, 5, mean),
                     (day.date(), "Moderate"): (1, 5, mean), (None, "High"): (0, 2, 0), (None, "Low"): (0, 2, 0),
                     (None, "Moderate"): (0, 2, 0)}


def test_calibration_borders_belong_to_the_bin_above(spark):
    scores = [i / 10 for i in range(11)] + [0.05, None]
    df = spark.createDataFrame([(i % 2, s) for i, s in enumerate(scores)], "label int, score double")
    out = evaluate.calibration_curve(df, "label", "score").orderBy("bin").collect()
    assert [r.n for r in out] == [2, 1, 1, 1, 1, 1, 1, 1, 1, 2]
    assert out[0].mean_score == pytest.approx(0.025) and out[9].observed_rate == 0.5
    empty = evaluate.calibration_curve(df.limit(0), "label", "score").collect()
    assert len(empty) == 10 and all(r.n == 0 and r.mean_score is None and r.observed_rate is None for r in empty)


def test_costs_mark_one_cheapest_point(spark):
    rows = [(1, 0.9), (0, 0.8), (1, 0.7), (0, 0.4), (0, 0.2)]
    curve = evaluate.roc_curve(spark.createDataFrame(rows, "label int, score double"), "label", "score")
    out = evaluate.threshold_costs(curve).orderBy("point").collect()
    assert [(r.fp, r.fn) for r in out] == [(0, 2), (0, 1), (1, 1), (1, 0), (2, 0), (3, 0)]
    assert [r.point for r in out if r.best] == [3] and out[0].expected_cost == 2
    ties = evaluate.threshold_costs(curve, 0, 0).where("best").collect()
    assert [r.point for r in ties] == [0]


def test_copies_of_images_across_folders(spark):
    paths = [("/a", "train", "x", b"1"), ("/b", "test", "x", b"1"), ("/c", "train", "x", b"2"), ("/d", "train", "y", b"3"),
             ("/e", "train", "z", b"3")]
    df = spark.createDataFrame(paths, "path string, split string, class string, content binary")
    out = sorted(map(tuple, images.duplicate_images(df.drop("content"), df.select("path", "content")).collect()))
    assert out == [("/a", "/a", 2, True, False), ("/b", "/a", 2, True, False), ("/d", "/d", 2, False, True),
                   ("/e", "/d", 2, False, True)]
