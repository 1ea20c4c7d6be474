"""Drift, subgroups, the typed store and releases, on small rows against brute force."""

import datetime as dt
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import drift, log, models
from riskloom.operators.models import FeatureScaler
from riskloom.plans import monitoring, release
from riskloom.schemas import FEATURES


def test_drift_is_the_largest_gap_between_shares(spark):
    rng = np.random.default_rng(3)
    live = {m: rng.integers(0, 12, 30).astype(float) / 2 for m in (None, "a", "b")}
    known = np.append(rng.integers(2, 9, 50).astype(float) / 2, [-7.0, 99.0])
    rows = [(m, float(x)) for m, xs in live.items() for x in xs] + [("a", None), ("c", None)]
    counts = drift.value_counts(spark.createDataFrame(rows, "month string, x double"), {"x": F.col("x")}, ["month"])
    reference = drift.value_counts(spark.createDataFrame([(float(x),) for x in known], "x double"), {"x": F.col("x")})
    found = {r.month: r for r in drift.distribution_drift(counts, reference, "month").collect()}
    assert set(found) == {None, "a", "b", "c"}
    for month, xs in live.items():
        at = np.concatenate([xs, known])
        ks = max(abs((xs <= v).mean() - (known <= v).mean()) for v in at)
        assert found[month].ks == pytest.approx(ks) and found[month].live_mean == pytest.approx(xs.mean())
        assert found[month].train_mean == pytest.approx(known.mean())
    assert (found["a"].requests, found["a"].missing) == (31, 1)
    assert (found["c"].requests, found["c"].missing, found["c"].live_mean, found["c"].ks) == (1, 1, None, None)


def test_drift_without_a_reference(spark):
    df = spark.createDataFrame([(1, 2.0)], "month int, x double")
    counts = drift.value_counts(df, {"x": F.col("x")}, ["month"])
    row = drift.distribution_drift(counts, drift.value_counts(df.limit(0), {"x": F.col("x")}), "month").collect()[0]
    assert row.live_mean == 2 and row.train_mean is None and row.ks is None


def test_subgroups_cover_everyone(spark, small):
    out = monitoring.subgroup_performance(spark, small).collect()
    ids = monitoring.distinct_patients(spark, small).count()
    for dimension in ("all", "gender", "age", "risk_level"):
        assert sum(r.patients for r in out if r.dimension == dimension) == ids
    everyone = next(r for r in out if r.dimension == "all")
    assert everyone.auc > 0.7 and abs(everyone.mean_probability - everyone.positives / ids) < 0.05


def _stored(spark, rows):
    return spark.createDataFrame([(i, u, json.dumps(r) if isinstance(r, dict) else r, json.dumps(d) if isinstance(
        d, dict) else d, t) for i, u, r, d, t in rows], "id string, user_id string, prediction_result string, "
        "patient_data string, created_at timestamp_ntz")


def test_typed_assessments_unite_both_formats(spark):
    t = dt.datetime(2025, 1, 2, 23, 30)
    users = spark.createDataFrame([("u",)], "id string")
    old = {"model_used": "forest", "prediction": 1, "probability": 0.5, "risk_level": "High",
           "input_summary": {"age_years": 50, "bp_category": "Normal"}}
    new = {"model_type": None, "model_used": "m", "prediction": 1.5, "probability": "0.5", "bp_category": " Odd ",
           "input_summary": {"age": 5000000000, "age_years": 7, "bp_category": "Normal"}}
    rows = [("1", "u", old, {"a": 1}, t), ("1", "u", old, {"a": 1}, t), ("2", "u", new, {"a": 1}, None),
            ("3", None, "{}", "{}", t), ("4", "x", old, {}, t), ("5", "u", "broken {", "[]", t), ("6", "u", old, None, t)]
    found = {r.id: tuple(r)[3:] for r in log.typed_assessments(_stored(spark, rows), users).collect()}
    good = ("forest", 1, 0.5, "High", "Normal", 50)
    assert found == {"1": (t.date(), "ok", *good), "2": (None, "ok", "m", None, None, None, " Odd ", 7),
                     "3": (t.date(), "null_user", *[None] * 6), "4": (t.date(), "unknown_user", *good),
                     "5": (t.date(), "empty_result", *[None] * 6), "6": (t.date(), "empty_request", *good)}


def test_a_loaded_release_scores_as_before(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr(release, "FAMILIES", [
        release.Family("logistic_regression", models.grid(C=[1.0], penalty=["l2"])),
        release.Family("xgboost", models.grid(n_estimators=[2], learning_rate=[0.3], max_depth=[2]), kind="boosted")])
    raw = models.feature_frame(monitoring.distinct_patients(spark, small))
    scaler = FeatureScaler.fit(raw, FEATURES)
    folded = release.sampling.stratified_kfold(scaler.transform(raw), "id", "label", 2, 1).cache()
    fitted = release.fit_release(folded, scaler)
    release.save_release(spark, fitted, str(tmp_path))
    before = release.score_release(spark, raw, fitted).orderBy("id", "model_name").collect()
    loaded = release.load_release(spark, str(tmp_path))
    after = release.score_release(spark, raw, loaded).orderBy("id", "model_name").collect()
    assert set(loaded) == set(fitted) and before == after and len(after) == 3 * raw.count()
    for r in after:
        assert 0 <= r.probability <= 1
        assert (r.calibrated is None) == (r.model_name == "ensemble")
        if r.calibrated is not None:
            assert r.calibrated == pytest.approx(sum(r.fold_probabilities) / 2)
