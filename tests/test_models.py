"""Fitted operators: optimality, monotonicity, exactness and round trips."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import evaluate, models, networks, sampling
from riskloom.plans import training

FEATS = ["a", "b", "c"]


def synthetic(spark, n=600, seed=0):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    p = 1 / (1 + np.exp(-(1.5 * x[:, 0] - x[:, 1] + 0.3)))
    y = (rng.random(n) < p).astype(int)
    rows = [(i, int(y[i]), *map(float, x[i])) for i in range(n)]
    return spark.createDataFrame(rows, "id long, label int, a double, b double, c double"), x, y


def test_logistic_gradient_is_zero(spark):
    df, x, y = synthetic(spark)
    C = 1.0
    model = models.fit_pipeline(df, models.logistic(C, "l2", len(y), tol=1e-12), FEATS)
    lr = model.stages[-1]
    w = lr.coefficients.toArray()
    b = lr.intercept
    p = 1 / (1 + np.exp(-(x @ w + b)))
    grad_w = C * x.T @ (p - y) + w
    grad_b = C * np.sum(p - y)
    assert np.abs(grad_w).max() < 1e-3 and abs(grad_b) < 1e-3


def test_smote_balances_and_interpolates(spark):
    df, _, _ = synthetic(spark, 300, seed=2)
    out = sampling.smote(df, "id", "label", FEATS, k=3, seed=42)
    counts = {r["label"]: r["count"] for r in out.groupBy("label").count().collect()}
    assert counts[0] == counts[1]
    orig = df.count()
    assert out.where(~F.col("synthetic")).count() == orig
    synth = out.where("synthetic").collect()
    assert all(r["id"] is None for r in synth)


def test_bundle_round_trip(spark, tmp_path):
    df, _, y = synthetic(spark, 300)
    scaler = models.FeatureScaler.fit(df, FEATS)
    model = models.fit_pipeline(scaler.transform(df), models.logistic(1.0, "l2", 300), FEATS)
    bundle = models.ModelBundle(model, scaler, 0.42)
    bundle.save(spark, str(tmp_path / "model"))
    loaded = models.load_serving_model(spark, str(tmp_path))
    a = [r["probability"] for r in bundle.score(df).orderBy("id").collect()]
    b = [r["probability"] for r in loaded.score(df).orderBy("id").collect()]
    assert a == b and loaded.threshold == 0.42


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_multiclass_folds_do_no_worse_than_the_most_frequent_label(spark, data_root, scale):
    rows = training.train_multiclass_kfold(spark, f"{data_root}/{scale}", epochs=2).collect()
    labels = [r.label for r in rows]
    assert sum(r.label == r.predicted for r in rows) >= max(map(labels.count, set(labels)))
    assert all(min(r.probs) >= 0 and abs(sum(r.probs) - 1) < 1e-6 for r in rows)


def test_networks_are_kept_at_their_best_epoch(spark, tmp_path):
    rng = np.random.default_rng(3)
    labels = rng.integers(0, 3, 240)
    points = rng.normal(size=(240, 4)) + 3 * np.eye(4)[labels]
    rows = [(i, [float(v) for v in x], int(c)) for i, (x, c) in enumerate(zip(points, labels))]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(str(tmp_path / "embeddings.parquet"))
    found = training.train_multiclass_kfold(spark, str(tmp_path), k=3, epochs=3, output=str(tmp_path / "out")).collect()
    assert np.mean([r.label == r.predicted for r in found]) > 0.85
    history = networks.mark_peaks(spark.read.parquet(str(tmp_path / "out/epochs"))).collect()
    assert len(history) == 9 and sum(r.best for r in history) == 3 and sum(r.chosen for r in history) == 1
    for fold in range(3):
        own = sorted((r for r in history if r.fold == fold), key=lambda r: (-r.accuracy, r.epoch))
        assert own[0].best
    assert sum(r.n for r in history if r.best) == 240
    top = max(r.accuracy for r in history)
    assert next(r for r in history if r.chosen).accuracy == top


def test_folds_are_judged_at_their_peak(spark):
    # Fold 0 is right once in epoch 1 and twice in epochs 2 and 3; fold 1 is right once at most.
    rows = [(f, e, 1, p, [0.0, 1.0]) for f, e, p in
            [(0, 1, 1), (0, 1, 0), (0, 2, 1), (0, 2, 1), (0, 3, 1), (0, 3, 1), (1, 1, 0), (1, 1, 0), (1, 2, 1), (1, 2, 0)]]
    df = spark.createDataFrame(rows, "fold int, epoch int, label int, predicted int, logits array<double>")
    found = evaluate.fold_summary(df, "fold", "label", "predicted", "logits", "epoch").collect()
    assert {(r.fold, r.epoch, r.n, r.accuracy, r.best) for r in found} == {(0, 2, 2, 1.0, True), (1, 2, 2, 0.5, False)}
