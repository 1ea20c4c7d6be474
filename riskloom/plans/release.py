"""Publish a model release: fit every family, save all models and score patients with what was saved."""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.partitioning import materialize
from riskloom.operators import evaluate, models, sampling
from riskloom.operators.calibrate import fit_platt, isotonic_calibrator
from riskloom.operators.models import FeatureScaler, ModelBundle
from riskloom.plans.patients import distinct_patients
from riskloom.plans.selection import Family
from riskloom.plans.training import SEED
from riskloom.schemas import FEATURES
from riskloom.session import scratch_path
from riskloom.sources import files

FOLDS = 10
# One tuned candidate per family.
FAMILIES = [
    Family("logistic_regression", models.grid(C=[1.0], penalty=["l2"])),
    Family("random_forest", models.grid(n_estimators=[40], max_depth=[8], min_samples_split=[5],
                                        max_features=["sqrt"])),
    Family("gradient_boosting", models.grid(n_estimators=[30], learning_rate=[0.2], max_depth=[3])),
    Family("xgboost", models.grid(n_estimators=[20], learning_rate=[0.3], max_depth=[3]), kind="boosted"),
]
# Families that also get a calibrated model per fold.
CALIBRATED = ["logistic_regression", "random_forest", "xgboost"]


def fit_release(train: DataFrame, scaler: FeatureScaler) -> dict[str, ModelBundle]:
    """Fit all models on scaled training rows with a ``fold``; keys are paths within the release.

    ``family`` is fitted on all rows.  ``family/fold`` is fitted on the other folds, and the
    map from its score to the outcome on that fold.
    """
    folds = tuple(sorted(r["fold"] for r in train.select("fold").distinct().collect()))
    release, calibrated = {}, []
    for family in FAMILIES:
        own = folds if family.name in CALIBRATED else ()
        (whole, *fitted), = family.fit_folds(train, family.grid[:1], (None, *own), "fold")
        release[family.name] = family.bundle(whole, scaler)
        calibrated += [(fold, family.bundle(model, scaler)) for fold, model in zip(own, fitted)]

    def calibrate(task):
        fold, bundle = task
        held = bundle.score_scaled(train.where(F.col("fold") == fold), "score")
        bundle.isotonic = isotonic_calibrator(held, "score", "label")
        return f"{bundle.name}/{fold}", bundle

    with ThreadPoolExecutor(max_workers=6) as pool:
        return release | dict(pool.map(calibrate, calibrated))


def save_release(spark: SparkSession, release: dict[str, ModelBundle], path: str) -> None:
    """Save every model with its scaler, feature order and threshold, and the list of them.

    The ensemble is the mean of the families; the list names its members.
    """
    for name, bundle in release.items():
        bundle.save(spark, os.path.join(path, "models", name))
    rows = [(name, "/" not in name) for name in release]
    spark.createDataFrame(rows, "name string, in_ensemble boolean").coalesce(1) \
        .write.mode("overwrite").json(os.path.join(path, "contents"))


def load_release(spark: SparkSession, path: str) -> dict[str, ModelBundle]:
    """All models of a saved release."""
    names = [r["name"] for r in spark.read.json(os.path.join(path, "contents")).collect()]
    return {name: ModelBundle.load(spark, os.path.join(path, "models", name)) for name in names}


def score_release(spark: SparkSession, rows: DataFrame, release: dict[str, ModelBundle]) -> DataFrame:
    """Score raw feature rows with every model: one row per input row and model, the ensemble last.

    All models of a release share one scaler, so rows are scaled once.
    """
    families = [name for name in release if "/" not in name]
    keep = [c for c in rows.columns if c not in FEATURES]
    scored = materialize(spark, release[families[0]].scaler.transform(rows))
    columns = {name: f"_p{i}" for i, name in enumerate(release)}
    for name, bundle in release.items():
        scored = bundle.score_scaled(scored, columns[name])
    entries = []
    for family in families:
        folds = [F.col(columns[n]) for n in release if n.startswith(f"{family}/")]
        values = F.array(*folds) if folds else F.lit(None).cast("array<double>")
        mean = reduce(lambda a, b: a + b, folds) / len(folds) if folds else F.lit(None).cast("double")
        entries.append((family, F.col(columns[family]), values, mean))
    everyone = reduce(lambda a, b: a + b, [F.col(columns[f]) for f in families]) / len(families)
    entries.append(("ensemble", everyone, F.lit(None).cast("array<double>"), F.lit(None).cast("double")))
    return scored.select(*keep, F.inline(F.array(*[
        F.struct(F.lit(name).alias("model_name"), p.alias("probability"), values.alias("fold_probabilities"),
                 mean.alias("calibrated")) for name, p, values, mean in entries])))


def release_models(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Fit and save a release under ``output``, load it back and score every patient with it."""
    path = output or scratch_path(spark, f"release-{uuid.uuid4().hex}")
    rows = materialize(spark, sampling.split_stratified(models.feature_frame(distinct_patients(spark, folder)),
                                                        "id", "label", 0.2, SEED))
    raw = rows.where("split = 'train'").drop("split")
    scaler = FeatureScaler.fit(raw, FEATURES)
    train = materialize(spark, sampling.stratified_kfold(scaler.transform(raw), "id", "label", FOLDS, SEED), for_jvm=True)
    save_release(spark, fit_release(train, scaler), path)
    train.unpersist()
    return score_release(spark, rows, load_release(spark, path)).select(
        "id", "model_name", "label", "split", "probability", "fold_probabilities", "calibrated")


# Of the rows that aren't held out, one part in so many fits the calibration and not the models.
CALIBRATION_PARTS = 4


def calibrate_tuned_models(spark: SparkSession, folder: str, output: str | None = None,
                           families: list[Family] | None = None) -> DataFrame:
    """Give each family and their ensemble a sigmoid-calibrated variant, and score the hold-out with both.

    The sigmoid is fitted on the margin where the model has one, on patients that the models
    have not seen.  Both variants are saved under ``output``/plain and ``output``/calibrated (a
    fresh folder in the checkpoint location by default), and their metrics, as those of separate
    models, under ``output``/metrics.
    """
    path = output or scratch_path(spark, f"calibrated-{uuid.uuid4().hex}")
    rows = materialize(spark, sampling.split_stratified(models.feature_frame(distinct_patients(spark, folder)),
                                                        "id", "label", 0.2, SEED))
    raw = rows.where("split = 'train'").drop("split")
    scaler = FeatureScaler.fit(raw, FEATURES)
    dealt = materialize(spark, sampling.stratified_kfold(scaler.transform(raw), "id", "label", CALIBRATION_PARTS, SEED),
                        for_jvm=True)
    seen, unseen = dealt.where("fold > 0"), dealt.where("fold = 0")
    size = seen.count()
    with ThreadPoolExecutor(max_workers=4) as pool:
        plain = list(pool.map(lambda f: f.bundle(f.fit(seen, f.grid[0], size), scaler),
                              families or FAMILIES))
    plain.append(ModelBundle(list(plain), scaler, 0.5, "ensemble", "ensemble"))

    test = materialize(spark, scaler.transform(rows.where("split = 'test'")))
    parts = []
    for bundle in plain:
        fit = fit_platt(bundle.decision(unseen, "score"), "score", "label")
        a, b = fit["a"], fit["b"]
        calibrated = replace(bundle, calibration={"a": a, "b": b, "on": "margin"})
        bundle.save(spark, os.path.join(path, "plain", bundle.name))
        calibrated.save(spark, os.path.join(path, "calibrated", bundle.name))
        both = bundle.score_scaled(bundle.decision(calibrated.score_scaled(test, "calibrated"), "score"), "probability")
        parts.append(both.select("id", F.lit(bundle.name).alias("model_name"), "label", "score", "probability",
                                 F.lit(a).alias("a"), F.lit(b).alias("b"), "calibrated"))
    scored = materialize(spark, reduce(DataFrame.unionByName, parts))
    wide = scored.groupBy("id", "label").agg(*[
        F.max(F.when(F.col("model_name") == bundle.name, F.col(column))).alias(bundle.name + suffix)
        for bundle in plain for column, suffix in (("probability", ""), ("calibrated", "_calibrated"))])
    metrics = evaluate.compare_models(wide, "label", wide.columns[2:])
    files.write_metrics(metrics, os.path.join(path, "metrics"))
    return scored
