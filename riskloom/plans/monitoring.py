"""Watch a deployed model: drift of its inputs and its quality by group of patients."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import json as J
from riskloom.functions.columns import nan_to_null
from riskloom.functions.partitioning import materialize
from riskloom.operators import drift, evaluate, models, rules, sampling, summaries
from riskloom.operators.log import AGE_BANDS
from riskloom.operators.models import FeatureScaler
from riskloom.plans.patients import distinct_patients
from riskloom.plans.training import SEED
from riskloom.schemas import FEATURES
from riskloom.session import scratch_path
from riskloom.sources.tables import read_table

DRIFT_FEATURES = ["age_years", "gender", "height", "weight", "ap_hi", "ap_lo", "cholesterol", "gluc", "smoke",
                  "alco", "active", "bmi"]


def _monthly_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """The inputs of each request, which counts once, with the first day of its month."""
    asked = read_table(spark, folder, "score_requests").select(
        "request_id", F.trunc(F.col("received_at").cast("date"), "month").alias("month"),
        J.parse_object(F.col("body")).alias("body"))
    return asked.select("request_id", "month", *[J.number_field(F.col("body"), f).alias(f) for f in DRIFT_FEATURES]) \
        .dropDuplicates(["request_id"])


def running_input_profile(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Profile of all request inputs up to each month, merged from stored monthly summaries.

    Only months that ``store`` (a fresh folder in the checkpoint location by default) has no
    summary of are read from the requests.
    """
    kept = summaries.add_periods(_monthly_inputs(spark, folder), {f: F.col(f) for f in DRIFT_FEATURES}, "month",
                                 store or scratch_path(spark, f"input-summaries-{uuid.uuid4().hex}"))
    return summaries.running_profile(kept, "month").withColumnRenamed("rows", "requests")


def input_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's scoring requests against the training extract, feature by feature."""
    asked = _monthly_inputs(spark, folder)
    live = materialize(spark, drift.value_counts(asked, {f: F.col(f) for f in DRIFT_FEATURES}, ["month"]))
    learned = materialize(spark, drift.value_counts(distinct_patients(spark, folder), {
        f: nan_to_null(F.col(f)) for f in DRIFT_FEATURES}))
    return drift.distribution_drift(live, learned, "month")


def out_of_fold_scores(spark: SparkSession, patients: DataFrame, folds: int = 5) -> DataFrame:
    """(id, label, probability) from logistic models that were fitted, with imputing and scaling, without the row."""
    data = materialize(spark, sampling.stratified_kfold(models.feature_frame(patients), "id", "label", folds, SEED),
                       for_jvm=True)
    parts = []
    for fold in range(folds):
        train = data.where(F.col("fold") != fold)
        scaler = FeatureScaler.fit(train, FEATURES)
        model = models.fit_pipeline(scaler.transform(train), models.logistic(1.0, "l2", train.count(), tol=1e-6))
        held = scaler.transform(data.where(F.col("fold") == fold))
        parts.append(models.class1_probability(model, held).select("id", "label", "probability"))
    return materialize(spark, sampling.union_splits(*parts))


def _age_band(age: Column) -> Column:
    band = F.when(age.isNull(), "unknown")
    for name, op, bound in AGE_BANDS:
        band = band.when(age < bound if op == "lt" else age <= bound, name) if bound else band.otherwise(name)
    return band


def subgroup_performance(spark: SparkSession, folder: str) -> DataFrame:
    """The risk model's quality by gender, age band and risk tier, on patients it never saw."""
    patients = distinct_patients(spark, folder)
    groups = rules.add_risk_tier(patients).select("id", F.array(*[
        F.struct(F.lit(dimension).alias("dimension"), c.alias("subgroup")) for dimension, c in {
            "all": F.lit("all"),
            "gender": F.coalesce(F.col("gender").cast("string"), F.lit("unknown")),
            "age": _age_band(nan_to_null(F.col("age_years"))),
            "risk_level": F.col("risk_level")}.items()]).alias("groups"))
    scored = out_of_fold_scores(spark, patients).join(groups, "id") \
        .select("label", "probability", F.inline("groups")).cache()
    by = ["dimension", "subgroup"]
    positive, flagged = F.col("label") == 1, F.col("probability") >= 0.5
    figures = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("patients"), F.count_if(positive).alias("positives"),
        F.avg(F.when(positive, flagged.cast("double"))).alias("sensitivity"),
        F.avg(F.when(~positive, (~flagged).cast("double"))).alias("specificity"),
        F.avg("probability").alias("mean_probability"))
    auc = evaluate.roc_auc(scored, "label", "probability", by).select(*by, "auc")
    return figures.join(auc, by, "left").select(*by, "patients", "positives", "auc", "sensitivity", "specificity",
                                                "mean_probability")
