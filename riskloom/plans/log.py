"""Jobs over the assessment log, the accounts table and the metrics file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import display_name
from riskloom.operators import accounts, log
from riskloom.session import checkpoint_dir
from riskloom.sources.files import append_new
from riskloom.sources.tables import read_table

# Tie order when two models of a run share the best AUC: the project's
# model families first, in this order, then other names alphabetically.
MODEL_ORDER = ["logistic_regression", "random_forest", "gradient_boosting", "xgboost", "ensemble"]


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return log.dedupe_log(read_table(spark, folder, "predictions"))


def _fresh(spark: SparkSession, name: str) -> str:
    import uuid

    from riskloom.session import scratch_path

    return scratch_path(spark, f"{name}-{uuid.uuid4().hex}")


def dedupe_assessment_log(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The log with one row per assessment id, written to ``output`` and read back."""
    target = output or _fresh(spark, "log-deduplicated")
    _log(spark, folder).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def enforce_user_fk(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Each assessment's account-reference status: ok, null_user or unknown_user.

    The rows are written once, to one folder under ``output`` for each status.
    """
    checked = log.split_by_user_key(_log(spark, folder), read_table(spark, folder, "users"),
                                    output or _fresh(spark, "log-user-check"))
    return checked.select("id", "user_id", "status")


def _raw_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "predictions")


def admin_prediction_listing(spark: SparkSession, folder: str) -> DataFrame:
    """All assessments of known accounts with decoded fields, numbered newest first."""
    raw = _raw_log(spark, folder)
    out = log.assessment_listing(raw, read_table(spark, folder, "users"))
    return out.select("id", "user_id", "username", "created_at", "prediction", "probability",
                      "risk_level", "age_years", "ap_hi", "ap_lo", "cholesterol",
                      F.col("position").cast("long"))


def user_prediction_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every account's assessments ranked newest first."""
    raw = _raw_log(spark, folder)
    return log.user_history(raw, read_table(spark, folder, "users"))


def statistics_report(spark: SparkSession, folder: str) -> DataFrame:
    """The admin dashboard's population statistics over the log."""
    raw = _raw_log(spark, folder)
    return log.statistics_report(raw)


def stored_result_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stored tier and factor count against a recomputation from the stored request."""
    raw = _raw_log(spark, folder)
    return log.result_audit(raw)


def lookup_users_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk lookup of the sign-up batch's names in the accounts table."""
    return accounts.lookup_by_name(read_table(spark, folder, "users"),
                                   read_table(spark, folder, "signups"))


def register_users(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The outcome of each sign-up request; the new accounts snapshot goes to ``output``."""
    users = read_table(spark, folder, "users")
    out = accounts.register_users(users, read_table(spark, folder, "signups"))
    target = output or _fresh(spark, "accounts-after-signup")
    accounts.accounts_after_signup(users, out).write.mode("overwrite").parquet(target)
    return out.drop("requested_at")


def update_user_roles(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The accounts table after the role-change batch.

    Writes the new snapshot to ``output``/accounts and the changes naming no
    account to ``output``/unknown_changes.
    """
    users = read_table(spark, folder, "users")
    changes = read_table(spark, folder, "role_changes")
    updated = accounts.apply_role_changes(users, changes)
    target = output or _fresh(spark, "accounts-after-roles")
    updated.write.mode("overwrite").parquet(f"{target}/accounts")
    accounts.unknown_role_changes(users, changes).write.mode("overwrite") \
        .parquet(f"{target}/unknown_changes")
    return updated


def best_model_per_run(metrics: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Each run's model with the highest AUC (fixed family order, then name, on ties)."""
    order = MODEL_ORDER if order is None else order
    place = F.array_position(F.array(*[F.lit(m) for m in order]), F.col("model_name"))
    rank = F.coalesce(F.nullif(place, F.lit(0)), F.lit(len(order) + 1))
    best = metrics.groupBy("run_id").agg(F.min_by(
        F.struct("model_name", "auc", "optimal_threshold", "trained_at"),
        F.struct((-F.col("auc")).alias("a"), rank.alias("r"), F.col("model_name").alias("m")))
        .alias("b"))
    return best.select("run_id", F.col("b.model_name").alias("model_name"),
                       display_name(F.col("b.model_name")).alias("display_name"),
                       F.col("b.auc").alias("auc"),
                       F.coalesce(F.col("b.optimal_threshold"), F.lit(0.5)).alias("threshold"),
                       F.col("b.trained_at").alias("trained_at"))


def best_model_selection(spark: SparkSession, folder: str, metrics_path: str | None = None) -> DataFrame:
    """The serving choice per training run from the published metrics.

    The metrics travel as the serving side receives them: written as JSON
    (to ``metrics_path``, or a fresh folder under the checkpoint location)
    and read back with the metrics schema before the choice is made.
    """
    import uuid

    from riskloom.session import scratch_path
    from riskloom.sources import files

    path = metrics_path or scratch_path(spark, f"metrics-{uuid.uuid4().hex}")
    files.write_metrics(read_table(spark, folder, "model_metrics"), path)
    return best_model_per_run(files.read_metrics(spark, path))


def unknown_role_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Role changes that name no account (or no account at all)."""
    return accounts.unknown_role_changes(read_table(spark, folder, "users"),
                                         read_table(spark, folder, "role_changes"))


def account_activity(spark: SparkSession, folder: str) -> DataFrame:
    """How much each account uses the service."""
    once = read_table(spark, folder, "predictions").select("id", "user_id", "created_at").dropDuplicates(["id"])
    return log.account_activity(read_table(spark, folder, "users"), once)


def assessment_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Assessments per day and risk tier."""
    once = read_table(spark, folder, "predictions").select("id", "prediction_result", "created_at")
    return log.assessment_trend(once.dropDuplicates(["id"]))


def build_assessment_store(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """One typed row per assessment; the good ones are added to a store divided by day.

    The store is ``output``/store and the bad rows, with their status, are in
    ``output``/quarantine.  A rerun or a late delivery adds only assessments that the
    store does not hold yet; the quarantine always shows the latest delivery.
    """
    target = output or _fresh(spark, "assessment-store")
    checkpoint_dir(spark)
    rows = log.typed_assessments(read_table(spark, folder, "predictions"),
                                 read_table(spark, folder, "users")).checkpoint()
    append_new(spark, rows.where("status = 'ok'"), f"{target}/store", "id", divide_by="day")
    rows.where("status <> 'ok'").write.mode("overwrite").parquet(f"{target}/quarantine")
    return rows
