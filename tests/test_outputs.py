"""Jobs' written outputs: split outputs, prepared table, metrics file round trip."""

import datetime as dt
import os

from pyspark.sql import functions as F

from riskloom.operators import log as log_ops
from riskloom.plans import training
from riskloom.sources.tables import read_table


def test_user_key_split_outputs(spark, tmp_path):
    t = dt.datetime(2025, 1, 1)
    logdf = spark.createDataFrame([("a", "u1", "{}", "{}", t), ("b", None, "{}", "{}", t),
                                   ("c", "zz", "{}", "{}", t)],
                                  "id string, user_id string, prediction_result string, "
                                  "patient_data string, created_at timestamp_ntz")
    users = spark.createDataFrame([("u1",)], "id string")
    checked = log_ops.split_by_user_key(logdf, users, str(tmp_path / "checked"))
    assert sorted((r["id"], r["status"]) for r in checked.collect()) == [
        ("a", "ok"), ("b", "null_user"), ("c", "unknown_user")]
    ok = spark.read.parquet(str(tmp_path / "checked/status=ok"))
    assert [r["id"] for r in ok.collect()] == ["a"] and ok.columns == logdf.columns


def test_prepared_table_and_scaler_saved(spark, small, tmp_path):
    prepared, scaler = training.prepare_training_table(read_table(spark, small, "patients"))
    training.save_prepared(spark, prepared, scaler, str(tmp_path / "prep"))
    back = spark.read.parquet(str(tmp_path / "prep" / "table"))
    assert back.count() == prepared.count()
    text = spark.read.text(str(tmp_path / "prep" / "scaler")).collect()[0][0]
    assert training.FeatureScaler.from_json(text).means == scaler.means
    n = prepared.count()
    assert prepared.where(F.col("split") == "test").count() == -(-n // 5)
    stats = prepared.agg(*[F.avg(f).alias(f) for f in training.FEATURES]).collect()[0]
    assert all(abs(stats[f]) < 1e-9 for f in training.FEATURES)
