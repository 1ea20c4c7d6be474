"""Schemas of the service's tables and the model's feature order."""

from __future__ import annotations

from pyspark.sql import types as T

PATIENTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("ap_hi", T.IntegerType()),
    T.StructField("ap_lo", T.IntegerType()),
    T.StructField("cholesterol", T.IntegerType()),
    T.StructField("gluc", T.IntegerType()),
    T.StructField("smoke", T.IntegerType()),
    T.StructField("alco", T.IntegerType()),
    T.StructField("active", T.IntegerType()),
    T.StructField("cardio", T.IntegerType()),
    T.StructField("age_years", T.IntegerType()),
    T.StructField("bmi", T.DoubleType()),
    T.StructField("bp_category", T.StringType()),
    T.StructField("bp_category_encoded", T.StringType()),
])

USERS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

PREDICTIONS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("prediction_result", T.StringType()),
    T.StructField("patient_data", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

SCORE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

SIGNUPS = T.StructType([
    T.StructField("signup_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

ROLE_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("new_role", T.StringType()),
    T.StructField("changed_at", T.TimestampNTZType()),
])

MODEL_METRICS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("precision", T.DoubleType()),
    T.StructField("recall", T.DoubleType()),
    T.StructField("f1", T.DoubleType()),
    T.StructField("auc", T.DoubleType()),
    T.StructField("training_time", T.DoubleType()),
    T.StructField("optimal_threshold", T.DoubleType()),
    T.StructField("best_params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("trained_at", T.TimestampNTZType()),
])

IMAGE_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampNTZType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

EMBEDDINGS = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("label", T.IntegerType()),
])

TABLE_SCHEMAS = {
    "patients": PATIENTS,
    "users": USERS,
    "predictions": PREDICTIONS,
    "score_requests": SCORE_REQUESTS,
    "signups": SIGNUPS,
    "role_changes": ROLE_CHANGES,
    "model_metrics": MODEL_METRICS,
    "image_files": IMAGE_FILES,
    "embeddings": EMBEDDINGS,
}

# Numeric columns of the patient extract, in table order (profiling inputs).
NUMERIC_COLUMNS = ["age", "gender", "height", "weight", "ap_hi", "ap_lo", "cholesterol",
                   "gluc", "smoke", "alco", "active", "cardio", "age_years", "bmi"]

# The same without the label: the columns imputation fills.
IMPUTED_COLUMNS = [c for c in NUMERIC_COLUMNS if c != "cardio"]

# The model's 14 inputs, in the order the fitted models expect them.
FEATURES = ["age", "gender", "height", "weight", "ap_hi", "ap_lo", "cholesterol", "gluc",
            "smoke", "alco", "active", "age_years", "bmi", "bp_category_numeric"]

# Blood-pressure categories and their ordinal codes.
BP_CATEGORY_CODES = {
    "Normal": 0,
    "Elevated": 1,
    "Hypertension Stage 1": 2,
    "Hypertension Stage 2": 3,
    "Hypertensive Crisis": 4,
}
