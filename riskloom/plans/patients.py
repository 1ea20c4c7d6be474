"""Jobs over the patient extract: rules, cleaning, encoding and profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import prepare, profile, rules
from riskloom.schemas import BP_CATEGORY_CODES, IMPUTED_COLUMNS, NUMERIC_COLUMNS
from riskloom.sources import files
from riskloom.sources.tables import read_table


def load_patients(spark: SparkSession, folder: str) -> DataFrame:
    """The raw extract, all rows (repeats included)."""
    return read_table(spark, folder, "patients")


def distinct_patients(spark: SparkSession, folder: str) -> DataFrame:
    """One row per patient id; rows sharing an id are exact copies."""
    return load_patients(spark, folder).dropDuplicates(["id"])


# ------------------------------------------------------------------- rules

def risk_factor_count(spark: SparkSession, folder: str) -> DataFrame:
    """The seven risk-factor flags and their count for every patient."""
    df = rules.add_risk_factors(distinct_patients(spark, folder))
    return df.select("id", "risk_factors_count", "f_cholesterol", "f_gluc", "f_smoke", "f_bmi",
                     "f_alco", "f_active", "f_bp")


def risk_tier(spark: SparkSession, folder: str) -> DataFrame:
    """The newer rule set's tier for every patient."""
    df = rules.add_risk_tier(distinct_patients(spark, folder))
    return df.select("id", "risk_factors_count", "risk_level")


def explain_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Tier, reason and advice text for every patient."""
    df = rules.explain_by_tier(rules.add_risk_tier(distinct_patients(spark, folder)))
    return df.select("id", "risk_level", "reason", "advice")


# ---------------------------------------------------------- preparation

def encode_bp_category(spark: SparkSession, folder: str) -> DataFrame:
    """The blood-pressure category code under all five unknown-value policies."""
    df = distinct_patients(spark, folder).select("id", "bp_category_encoded")
    mode = prepare.fit_category_mode(df, "bp_category_encoded")
    for policy in prepare.ENCODING_POLICIES:
        df = prepare.encode_ordinal(df, "bp_category_encoded", policy, out=f"enc_{policy}",
                                    mode_value=mode)
    return df


def impute_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Missing numeric values filled with each column's most frequent value."""
    df = distinct_patients(spark, folder).select("id", *IMPUTED_COLUMNS)
    return prepare.impute_mode(df, IMPUTED_COLUMNS)


def impute_median_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Missing numeric values filled with approximate medians (rank error 0.001)."""
    df = distinct_patients(spark, folder).select("id", *IMPUTED_COLUMNS)
    return prepare.impute_median(df, IMPUTED_COLUMNS, exact=False, relative_error=0.001)


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Only the complete patient records."""
    return prepare.drop_incomplete(distinct_patients(spark, folder))


def decode_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Coded fields as display words."""
    df = distinct_patients(spark, folder).select("id", "gender", "cholesterol", "gluc", "smoke",
                                                 "alco", "active", "cardio")
    return prepare.decode_labels(df)


def sample_patients(spark: SparkSession, folder: str, fraction: float = 0.01,
                    seed: int = 42) -> DataFrame:
    """A seeded 1% Bernoulli sample, the same whatever the partitioning."""
    return prepare.sample_rows(load_patients(spark, folder), fraction, seed)


# -------------------------------------------------------------- profiling

def describe_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics with exact interpolated quartiles."""
    return profile.describe_columns(distinct_patients(spark, folder), NUMERIC_COLUMNS)


def describe_columns_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics with approximate quartiles (rank error 0.001)."""
    return profile.describe_columns(distinct_patients(spark, folder), NUMERIC_COLUMNS,
                                    approx=True)


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Type, present and missing counts and word counts of every column."""
    return profile.profile_columns(load_patients(spark, folder))


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of each outcome class."""
    return profile.class_distribution(distinct_patients(spark, folder), "cardio") \
        .select("cardio", F.col("n").cast("long"), "share")


def histogram(spark: SparkSession, folder: str, bins: int = 30) -> DataFrame:
    """Equal-width histograms of the numeric columns."""
    return profile.histogram(distinct_patients(spark, folder), NUMERIC_COLUMNS, bins)


def histogram_by_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Every measure among healthy and diseased patients, in bins that its values decide."""
    return profile.histogram(distinct_patients(spark, folder), IMPUTED_COLUMNS, "auto",
                             {"healthy": F.col("cardio") == 0, "diseased": F.col("cardio") == 1})


def kernel_density(spark: SparkSession, folder: str, points: int = 200) -> DataFrame:
    """Gaussian density curves of the numeric columns."""
    return profile.kernel_density(distinct_patients(spark, folder), NUMERIC_COLUMNS, points)


def qq_normal(spark: SparkSession, folder: str) -> DataFrame:
    """Normal Q-Q points of the numeric columns."""
    return profile.qq_normal(distinct_patients(spark, folder), NUMERIC_COLUMNS)


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pairwise Pearson correlations of the numeric columns."""
    return profile.correlation_matrix(distinct_patients(spark, folder), NUMERIC_COLUMNS)


def patient_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, out-of-range, out-of-domain, inconsistent and repeated entries."""
    return profile.quality_report(load_patients(spark, folder), "id",
                                  categories={"bp_category": list(BP_CATEGORY_CODES)})


# Features that an extract should bring, in the order in which they are returned.
EXTRACT_FEATURES = ["age", "gender", "height", "weight", "ap_hi", "ap_lo", "cholesterol", "gluc", "smoke", "alco",
                    "active", "age_years", "bmi", "pulse"]


def import_extract(spark: SparkSession, path: str, output: str, features: list[str] | None = None) -> DataFrame:
    """Read a patient extract from a CSV file into typed training columns.

    Columns are found by name.  Features that the file lacks are left out and listed in
    ``output``/absent; ``unreadable`` names those of a record that hold something else than a
    number.  The records are written to ``output``/patients and read back.
    """
    raw = files.read_csv_text(spark, path)
    picked, absent = prepare.pick_features(raw, features or EXTRACT_FEATURES, keep=("id", "cardio", "bp_category"))
    found = [c for c in picked.columns if c not in ("id", "cardio", "bp_category")]
    typed = prepare.cast_features(picked, found, "unreadable").select(
        F.col("id").cast("bigint"), F.col("cardio").cast("int").alias("label"), *found, "bp_category", "unreadable")
    typed.write.parquet(f"{output}/patients")
    spark.createDataFrame([(c,) for c in absent], "feature string").write.json(f"{output}/absent")
    return spark.read.parquet(f"{output}/patients")
