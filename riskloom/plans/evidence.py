"""Evidence beside a model's score: examined patients who resemble the request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions import json as J
from riskloom.functions.columns import nan_to_null
from riskloom.operators.neighbors import nearest
from riskloom.operators.requests import FORM_CHOICES, FORM_RANGES, allowed_value
from riskloom.plans.patients import distinct_patients
from riskloom.plans.sql_requests import BODIES, number
from riskloom.sources.tables import read_table

COMPARED = ["age_years", "gender", "height", "weight", "ap_hi", "ap_lo", "cholesterol", "gluc", "smoke", "alco", "active"]


def _in_limits() -> Column:
    """Whether all compared values are there and inside the form's limits."""
    valid = F.lit(True)
    for c in COMPARED:
        valid &= F.coalesce(allowed_value(F.col(c), c), F.lit(False))
    return valid


def comparable_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The compared values of each valid request by ``key``.

    Copies are dropped after the bodies are read.  The limits then test numbers, and don't read
    the body again for each of them.
    """
    obj = J.parse_object("body")
    return read_table(spark, folder, "score_requests").select(
        F.col("request_id").alias("key"), *[J.number_field(obj, c).alias(c) for c in COMPARED]) \
        .dropDuplicates(["key"]).where(_in_limits())


def similar_patients(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` patients nearest to each valid request, and the share of them with the disease.

    Only requests and patients with all values inside the form's limits are compared, so that
    entry errors don't distort distances.  Every feature is divided by its deviation over those
    patients; one that is the same for all of them is left out.
    """
    asked = comparable_requests(spark, folder)
    known = distinct_patients(spark, folder).select(
        F.col("id").alias("key"), "cardio", *[nan_to_null(F.col(c).cast("double")).alias(c) for c in COMPARED]).where(_in_limits())
    spread = known.agg(*[F.stddev_samp(c).alias(c) for c in COMPARED]).first()
    vector = F.array(*[F.col(c) / spread[c] for c in COMPARED if spread[c]] or [F.lit(0.0)]).alias("vec")
    found = nearest(asked.select("key", vector), known.select("key", vector), k)
    of_request = Window.partitionBy("request_id")
    return found.join(known.select(F.col("key").alias("n"), "cardio"), "n").select(
        F.col("q").alias("request_id"), "rank", F.col("n").alias("patient_id"), F.col("dist").alias("distance"), "cardio") \
        .withColumn("disease_share", F.avg("cardio").over(of_request))


def _allowed(column: str, name: str) -> str:
    if name in FORM_RANGES:
        return f"{column} BETWEEN {FORM_RANGES[name][0]} AND {FORM_RANGES[name][1]}"
    return f"{column} IN ({', '.join(map(str, FORM_CHOICES[name]))})"


SIMILAR_PATIENTS_SQL = BODIES + """,
numbers AS (SELECT request_id, """ + ", ".join(f"{number(c)} AS {c}" for c in COMPARED) + """ FROM b),
q AS (SELECT * FROM numbers WHERE """ + " AND ".join(_allowed(c, c) for c in COMPARED) + """),
p AS (SELECT DISTINCT ON (id) id, cardio, """ + ", ".join(COMPARED) + """ FROM patients
  WHERE """ + " AND ".join(_allowed(c, c) for c in COMPARED) + """),
s AS (SELECT """ + ", ".join(f"nullif(stddev_samp({c}), 0) AS {c}" for c in COMPARED) + """ FROM p),
d AS (SELECT request_id, id, p.cardio, round(sqrt(""" + " + ".join(
    f"coalesce(pow(q.{c} / s.{c} - p.{c} / s.{c}, 2), 0)" for c in COMPARED) + """), 9) AS distance FROM q, p, s),
n AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY distance, id) AS rank FROM d)
SELECT request_id, CAST(rank AS INT) AS rank, id AS patient_id, distance, cardio,
  avg(cardio) OVER (PARTITION BY request_id) AS disease_share
FROM n WHERE rank <= 5
"""
