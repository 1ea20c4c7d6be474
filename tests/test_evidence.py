"""Requests that are compared with examined patients."""

import json

from riskloom.plans import evidence

# Made up for the test.
VALUES = {"age_years": 50, "gender": 1, "height": 170, "weight": 70.5, "ap_hi": 120, "ap_lo": 80, "cholesterol": 1,
          "gluc": 1, "smoke": 0, "alco": 0, "active": 1}


def test_limits_are_tested_without_reading_bodies_again(spark, tmp_path):
    bodies = [VALUES, VALUES, VALUES | {"height": 60}, VALUES | {"weight": "70"}, {}]
    rows = [(max(i, 1), None, None, json.dumps(body)) for i, body in enumerate(bodies)]
    spark.createDataFrame(rows, "request_id long, user_id string, received_at timestamp, body string") \
        .write.parquet(str(tmp_path / "score_requests.parquet"))
    asked = evidence.comparable_requests(spark, str(tmp_path))
    assert [r.asDict() for r in asked.collect()] == [{"key": 1} | VALUES]
    plan = asked._jdf.queryExecution().optimizedPlan().toString().splitlines()
    filters = [line for line in plan if "Filter" in line]
    assert filters and not any("body" in line for line in filters)
