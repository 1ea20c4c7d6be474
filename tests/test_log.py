"""Assessment-log statistics on small logs built by the test."""

import datetime as dt
import json

from riskloom.operators import log

SCHEMA = ("id string, user_id string, prediction_result string, patient_data string, "
          "created_at timestamp_ntz")


def report(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return {(r["section"], r["name"]): r for r in log.statistics_report(df).collect()}


def test_empty_log_gives_only_total(spark):
    out = report(spark, [])
    assert list(out) == [("totals", "total")] and out[("totals", "total")]["value"] == 0.0


def test_age_bands_defaults_and_types(spark):
    # Stored assessments made up for the test.
    t = dt.datetime(2025, 1, 1)
    ages = [29, 30, 40, 41, 50, 51, 60, 61, None, "45"]
    rows = []
    for i, a in enumerate(ages):
        req = {} if a is None else {"age_years": a}
        res = {"prediction": 1 if i % 2 else 0, "probability": 0.5, "risk_level": "High"}
        rows.append((f"a{i}", "u", json.dumps(res), json.dumps(req), t + dt.timedelta(hours=i)))
    rows.append(("a10", "u", "[]", "not json", t))
    rows.append(("a10", "u", "[]", "not json", t))
    out = report(spark, rows)
    val = {k: v["value"] for k, v in out.items()}
    assert val[("totals", "total")] == 11 and val[("totals", "positive")] == 5
    assert out[("totals", "total")]["last_at"] == t + dt.timedelta(hours=9)
    assert [val[("age", b)] for b in ["< 30", "30-40", "41-50", "51-60", "> 60"]] == [
        4, 2, 2, 2, 1]
    assert val[("risk_level", "High")] == 10 and val[("risk_level", "Low")] == 0
    assert val[("bp_category", "Unknown")] == 11
    assert val[("risk_factors", "inactive")] == 0 and val[("risk_factors", "high_bp")] == 0
    assert val[("average_probability", "High")] == 0.5
    assert val[("average_probability", "Low")] == 0.0
    assert abs(val[("average_probability", "overall")] - 5.0 / 11) < 1e-12
