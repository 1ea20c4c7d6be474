"""Clinical rule sets: boundary cases and a property test against plain Python."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.operators import rules

FIELDS = ["age_years", "height", "weight", "ap_hi", "ap_lo", "cholesterol", "gluc", "smoke",
          "alco", "active", "bmi", "bp_category"]
SCHEMA = ("id long, age_years int, height int, weight double, ap_hi int, ap_lo int, "
          "cholesterol int, gluc int, smoke int, alco int, active int, bmi double, "
          "bp_category string")

# Made-up patients at the edges of the rules: one with every value just inside the Low tier,
# and one with every value just past a limit.
LOWEST = dict(age_years=44, height=170, weight=72.0, ap_hi=119, ap_lo=79, cholesterol=1, gluc=1, smoke=0, alco=0,
              active=1, bmi=24.9, bp_category="Normal")
HIGHEST = dict(age_years=65, height=170, weight=101.2, ap_hi=140, ap_lo=90, cholesterol=3, gluc=3, smoke=1, alco=1,
               active=0, bmi=35.0, bp_category="Hypertension Stage 2")

# Changes to the lowest case, with the factor count and tier they must give.
BOUNDARIES = [
    ({"ap_hi": 140}, 0, "High"), ({"ap_hi": 139}, 0, "Moderate"), ({"ap_hi": 125}, 0, "Low"),
    ({"ap_hi": 125, "bp_category": "Elevated"}, 1, "Moderate"), ({"ap_lo": 90}, 0, "High"),
    ({"ap_lo": 80}, 0, "Moderate"), ({"bmi": 25.0}, 1, "Moderate"), ({"bmi": 35.0}, 1, "Low"),
    ({"bmi": 35.0, "smoke": 1}, 2, "High"), ({"cholesterol": 2}, 1, "Moderate"),
    ({"cholesterol": 3}, 1, "Low"), ({"gluc": 3, "alco": 1}, 2, "High"),
    ({"age_years": 44, "smoke": 1}, 1, "Low"), ({"age_years": 45, "smoke": 1}, 1, "Moderate"),
    ({"age_years": 65}, 0, "Low"), ({"age_years": 65, "smoke": 1}, 1, "High"),
]


def frame(spark, records):
    rows = [tuple([i] + [r.get(f) for f in FIELDS]) for i, r in enumerate(records)]
    return spark.createDataFrame(rows, SCHEMA)


def tiers(spark, records):
    out = rules.add_risk_tier(frame(spark, records)).orderBy("id").collect()
    return [(r["risk_factors_count"], r["risk_level"]) for r in out]


def test_edges_of_the_tiers(spark):
    assert tiers(spark, [LOWEST, HIGHEST]) == [(0, "Low"), (7, "High")]


def test_boundaries(spark):
    records = [{**LOWEST, **change} for change, _, _ in BOUNDARIES]
    assert tiers(spark, records) == [(n, t) for _, n, t in BOUNDARIES]


def test_only_gender_is_high_with_seven_factors(spark):
    assert tiers(spark, [{}]) == [(7, "High")]


def test_older_rules_on_two_profiles(spark):
    df = frame(spark, [{**LOWEST, "age_years": 29}, {**LOWEST, "age_years": 30, "alco": 1}]).withColumn("p", F.lit(0.9))
    out = rules.probability_bands(rules.profile_overrides(df, "p")).orderBy("id").collect()
    assert [(r["profile"], r["probability"], r["risk_level"]) for r in out] == [
        ("young", 0.2, "Low"), ("middle", 0.45, "Moderate")]
    assert out[0]["prediction"] == 0 and out[1]["prediction"] == 0


def test_clamp_keeps_null_probability(spark):
    df = frame(spark, [HIGHEST, LOWEST]).withColumn("p", F.lit(None).cast("double"))
    out = rules.clamp_probability(rules.add_risk_tier(df), "p").orderBy("id").collect()
    assert [(r["probability"], r["prediction"]) for r in out] == [(None, 1), (None, 0)]


def python_tier(r):
    d = rules.PESSIMISTIC_DEFAULTS
    v = {k: (r.get(k) if r.get(k) is not None else d[k]) for k in d}
    n = sum([v["cholesterol"] > 1, v["gluc"] > 1, v["smoke"] == 1, v["bmi"] >= 25,
             v["alco"] == 1, v["active"] == 0, v["bp_category"] != "Normal"])
    a = v["age_years"]
    if ((a >= 65 and n >= 1) or (45 <= a < 65 and n >= 3) or v["ap_hi"] >= 140
            or v["ap_lo"] >= 90 or (v["cholesterol"] == 3 and n >= 2)
            or (v["gluc"] == 3 and n >= 2) or (v["smoke"] == 1 and n >= 3)
            or (v["bmi"] >= 35 and n >= 2)):
        return n, "High"
    if ((45 <= a < 65 and n >= 1) or (20 <= a < 45 and n >= 3) or v["ap_hi"] >= 130
            or v["ap_lo"] >= 80 or (v["ap_hi"] >= 120 and n >= 1) or v["cholesterol"] == 2
            or v["gluc"] == 2 or 25 <= v["bmi"] < 35 or v["alco"] == 1 or v["active"] == 0):
        return n, "Moderate"
    return n, "Low"


def opt(s):
    return st.one_of(st.none(), s)


record = st.fixed_dictionaries({
    "age_years": opt(st.integers(0, 90)), "ap_hi": opt(st.integers(90, 150)),
    "ap_lo": opt(st.integers(50, 95)), "cholesterol": opt(st.integers(1, 3)),
    "gluc": opt(st.integers(1, 3)), "smoke": opt(st.integers(0, 1)),
    "alco": opt(st.integers(0, 1)), "active": opt(st.integers(0, 1)),
    "bmi": opt(st.sampled_from([18.0, 24.9, 25.0, 30.0, 34.9, 35.0, 40.0])),
    "bp_category": opt(st.sampled_from(["Normal", "Elevated", "normal", " Normal", "Unknown"])),
})


@settings(max_examples=5, deadline=None)
@given(st.lists(record, min_size=1, max_size=60))
def test_tier_matches_plain_python(spark, records):
    assert tiers(spark, records) == [python_tier(r) for r in records]


@pytest.mark.parametrize("tier", rules.TIERS)
def test_tier_texts(spark, tier):
    df = spark.createDataFrame([(tier, None, None)], "risk_level string, age_years int, "
                                                     "bp_category string")
    row = rules.explain_by_tier(df).collect()[0]
    assert "age 0" in row["reason"] and "Unknown" in row["reason"]
    assert tier.lower() in row["reason"]
    assert row["advice"] == rules.TIER_ADVICE[tier]
