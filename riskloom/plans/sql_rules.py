"""Reference SQL (DuckDB dialect) for the rule-set jobs over the patient extract.

Each statement restates what its job returns, over a view named after the
table; tests run both and compare the rows.
"""

# The pessimistically defaulted rule inputs, one row per patient id.
_DEFAULTED = """
WITH p AS (SELECT DISTINCT ON (id) * FROM patients),
d AS (
  SELECT id, cardio, ap_hi AS raw_ap_hi, age_years AS raw_age, bp_category AS raw_bp,
    coalesce(age_years, 0) AS age_years,
    coalesce(cholesterol, 3) AS cholesterol,
    coalesce(gluc, 3) AS gluc,
    coalesce(CASE WHEN isnan(bmi) THEN NULL ELSE bmi END, 30.0) AS bmi,
    coalesce(smoke, 1) AS smoke,
    coalesce(alco, 1) AS alco,
    coalesce(active, 0) AS active,
    coalesce(ap_hi, 140) AS ap_hi,
    coalesce(ap_lo, 90) AS ap_lo,
    coalesce(bp_category, 'Unknown') AS bp_category
  FROM p),
f AS (
  SELECT *,
    CAST(cholesterol > 1 AS INT) AS f_cholesterol,
    CAST(gluc > 1 AS INT) AS f_gluc,
    CAST(smoke = 1 AS INT) AS f_smoke,
    CAST(bmi >= 25 AS INT) AS f_bmi,
    CAST(alco = 1 AS INT) AS f_alco,
    CAST(active = 0 AS INT) AS f_active,
    CAST(bp_category <> 'Normal' AS INT) AS f_bp
  FROM d),
n AS (
  SELECT *, f_cholesterol + f_gluc + f_smoke + f_bmi + f_alco + f_active + f_bp AS n FROM f),
t AS (
  SELECT *,
    CASE
      WHEN (age_years >= 65 AND n >= 1) OR (age_years >= 45 AND age_years < 65 AND n >= 3)
        OR ap_hi >= 140 OR ap_lo >= 90 OR (cholesterol = 3 AND n >= 2) OR (gluc = 3 AND n >= 2)
        OR (smoke = 1 AND n >= 3) OR (bmi >= 35 AND n >= 2) THEN 'High'
      WHEN (age_years >= 45 AND age_years < 65 AND n >= 1)
        OR (age_years >= 20 AND age_years < 45 AND n >= 3) OR ap_hi >= 130 OR ap_lo >= 80
        OR (ap_hi >= 120 AND n >= 1) OR cholesterol = 2 OR gluc = 2 OR (bmi >= 25 AND bmi < 35)
        OR alco = 1 OR active = 0 THEN 'Moderate'
      ELSE 'Low' END AS risk_level
  FROM n)
"""

RISK_FACTOR_COUNT_SQL = _DEFAULTED + """
SELECT id, CAST(n AS INT) AS risk_factors_count, f_cholesterol, f_gluc, f_smoke, f_bmi, f_alco,
  f_active, f_bp
FROM t
"""

RISK_TIER_SQL = _DEFAULTED + """
SELECT id, CAST(n AS INT) AS risk_factors_count, risk_level FROM t
"""

# Tier rows with the stand-in pressure score and the older rule set's profile, for
# the stand-in queries that build on them.
DEFAULTED_PATIENTS_SQL = _DEFAULTED
