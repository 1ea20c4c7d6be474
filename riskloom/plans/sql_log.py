"""Reference SQL (DuckDB dialect) for the assessment-log and account jobs.

JSON payloads follow the same typing rules as the jobs: a field counts only
when its JSON type matches (numbers for measures, strings for labels), and a
payload that is not a JSON object counts as {}.
"""


def _obj(col: str) -> str:
    return (f"CASE WHEN NOT coalesce(json_valid({col}), false) THEN '{{}}' "
            f"WHEN json_type({col}) = 'OBJECT' THEN {col} ELSE '{{}}' END")


def _num(obj: str, key: str) -> str:
    return (f"CASE WHEN json_type({obj}, '$.{key}') IN ('UBIGINT', 'BIGINT', 'DOUBLE', "
            f"'HUGEINT') THEN CAST(json_extract({obj}, '$.{key}') AS DOUBLE) END")


def _whole(obj: str, key: str) -> str:
    x = _num(obj, key)
    return f"CASE WHEN {x} = floor({x}) THEN CAST({x} AS INT) END"


def _str(obj: str, key: str) -> str:
    return (f"CASE WHEN json_type({obj}, '$.{key}') = 'VARCHAR' "
            f"THEN json_extract_string({obj}, '$.{key}') END")


_LOG = "(SELECT DISTINCT ON (id) * FROM predictions)"

DEDUPE_ASSESSMENT_LOG_SQL = f"SELECT * FROM {_LOG}"

ENFORCE_USER_FK_SQL = f"""
SELECT l.id, l.user_id,
  CASE WHEN l.user_id IS NULL THEN 'null_user'
    WHEN NOT EXISTS (SELECT 1 FROM users u WHERE u.id = l.user_id) THEN 'unknown_user'
    ELSE 'ok' END AS status
FROM {_LOG} l
"""

ADMIN_PREDICTION_LISTING_SQL = f"""
WITH j AS (
  SELECT l.*, u.username, {_obj('l.prediction_result')} AS r, {_obj('l.patient_data')} AS d
  FROM {_LOG} l JOIN users u ON u.id = l.user_id)
SELECT id, user_id, username, created_at,
  {_whole('r', 'prediction')} AS prediction, {_num('r', 'probability')} AS probability,
  {_str('r', 'risk_level')} AS risk_level, {_whole('d', 'age_years')} AS age_years,
  {_whole('d', 'ap_hi')} AS ap_hi, {_whole('d', 'ap_lo')} AS ap_lo,
  {_whole('d', 'cholesterol')} AS cholesterol,
  row_number() OVER (ORDER BY created_at DESC NULLS LAST, id ASC) AS position
FROM j
"""

USER_PREDICTION_HISTORY_SQL = f"""
WITH j AS (
  SELECT l.*, u.username, {_obj('l.prediction_result')} AS r
  FROM {_LOG} l JOIN users u ON u.id = l.user_id)
SELECT user_id, username,
  row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS LAST, id ASC) AS rank,
  id, created_at, {_str('r', 'risk_level')} AS risk_level,
  {_num('r', 'probability')} AS probability
FROM j
"""

LOOKUP_USERS_BY_NAME_SQL = """
SELECT k.username, u.id IS NOT NULL AS found, u.id AS user_id, u.email, u.role
FROM (SELECT DISTINCT username FROM signups WHERE username IS NOT NULL) k
LEFT JOIN users u ON u.username = k.username
"""

UPDATE_USER_ROLES_SQL = """
WITH c AS (
  SELECT user_id, arg_max(new_role, (changed_at, change_id)) AS new_role FROM (
    SELECT r.* FROM role_changes r WHERE r.user_id IS NOT NULL) GROUP BY user_id)
SELECT u.id, u.username, u.email,
  CASE WHEN c.user_id IS NOT NULL THEN c.new_role ELSE u.role END AS role,
  u.created_at, c.user_id IS NOT NULL AS changed
FROM users u LEFT JOIN c ON c.user_id = u.id
"""

BEST_MODEL_SELECTION_SQL = """
WITH r AS (
  SELECT *, coalesce(list_position(['logistic_regression', 'random_forest', 'gradient_boosting',
    'xgboost', 'ensemble'], model_name), 6) AS fam FROM model_metrics),
b AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY auc DESC, fam, model_name) AS k
  FROM r)
SELECT run_id, model_name,
  array_to_string(list_transform(string_split(model_name, '_'),
    lambda w: upper(w[1]) || lower(w[2:])), ' ') AS display_name,
  auc, coalesce(optimal_threshold, 0.5) AS threshold, trained_at
FROM b WHERE k = 1
"""

STORED_RESULT_AUDIT_SQL = f"""
WITH l AS (
  SELECT id, {_obj('prediction_result')} AS r, {_obj('patient_data')} AS d FROM {_LOG}),
a AS (SELECT * FROM l WHERE json_type(r, '$.model_type') IS NOT NULL),
v AS (
  SELECT id, r,
    coalesce({_num('d', 'age_years')}, 0) AS age_years,
    coalesce({_num('d', 'cholesterol')}, 3) AS cholesterol,
    coalesce({_num('d', 'gluc')}, 3) AS gluc,
    coalesce({_num('d', 'bmi')}, 30) AS bmi,
    coalesce({_num('d', 'smoke')}, 1) AS smoke,
    coalesce({_num('d', 'alco')}, 1) AS alco,
    coalesce({_num('d', 'active')}, 0) AS active,
    coalesce({_num('d', 'ap_hi')}, 140) AS ap_hi,
    coalesce({_num('d', 'ap_lo')}, 90) AS ap_lo,
    coalesce({_str('d', 'bp_category')}, 'Unknown') AS bp_category
  FROM a),
n AS (
  SELECT *, CAST(cholesterol > 1 AS INT) + CAST(gluc > 1 AS INT) + CAST(smoke = 1 AS INT)
    + CAST(bmi >= 25 AS INT) + CAST(alco = 1 AS INT) + CAST(active = 0 AS INT)
    + CAST(bp_category <> 'Normal' AS INT) AS n FROM v),
t AS (
  SELECT id, r, CAST(n AS INT) AS computed_count,
    CASE
      WHEN (age_years >= 65 AND n >= 1) OR (age_years >= 45 AND age_years < 65 AND n >= 3)
        OR ap_hi >= 140 OR ap_lo >= 90 OR (cholesterol = 3 AND n >= 2) OR (gluc = 3 AND n >= 2)
        OR (smoke = 1 AND n >= 3) OR (bmi >= 35 AND n >= 2) THEN 'High'
      WHEN (age_years >= 45 AND age_years < 65 AND n >= 1)
        OR (age_years >= 20 AND age_years < 45 AND n >= 3) OR ap_hi >= 130 OR ap_lo >= 80
        OR (ap_hi >= 120 AND n >= 1) OR cholesterol = 2 OR gluc = 2 OR (bmi >= 25 AND bmi < 35)
        OR alco = 1 OR active = 0 THEN 'Moderate'
      ELSE 'Low' END AS computed_level
  FROM n),
s AS (
  SELECT id, {_str('r', 'risk_level')} AS stored_level, computed_level,
    CASE WHEN json_type(r, '$.input_summary') = 'OBJECT' THEN
      {_whole("json_extract(r, '$.input_summary')", 'risk_factors_count')} END AS stored_count,
    computed_count
  FROM t)
SELECT *, coalesce(stored_level = computed_level AND stored_count = computed_count, false)
  AS agrees FROM s
"""

STATISTICS_REPORT_SQL = f"""
WITH l AS (SELECT {_obj('prediction_result')} AS r, {_obj('patient_data')} AS d, created_at
           FROM {_LOG}),
v AS (
  SELECT created_at,
    coalesce({_str('r', 'bp_category')}, 'Unknown') AS bp,
    coalesce({_num('r', 'prediction')} = 1, false) AS pos,
    {_str('r', 'risk_level')} AS tier,
    coalesce({_num('r', 'probability')}, 0) AS prob,
    coalesce({_num('d', 'age_years')}, 0) AS age,
    coalesce({_num('d', 'cholesterol')}, 1) AS cholesterol,
    coalesce({_num('d', 'gluc')}, 1) AS gluc,
    coalesce({_num('d', 'smoke')}, 0) AS smoke,
    coalesce({_num('d', 'alco')}, 0) AS alco,
    coalesce({_num('d', 'active')}, 1) AS active,
    coalesce({_num('d', 'ap_hi')}, 0) AS ap_hi,
    coalesce({_num('d', 'ap_lo')}, 0) AS ap_lo,
    coalesce({_num('d', 'bmi')}, 0) AS bmi
  FROM l),
t AS (SELECT count(*) AS total, count(*) FILTER (WHERE pos) AS positive, sum(prob) AS ps,
        max(created_at) AS last_at FROM v),
rows AS (
  SELECT 'totals' AS section, 'total' AS name, CAST(total AS DOUBLE) AS value, last_at FROM t
  UNION ALL SELECT 'totals', 'positive', positive, NULL FROM t WHERE total > 0
  UNION ALL SELECT 'totals', 'negative', total - positive, NULL FROM t WHERE total > 0
  UNION ALL SELECT 'totals', 'positive_percentage', 100.0 * positive / total, NULL FROM t
    WHERE total > 0
  UNION ALL SELECT 'risk_level', x.tier, (SELECT count(*) FROM v WHERE v.tier = x.tier), NULL
    FROM (VALUES ('Low'), ('Moderate'), ('High')) x(tier), t WHERE total > 0
  UNION ALL SELECT 'bp_category', bp, count(*), NULL FROM v GROUP BY bp
  UNION ALL SELECT 'age', x.name, (SELECT count(*) FROM v WHERE
      CASE WHEN age < 30 THEN '< 30' WHEN age <= 40 THEN '30-40' WHEN age <= 50 THEN '41-50'
        WHEN age <= 60 THEN '51-60' ELSE '> 60' END = x.name), NULL
    FROM (VALUES ('< 30'), ('30-40'), ('41-50'), ('51-60'), ('> 60')) x(name), t WHERE total > 0
  UNION ALL SELECT 'risk_factors', x.name, x.n, NULL FROM t, (
    SELECT 'cholesterol_high' AS name, count(*) FILTER (WHERE cholesterol > 1) AS n FROM v
    UNION ALL SELECT 'glucose_high', count(*) FILTER (WHERE gluc > 1) FROM v
    UNION ALL SELECT 'smoking', count(*) FILTER (WHERE smoke = 1) FROM v
    UNION ALL SELECT 'alcohol', count(*) FILTER (WHERE alco = 1) FROM v
    UNION ALL SELECT 'inactive', count(*) FILTER (WHERE active = 0) FROM v
    UNION ALL SELECT 'high_bp', count(*) FILTER (WHERE ap_hi >= 130 OR ap_lo >= 80) FROM v
    UNION ALL SELECT 'overweight', count(*) FILTER (WHERE bmi >= 25) FROM v) x
    WHERE total > 0
  UNION ALL SELECT 'average_probability', 'overall', ps / total, NULL FROM t WHERE total > 0
  UNION ALL SELECT 'average_probability', x.tier,
      coalesce((SELECT avg(prob) FROM v WHERE v.tier = x.tier), 0), NULL
    FROM (VALUES ('Low'), ('Moderate'), ('High')) x(tier), t WHERE total > 0)
SELECT section, name, value, last_at FROM rows
"""

ACCOUNT_ACTIVITY_SQL = """
WITH once AS (SELECT DISTINCT ON (id) id, user_id, created_at FROM predictions),
used AS (SELECT user_id, count(*) AS n, min(created_at) AS first_at, max(created_at) AS last_at
         FROM once GROUP BY user_id)
SELECT u.id AS user_id, u.username, coalesce(n, 0) AS assessments,
       coalesce(n, 0) / nullif((SELECT count(*) FROM once), 0) AS share, first_at, last_at,
       u.username = 'frontdesk_kiosk' AS is_kiosk
FROM users u LEFT JOIN used ON used.user_id = u.id
"""
