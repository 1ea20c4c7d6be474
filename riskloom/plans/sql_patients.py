"""Reference SQL (DuckDB dialect) for the preparation and profiling jobs."""

DECODE_LABELS_SQL = """
SELECT id,
  CASE gender WHEN 1 THEN 'Female' WHEN 2 THEN 'Male' ELSE CAST(gender AS VARCHAR) END AS gender,
  CASE cholesterol WHEN 1 THEN 'Normal' WHEN 2 THEN 'Above Normal' WHEN 3 THEN 'Well Above Normal'
    ELSE CAST(cholesterol AS VARCHAR) END AS cholesterol,
  CASE gluc WHEN 1 THEN 'Normal' WHEN 2 THEN 'Above Normal' WHEN 3 THEN 'Well Above Normal'
    ELSE CAST(gluc AS VARCHAR) END AS gluc,
  CASE smoke WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' ELSE CAST(smoke AS VARCHAR) END AS smoke,
  CASE alco WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' ELSE CAST(alco AS VARCHAR) END AS alco,
  CASE active WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' ELSE CAST(active AS VARCHAR) END AS active,
  CASE cardio WHEN 0 THEN 'Absent' WHEN 1 THEN 'Present' ELSE CAST(cardio AS VARCHAR) END AS cardio
FROM (SELECT DISTINCT ON (id) * FROM patients)
"""

DROP_INCOMPLETE_SQL = """
SELECT * FROM (SELECT DISTINCT ON (id) * FROM patients)
WHERE age IS NOT NULL AND gender IS NOT NULL AND height IS NOT NULL AND weight IS NOT NULL
  AND NOT isnan(weight) AND ap_hi IS NOT NULL AND ap_lo IS NOT NULL AND cholesterol IS NOT NULL
  AND gluc IS NOT NULL AND smoke IS NOT NULL AND alco IS NOT NULL AND active IS NOT NULL
  AND cardio IS NOT NULL AND age_years IS NOT NULL AND bmi IS NOT NULL AND NOT isnan(bmi)
  AND bp_category IS NOT NULL AND bp_category_encoded IS NOT NULL
"""

CLASS_DISTRIBUTION_SQL = """
SELECT cardio, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT DISTINCT ON (id) * FROM patients) GROUP BY cardio
"""

ENCODE_BP_CATEGORY_SQL = """
WITH p AS (SELECT DISTINCT ON (id) id, bp_category_encoded AS v FROM patients),
c AS (
  SELECT id, v,
    CASE WHEN regexp_full_match(v, '[0-4]') THEN CAST(v AS INT)
      WHEN v = 'Normal' THEN 0 WHEN v = 'Elevated' THEN 1 WHEN v = 'Hypertension Stage 1' THEN 2
      WHEN v = 'Hypertension Stage 2' THEN 3 WHEN v = 'Hypertensive Crisis' THEN 4 END AS code,
    CASE WHEN regexp_full_match(v, '[0-4]') THEN CAST(v AS INT)
      WHEN v = 'Normal' THEN 0 WHEN v = 'Elevated' THEN 1 WHEN v = 'Hypertension Stage 1' THEN 2
      WHEN v = 'Hypertension Stage 2' THEN 3 ELSE 0 END AS four
  FROM p),
m AS (SELECT code FROM c WHERE code IS NOT NULL GROUP BY code ORDER BY count(*) DESC, code LIMIT 1)
SELECT id, v AS bp_category_encoded, code AS enc_null, coalesce(code, -1) AS enc_minus_one,
  coalesce(code, 0) AS enc_zero, coalesce(code, (SELECT code FROM m)) AS enc_mode,
  four AS enc_four_levels
FROM c
"""


# Numeric columns as doubles (NaN as NULL), one row per patient id.
_NUMERIC = ["age", "gender", "height", "weight", "ap_hi", "ap_lo", "cholesterol", "gluc",
            "smoke", "alco", "active", "cardio", "age_years", "bmi"]


def _long(columns: list[str]) -> str:
    select = ", ".join(
        f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END AS {c}"
        for c in columns)
    names = ", ".join(f"('{c}', {i})" for i, c in enumerate(columns))
    return f"""
WITH p AS (SELECT DISTINCT ON (id) * FROM patients),
w AS (SELECT id, {select} FROM p),
l AS (UNPIVOT w ON {", ".join(columns)} INTO NAME col VALUE value),
cols AS (SELECT * FROM (VALUES {names}) c(col, pos))
"""


DESCRIBE_COLUMNS_SQL = _long(_NUMERIC) + """
SELECT c.col AS "column", count(l.value) AS count, avg(l.value) AS mean,
  stddev_samp(l.value) AS std, min(l.value) AS min, quantile_cont(l.value, 0.25) AS q25,
  quantile_cont(l.value, 0.5) AS q50, quantile_cont(l.value, 0.75) AS q75, max(l.value) AS max
FROM cols c LEFT JOIN l ON l.col = c.col GROUP BY c.col
"""

HISTOGRAM_SQL = _long(_NUMERIC) + """,
s AS (SELECT col, min(value) AS lo, max(value) AS hi, count(*) AS k FROM l GROUP BY col),
g AS (SELECT *, CASE WHEN hi > lo THEN 30 ELSE 1 END AS nb FROM s),
grid AS (SELECT g.*, b.bin FROM g, range(g.nb) b(bin)),
c AS (SELECT l.col, CASE WHEN g.hi > g.lo
        THEN least(floor((l.value - g.lo) * g.nb / (g.hi - g.lo)), g.nb - 1) ELSE 0 END AS bin,
      count(*) AS n FROM l JOIN g ON g.col = l.col GROUP BY 1, 2)
SELECT grid.col AS "column", CAST(grid.bin AS INT) AS bin,
  lo + grid.bin * ((hi - lo) / nb) AS lower,
  CASE WHEN grid.bin = nb - 1 THEN hi ELSE lo + (grid.bin + 1) * ((hi - lo) / nb) END AS upper,
  coalesce(c.n, 0) AS count,
  CASE WHEN hi > lo THEN coalesce(c.n, 0) / (k * ((hi - lo) / nb)) END AS density
FROM grid LEFT JOIN c ON c.col = grid.col AND c.bin = grid.bin
"""

HISTOGRAM_BY_OUTCOME_SQL = _long([c for c in _NUMERIC if c != "cardio"]).replace(
    "w AS (SELECT id,", "w AS (SELECT id, cardio,") + """,
s AS (SELECT col, min(value) AS lo, max(value) AS hi, count(*) AS n,
        quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS q FROM l GROUP BY col),
g AS (SELECT *, CASE WHEN hi > lo THEN ceil(round(greatest(log2(n) + 1,
        CASE WHEN q > 0 THEN (hi - lo) * pow(n, 1 / 3.0) / (2 * q) ELSE 0 END), 9)) ELSE 1 END AS nb FROM s),
grid AS (SELECT g.*, b.bin FROM g, range(CAST(g.nb AS BIGINT)) b(bin)),
c AS (SELECT l.col, CASE WHEN g.hi > g.lo
        THEN least(floor((l.value - g.lo) * g.nb / (g.hi - g.lo)), g.nb - 1) ELSE 0 END AS bin,
      count(*) FILTER (cardio = 0) AS healthy, count(*) FILTER (cardio = 1) AS diseased
      FROM l JOIN g ON g.col = l.col GROUP BY 1, 2)
SELECT grid.col AS "column", CAST(grid.bin AS INT) AS bin,
  lo + grid.bin * ((hi - lo) / nb) AS lower,
  CASE WHEN grid.bin = nb - 1 THEN hi ELSE lo + (grid.bin + 1) * ((hi - lo) / nb) END AS upper,
  coalesce(c.healthy, 0) AS healthy, coalesce(c.diseased, 0) AS diseased
FROM grid LEFT JOIN c ON c.col = grid.col AND c.bin = grid.bin
"""

CORRELATION_MATRIX_SQL = _long(_NUMERIC) + """,
pairs AS (SELECT a.col AS col_a, b.col AS col_b, a.value AS va, b.value AS vb
          FROM l a JOIN l b ON a.id = b.id),
r AS (SELECT col_a, col_b, count(*) AS n_pairs, covar_samp(va, vb) AS cv,
        stddev_samp(va) AS sa, stddev_samp(vb) AS sb FROM pairs GROUP BY col_a, col_b)
SELECT ca.col AS col_a, cb.col AS col_b, coalesce(r.n_pairs, 0) AS n_pairs,
  CASE WHEN r.n_pairs >= 2 AND r.sa > 0 AND r.sb > 0 THEN
    CASE WHEN ca.col = cb.col THEN 1.0 ELSE greatest(-1.0, least(1.0, r.cv / (r.sa * r.sb))) END
  END AS corr
FROM cols ca CROSS JOIN cols cb LEFT JOIN r ON r.col_a = ca.col AND r.col_b = cb.col
"""

IMPUTE_MODE_SQL = _long([c for c in _NUMERIC if c != "cardio"]) + """,
m AS (SELECT col, value FROM (
        SELECT col, value, row_number() OVER (PARTITION BY col ORDER BY count(*) DESC, value)
          AS k FROM l GROUP BY col, value) WHERE k = 1),
mv AS (
  SELECT
    max(value) FILTER (WHERE col = 'age') AS age,
    max(value) FILTER (WHERE col = 'gender') AS gender,
    max(value) FILTER (WHERE col = 'height') AS height,
    max(value) FILTER (WHERE col = 'weight') AS weight,
    max(value) FILTER (WHERE col = 'ap_hi') AS ap_hi,
    max(value) FILTER (WHERE col = 'ap_lo') AS ap_lo,
    max(value) FILTER (WHERE col = 'cholesterol') AS cholesterol,
    max(value) FILTER (WHERE col = 'gluc') AS gluc,
    max(value) FILTER (WHERE col = 'smoke') AS smoke,
    max(value) FILTER (WHERE col = 'alco') AS alco,
    max(value) FILTER (WHERE col = 'active') AS active,
    max(value) FILTER (WHERE col = 'age_years') AS age_years,
    max(value) FILTER (WHERE col = 'bmi') AS bmi
  FROM m)
SELECT p.id,
  coalesce(p.age, CAST(mv.age AS INT)) AS age,
  coalesce(p.gender, CAST(mv.gender AS INT)) AS gender,
  coalesce(p.height, CAST(mv.height AS INT)) AS height,
  coalesce(CASE WHEN isnan(p.weight) THEN NULL ELSE p.weight END, mv.weight) AS weight,
  coalesce(p.ap_hi, CAST(mv.ap_hi AS INT)) AS ap_hi,
  coalesce(p.ap_lo, CAST(mv.ap_lo AS INT)) AS ap_lo,
  coalesce(p.cholesterol, CAST(mv.cholesterol AS INT)) AS cholesterol,
  coalesce(p.gluc, CAST(mv.gluc AS INT)) AS gluc,
  coalesce(p.smoke, CAST(mv.smoke AS INT)) AS smoke,
  coalesce(p.alco, CAST(mv.alco AS INT)) AS alco,
  coalesce(p.active, CAST(mv.active AS INT)) AS active,
  coalesce(p.age_years, CAST(mv.age_years AS INT)) AS age_years,
  coalesce(CASE WHEN isnan(p.bmi) THEN NULL ELSE p.bmi END, mv.bmi) AS bmi
FROM p, mv
"""

CLASS_WEIGHTS_SQL = """
WITH c AS (SELECT cardio, count(*) AS n_class FROM patients GROUP BY cardio),
t AS (SELECT sum(n_class) AS n, count(*) AS m,
        sum(n_class) FILTER (WHERE cardio = 0) AS n0, sum(n_class) FILTER (WHERE cardio = 1) AS n1
      FROM c)
SELECT cardio, n_class, n / (m * n_class) AS weight, coalesce(n0, 0) / n1 AS pos_weight
FROM c, t
"""

_ALL = ["id", "age", "gender", "height", "weight", "ap_hi", "ap_lo", "cholesterol", "gluc",
        "smoke", "alco", "active", "cardio", "age_years", "bmi", "bp_category",
        "bp_category_encoded"]
_TYPES = {"id": "bigint", "weight": "double", "bmi": "double", "bp_category": "string",
          "bp_category_encoded": "string"}


def _present(c: str) -> str:
    if _TYPES.get(c) == "double":
        return f"({c} IS NOT NULL AND NOT isnan({c}))"
    return f"({c} IS NOT NULL)"


def _words(c: str) -> str:
    return (f"avg(CASE WHEN {c} IS NOT NULL THEN "
            f"len(list_filter(regexp_split_to_array({c}, '\\s+'), lambda w: w <> '')) END)")


PROFILE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", '{_TYPES.get(c, 'int')}' AS data_type, "
    f"count(*) FILTER (WHERE {_present(c)}) AS non_null, "
    f"count(*) FILTER (WHERE NOT {_present(c)}) AS nulls, "
    f"coalesce(count(*) FILTER (WHERE NOT {_present(c)}) / nullif(count(*), 0), 0.0) AS null_share, "
    + (f"{_words(c)} AS mean_words " if _TYPES.get(c) == "string"
       else "CAST(NULL AS DOUBLE) AS mean_words ")
    + "FROM patients" for c in _ALL)

_RANGES = {"age_years": (18, 85), "height": (140, 220), "weight": (40, 200), "ap_hi": (80, 220),
           "ap_lo": (40, 140)}
_DOMAINS = {"gender": "1, 2", "cholesterol": "1, 2, 3", "gluc": "1, 2, 3", "smoke": "0, 1",
            "alco": "0, 1", "active": "0, 1", "cardio": "0, 1"}
_CATEGORIES = ("'Normal', 'Elevated', 'Hypertension Stage 1', 'Hypertension Stage 2', "
               "'Hypertensive Crisis'")

_CHECKS = ([("missing", c, f"NOT {_present(c)}") for c in _ALL]
           + [("out_of_range", c, f"{_present(c)} AND ({c} < {lo} OR {c} > {hi})")
              for c, (lo, hi) in _RANGES.items()]
           + [("not_allowed", c, f"{c} IS NOT NULL AND {c} NOT IN ({v})")
              for c, v in _DOMAINS.items()]
           + [("not_allowed", "bp_category",
               f"bp_category IS NOT NULL AND bp_category NOT IN ({_CATEGORIES})"),
              ("lo_above_hi", "ap_lo", "ap_lo > ap_hi")])

PATIENT_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{chk}' AS \"check\", '{c}' AS \"column\", count(*) FILTER (WHERE {cond}) AS rows, "
     f"coalesce(count(*) FILTER (WHERE {cond}) / nullif(count(*), 0), 0.0) AS share FROM patients"
     for chk, c, cond in _CHECKS]
    + ["SELECT 'repeated', 'id', count(id) - count(DISTINCT id), "
       "coalesce((count(id) - count(DISTINCT id)) / nullif(count(*), 0), 0.0) FROM patients"])

KERNEL_DENSITY_SQL = _long(_NUMERIC) + """,
s AS (SELECT col, count(*) AS k, stddev_samp(value) AS sd, min(value) AS lo, max(value) AS hi
      FROM l GROUP BY col HAVING count(*) >= 2 AND stddev_samp(value) > 0),
h AS (SELECT *, sd * pow(CAST(k AS DOUBLE), -0.2) AS bw FROM s),
grid AS (SELECT h.*, p.point,
           (lo - 3 * bw) + ((hi + 3 * bw) - (lo - 3 * bw)) * p.point / 199.0 AS x
         FROM h, range(200) p(point)),
v AS (SELECT col, value, count(*) AS n FROM l GROUP BY col, value)
SELECT g.col AS "column", CAST(g.point AS INT) AS point, g.x,
  sum(v.n * exp(-0.5 * ((g.x - v.value) / g.bw) * ((g.x - v.value) / g.bw)))
    * (1.0 / sqrt(2 * pi())) / (g.k * g.bw) AS density,
  g.bw AS bandwidth
FROM grid g JOIN v ON v.col = g.col
GROUP BY g.col, g.point, g.x, g.k, g.bw
"""


def _normal_quantiles() -> str:
    from statistics import NormalDist

    nd = NormalDist()
    return ", ".join(f"({k}, {nd.inv_cdf(k / 100)!r})" for k in range(1, 100))


QQ_NORMAL_SQL = _long(_NUMERIC) + f""",
theo AS (SELECT k, CAST(theoretical AS DOUBLE) AS theoretical
         FROM (VALUES {_normal_quantiles()}) t(k, theoretical)),
qs AS (SELECT col, quantile_cont(value, [{", ".join(str(k / 100) for k in range(1, 100))}])
         AS arr FROM l GROUP BY col),
q AS (SELECT qs.col, t.k, t.theoretical, qs.arr[t.k] AS sample FROM qs, theo t),
line AS (SELECT col, (max(sample) FILTER (WHERE k = 75) - max(sample) FILTER (WHERE k = 25))
           / (max(theoretical) FILTER (WHERE k = 75) - max(theoretical) FILTER (WHERE k = 25))
           AS slope,
         max(sample) FILTER (WHERE k = 25) AS s25, max(theoretical) FILTER (WHERE k = 25) AS t25
         FROM q GROUP BY col)
SELECT q.col AS "column", CAST(q.k AS INT) AS k, q.theoretical, q.sample, line.slope,
  line.s25 - line.slope * line.t25 AS intercept
FROM q JOIN line USING (col)
"""
