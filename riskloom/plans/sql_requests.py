"""Reference SQL (DuckDB dialect) for the scoring-request jobs."""

_REQUIRED = ["age_years", "gender", "height", "weight", "ap_hi", "ap_lo", "cholesterol", "gluc",
             "smoke", "alco", "active", "bp_category"]
_RANGES = {"age_years": (18, 85), "height": (140, 220), "weight": (40, 200), "ap_hi": (80, 220),
           "ap_lo": (40, 140)}
_CHOICES = {"gender": "1, 2", "cholesterol": "1, 2, 3", "gluc": "1, 2, 3", "smoke": "0, 1",
            "alco": "0, 1", "active": "0, 1"}
_FORM_CATEGORIES = "'Normal', 'Elevated', 'Hypertension Stage 1', 'Hypertension Stage 2'"
_NUMBER_TYPES = "('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')"
_PLAIN = r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*"

BODIES = """
WITH r AS (SELECT DISTINCT ON (request_id) request_id, body FROM score_requests),
v AS (SELECT request_id, body,
        CASE WHEN coalesce(json_valid(body), false)
          THEN coalesce(json_type(body) = 'OBJECT', false) ELSE false END AS obj FROM r),
b AS (SELECT request_id, obj, CASE WHEN obj THEN body ELSE '{}' END AS j FROM v)
"""


def _t(k: str) -> str:
    return f"json_type(j, '$.{k}')"


def _s(k: str) -> str:
    return f"CASE WHEN {_t(k)} = 'VARCHAR' THEN json_extract_string(j, '$.{k}') END"


def _x(k: str) -> str:
    return (f"CASE WHEN {_t(k)} IN {_NUMBER_TYPES} THEN CAST(json_extract(j, '$.{k}') AS DOUBLE) "
            f"WHEN regexp_full_match({_s(k)}, '{_PLAIN}') THEN CAST(trim({_s(k)}) AS DOUBLE) END")


def _error(k: str) -> str:
    missing = (f"({_t(k)} IS NULL OR {_t(k)} = 'NULL' "
               f"OR coalesce(regexp_full_match({_s(k)}, '\\s*'), false))")
    if k == "bp_category":
        return (f"CASE WHEN {missing} THEN 'missing' "
                f"WHEN NOT coalesce({_s(k)} IN ({_FORM_CATEGORIES}), false) THEN 'not_allowed' END")
    e = f"CASE WHEN {missing} THEN 'missing' WHEN ({_x(k)}) IS NULL THEN 'not_a_number' "
    if k in _RANGES:
        lo, hi = _RANGES[k]
        e += f"WHEN ({_x(k)}) < {lo} THEN 'too_low' WHEN ({_x(k)}) > {hi} THEN 'too_high' "
    if k in _CHOICES:
        e += f"WHEN ({_x(k)}) NOT IN ({_CHOICES[k]}) THEN 'not_allowed' "
    return e + "END"


VALIDATE_REQUESTS_SQL = BODIES + """,
e AS (SELECT request_id, obj, list_filter([""" + ", ".join(
    f"{{'key': '{k}', 'value': {_error(k)}}}" for k in _REQUIRED) + """],
      lambda x: x.value IS NOT NULL) AS errs FROM b)
SELECT request_id,
  CASE WHEN obj THEN len(errs) = 0 ELSE false END AS valid,
  CASE WHEN obj THEN map_from_entries(errs) ELSE MAP {'body': 'malformed'} END AS errors
FROM e
"""

_FEATURES = ["age", "gender", "height", "weight", "ap_hi", "ap_lo", "cholesterol", "gluc",
             "smoke", "alco", "active", "age_years", "bmi"]


def number(k: str) -> str:
    return (f"CASE WHEN {_t(k)} IN {_NUMBER_TYPES} "
            f"THEN CAST(json_extract(j, '$.{k}') AS DOUBLE) END")


_BP_PRESENT = f"({_t('bp_category')} IS NOT NULL AND {_t('bp_category')} <> 'NULL')"
_BP_CODE = (f"CASE WHEN {_BP_PRESENT} THEN coalesce(CASE {_s('bp_category')} "
            "WHEN 'Normal' THEN 0.0 WHEN 'Elevated' THEN 1.0 WHEN 'Hypertension Stage 1' THEN 2.0 "
            "WHEN 'Hypertension Stage 2' THEN 3.0 WHEN 'Hypertensive Crisis' THEN 4.0 END, 0.0) END")

ALIGN_FEATURES_SQL = BODIES + """
SELECT request_id,
  [""" + ", ".join(f"coalesce({number(k)}, 0.0)" for k in _FEATURES) + f""", coalesce({_BP_CODE}, 0.0)]
    AS features,
  list_filter([""" + ", ".join(f"CASE WHEN ({number(k)}) IS NULL THEN '{k}' END" for k in _FEATURES) \
    + f""", CASE WHEN NOT {_BP_PRESENT} THEN 'bp_category_numeric' END],
    lambda x: x IS NOT NULL) AS missing
FROM b
"""

_INTS = ["age_years", "gender", "height", "ap_hi", "ap_lo", "cholesterol", "gluc", "smoke",
         "alco", "active"]

DERIVE_FORM_FEATURES_SQL = BODIES + """
SELECT request_id,
  CAST(round((""" + _x("age_years") + """) * 365.25) AS INT) AS age_days,
  """ + ",\n  ".join(f"CAST(trunc({_x(k)}) AS INT) AS {k}" if k != "weight" else ""
                      for k in _INTS[:3]) + """,
  """ + _x("weight") + """ AS weight,
  """ + ",\n  ".join(f"CAST(trunc({_x(k)}) AS INT) AS {k}" for k in _INTS[3:]) + """,
  CASE WHEN (""" + _x("height") + """) <> 0 AND (""" + _x("weight") + """) IS NOT NULL THEN
    round((""" + _x("weight") + """) / (((""" + _x("height") + """) / 100.0)
      * ((""" + _x("height") + """) / 100.0)), 1) END AS bmi
FROM b
"""
