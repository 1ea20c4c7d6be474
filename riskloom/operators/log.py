"""The stored assessment log: de-duplication, key checks, listings and statistics.

The log is the largest table and its account reference is skewed (one
shared kiosk account submits a tenth of the rows).  Joins to the accounts
table therefore go through Spark's adaptive skew handling, per-account
orderings come from one sort that splits a hot account across tasks, and
statistics are one grouped scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import json as J
from riskloom.functions.partitioning import one_per_key
from riskloom.functions.ranking import sorted_positions
from riskloom.operators import rules
from riskloom.session import checkpoint_dir


def dedupe_log(log: DataFrame, key: str = "id") -> DataFrame:
    """One row per key; rows sharing a key are copies of one record."""
    return one_per_key(log, key)


def user_key_status(log: DataFrame, users: DataFrame, user_col: str = "user_id",
                    users_key: str = "id") -> DataFrame:
    """Add ``status``: 'null_user', 'unknown_user' or 'ok' for the account reference.

    A left join to the distinct account ids; the log side may be skewed, which
    adaptive execution splits, and a small accounts table is broadcast.
    """
    known = users.select(F.col(users_key).alias("_known")).distinct()
    joined = log.join(known, log[user_col] == known["_known"], "left")
    status = (F.when(F.col(user_col).isNull(), F.lit("null_user"))
              .when(F.col("_known").isNull(), F.lit("unknown_user"))
              .otherwise(F.lit("ok")))
    return joined.withColumn("status", status).drop("_known")


def split_by_user_key(log: DataFrame, users: DataFrame, path: str, user_col: str = "user_id") -> DataFrame:
    """Write the log under ``path`` with one folder for each ``status``, and read it back."""
    user_key_status(log, users, user_col).write.mode("overwrite").partitionBy("status").parquet(path)
    return log.sparkSession.read.parquet(path)


def newest_first(df: DataFrame, time_col: str, key: str, partition_by: list[str] | None = None,
                 name: str = "position") -> DataFrame:
    """Dense 1-based order, latest time first, ties by key ascending (NULL times last)."""
    return sorted_positions(df, [F.col(time_col).desc_nulls_last(), F.col(key).asc()], partition_by, name)


def with_payloads(log: DataFrame, result: str = "prediction_result",
                  request: str = "patient_data") -> DataFrame:
    """Parse both JSON payloads once into VARIANT objects R and D ({} when not an object)."""
    return log.withColumns({"_R": J.parse_object_or_empty(F.col(result)),
                            "_D": J.parse_object_or_empty(F.col(request))})


def _one_per_key(df: DataFrame, key: str | None) -> DataFrame:
    return df.dropDuplicates([key]) if key else df


def _named(decoded: DataFrame, users: DataFrame) -> DataFrame:
    named = decoded.join(users.select(F.col("id").alias("_uid"), "username"),
                         decoded["user_id"] == F.col("_uid"), "inner")
    return named.drop("_uid")


def assessment_listing(log: DataFrame, users: DataFrame, distinct_key: str | None = "id") -> DataFrame:
    """Every assessment of a known account with its username and decoded fields, newest first.

    Payloads are decoded before repeated records are dropped, so the
    de-duplication shuffle moves a few typed fields instead of the JSON text.
    """
    p = with_payloads(log)
    r, d = F.col("_R"), F.col("_D")
    decoded = p.select(
        "id", "user_id", "created_at",
        J.whole_number_field(r, "prediction").alias("prediction"),
        J.number_field(r, "probability").alias("probability"),
        J.string_field(r, "risk_level").alias("risk_level"),
        J.whole_number_field(d, "age_years").alias("age_years"),
        J.whole_number_field(d, "ap_hi").alias("ap_hi"),
        J.whole_number_field(d, "ap_lo").alias("ap_lo"),
        J.whole_number_field(d, "cholesterol").alias("cholesterol"))
    named = _named(_one_per_key(decoded, distinct_key), users)
    named = named.select("id", "user_id", "username", *[c for c in decoded.columns
                                                        if c not in ("id", "user_id")])
    return newest_first(named, "created_at", "id", name="position")


def user_history(log: DataFrame, users: DataFrame, distinct_key: str | None = "id") -> DataFrame:
    """Each account's assessments, newest first, with tier and probability."""
    p = with_payloads(log)
    r = F.col("_R")
    decoded = p.select("user_id", "id", "created_at",
                       J.string_field(r, "risk_level").alias("risk_level"),
                       J.number_field(r, "probability").alias("probability"))
    rows = _named(_one_per_key(decoded, distinct_key), users)
    ranked = newest_first(rows, "created_at", "id", partition_by=["user_id"], name="rank")
    return ranked.select("user_id", "username", F.col("rank").cast("long"), "id", "created_at",
                         "risk_level", "probability")


# ---------------------------------------------------------------- statistics

# Age bands, first match wins: below 30, then at most 40, 50, 60, then the rest.
AGE_BANDS = [("< 30", "lt", 30), ("30-40", "le", 40), ("41-50", "le", 50), ("51-60", "le", 60),
             ("> 60", None, None)]
PREVALENCE = [
    ("cholesterol_high", lambda c: c["cholesterol"] > 1),
    ("glucose_high", lambda c: c["gluc"] > 1),
    ("smoking", lambda c: c["smoke"] == 1),
    ("alcohol", lambda c: c["alco"] == 1),
    ("inactive", lambda c: c["active"] == 0),
    ("high_bp", lambda c: (c["ap_hi"] >= 130) | (c["ap_lo"] >= 80)),
    ("overweight", lambda c: c["bmi"] >= 25),
]


def statistics_report(log: DataFrame, distinct_key: str | None = "id") -> DataFrame:
    """Population statistics of the (de-duplicated) log as (section, name, value, last_at).

    Totals, tier counts, blood-pressure categories, age bands, risk-factor
    prevalence and mean probabilities.  A field that is absent, NULL or of the
    wrong JSON type takes the optimistic default.  One grouped scan by
    category feeds every section; an empty log gives only totals/total = 0.
    """
    p = with_payloads(log)
    r, d = F.col("_R"), F.col("_D")
    fields = {k: F.coalesce(J.number_field(d, k), F.lit(float(v)))
              for k, v in rules.OPTIMISTIC_DEFAULTS.items()}
    age = fields["age_years"]
    row = p.select(
        F.col("id") if distinct_key is None else F.col(distinct_key),
        F.coalesce(J.string_field(r, "bp_category"), F.lit("Unknown")).alias("bp"),
        (J.number_field(r, "prediction") == 1).alias("pos"),
        J.string_field(r, "risk_level").alias("tier"),
        F.coalesce(J.number_field(r, "probability"), F.lit(0.0)).alias("prob"),
        age.alias("age"), "created_at",
        *[F.coalesce(cond(fields), F.lit(False)).alias(name) for name, cond in PREVALENCE])
    band_conds = []
    earlier = F.lit(False)
    for name, op, bound in AGE_BANDS:
        if op == "lt":
            hit = F.col("age") < bound
        elif op == "le":
            hit = F.col("age") <= bound
        else:
            hit = F.lit(True)
        band_conds.append((name, hit & ~earlier))
        earlier = earlier | hit
    row = _one_per_key(row, distinct_key)
    aggs = [F.count(F.lit(1)).alias("total"), F.count_if(F.col("pos")).alias("positive"),
            F.sum("prob").alias("prob_sum"), F.max("created_at").alias("last_at")]
    for t in rules.TIERS:
        aggs += [F.count_if(F.col("tier") == t).alias(f"tier_{t}"),
                 F.sum(F.when(F.col("tier") == t, F.col("prob"))).alias(f"tsum_{t}")]
    aggs += [F.count_if(c).alias(f"age_{i}") for i, (_, c) in enumerate(band_conds)]
    aggs += [F.count_if(F.col(name)).alias(f"rf_{name}") for name, _ in PREVALENCE]
    # One scan gives a row per category and the grand total.
    checkpoint_dir(log.sparkSession)
    rolled = row.rollup("bp").agg(*aggs, F.grouping("bp").alias("_g")).checkpoint()
    # An empty log has no grand total; the aggregate makes it a row of NULLs.
    totals = rolled.where("_g = 1").agg(F.first(F.struct(*rolled.columns)).alias("tot"))
    tot = F.col("tot")
    total = F.coalesce(tot["total"], F.lit(0)).cast("double")

    def entry(section: str, name: str, value, last=None):
        return F.struct(F.lit(section).alias("section"), F.lit(name).alias("name"),
                        F.coalesce(value.cast("double"), F.lit(0.0)).alias("value"),
                        (last if last is not None else F.lit(None).cast("timestamp_ntz"))
                        .alias("last_at"))

    pos = F.coalesce(tot["positive"], F.lit(0)).cast("double")
    entries = [entry("totals", "total", total, tot["last_at"]),
               entry("totals", "positive", pos),
               entry("totals", "negative", total - pos),
               entry("totals", "positive_percentage", F.try_divide(100.0 * pos, total))]
    entries += [entry("risk_level", t, tot[f"tier_{t}"]) for t in rules.TIERS]
    entries += [entry("age", name, tot[f"age_{i}"]) for i, (name, _) in enumerate(band_conds)]
    entries += [entry("risk_factors", name, tot[f"rf_{name}"]) for name, _ in PREVALENCE]
    entries.append(entry("average_probability", "overall", F.try_divide(tot["prob_sum"], total)))
    entries += [entry("average_probability", t, F.try_divide(tot[f"tsum_{t}"], tot[f"tier_{t}"]))
                for t in rules.TIERS]
    out = totals.select(total.alias("_total"), F.inline(F.array(*entries)))
    keep = (F.col("_total") > 0) | ((F.col("section") == "totals") & (F.col("name") == "total"))
    categories = rolled.where("_g = 0").select(
        F.lit("bp_category").alias("section"), F.col("bp").alias("name"), F.col("total").cast("double").alias("value"),
        F.lit(None).cast("timestamp_ntz").alias("last_at"))
    return out.where(keep).drop("_total").union(categories)


# ------------------------------------------------------------------- audit

def result_audit(log: DataFrame, distinct_key: str | None = "id") -> DataFrame:
    """Recompute the newer tier and factor count from each stored request and compare.

    Only newer-form results (a ``model_type`` key) are audited.  Request fields
    count only as JSON numbers (the category as a JSON string); missing ones
    take the rules' pessimistic defaults.
    """
    p = with_payloads(log).where(J.has_key(F.col("_R"), "model_type"))
    d = F.col("_D")
    cols = {k: J.number_field(d, k) for k in rules.RULE_FIELDS if k != "bp_category"}
    cols["bp_category"] = J.string_field(d, "bp_category")
    q = p.withColumns({f"_in_{k}": v for k, v in cols.items()})
    q = rules.add_risk_tier(q, columns={k: f"_in_{k}" for k in rules.RULE_FIELDS},
                            out="computed_level")
    summary = J.try_object_field(F.col("_R"), "input_summary")
    stored_count = J.whole_number_field(summary, "risk_factors_count")
    out = q.select("id", J.string_field(F.col("_R"), "risk_level").alias("stored_level"),
                   "computed_level", stored_count.alias("stored_count"),
                   F.col("risk_factors_count").alias("computed_count"))
    agrees = F.coalesce((F.col("stored_level") == F.col("computed_level"))
                        & (F.col("stored_count") == F.col("computed_count")), F.lit(False))
    return _one_per_key(out.withColumn("agrees", agrees), distinct_key)


def account_activity(users: DataFrame, log: DataFrame, kiosk: str = "frontdesk_kiosk") -> DataFrame:
    """Number and share of assessments of every account, the first and last time, and the shared one marked."""
    per_user = log.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.min("created_at").alias("first_at"),
                                          F.max("created_at").alias("last_at"))
    total = log.count()
    n = F.coalesce("n", F.lit(0))
    return (users.select(F.col("id").alias("user_id"), "username").join(per_user, "user_id", "left")
            .select("user_id", "username", n.alias("assessments"), F.try_divide(n, F.lit(total)).alias("share"),
                    "first_at", "last_at", (F.col("username") == kiosk).alias("is_kiosk")))


TIER_BOUNDS = {"Low": (None, 0.29), "Moderate": (0.3, 0.69), "High": (0.7, None)}


def assessment_trend(log: DataFrame) -> DataFrame:
    """Assessments per day and tier, with all of the day's assessments and their mean clamped probability."""
    result = J.parse_object(F.col("prediction_result"))
    day = log.select(F.to_date("created_at").alias("day"), J.string_field(result, "risk_level").alias("tier"),
                     J.number_field(result, "probability").alias("p"))
    clamped = F.col("p")
    for tier, (low, high) in TIER_BOUNDS.items():
        forced = F.col("p") if low is None else F.greatest("p", F.lit(low))
        clamped = F.when(F.col("tier") == tier, forced if high is None else F.least(forced, F.lit(high))).otherwise(clamped)
    clamped = F.when(F.col("p").isNotNull(), clamped).otherwise(0.0)
    per_day = day.groupBy("day").agg(
        F.count(F.lit(1)).alias("day_assessments"), F.avg(clamped).alias("day_probability"),
        F.array(*[F.struct(F.lit(t).alias("risk_level"), F.count_if(F.col("tier") == t).alias("assessments"))
                  for t in TIER_BOUNDS]).alias("tiers"))
    return per_day.select("day", "day_assessments", "day_probability", F.inline("tiers")).select(
        "day", "risk_level", "assessments", "day_assessments", "day_probability")


def typed_assessments(log: DataFrame, users: DataFrame) -> DataFrame:
    """Both result formats as one typed row per assessment, with the reason why a row is bad.

    ``status`` is 'null_user', 'unknown_user', 'empty_result', 'empty_request' or 'ok', the
    first that applies.  Payloads are decoded before repeated deliveries are dropped, so that
    the shuffle moves typed fields and no JSON text.
    """
    p = with_payloads(log)
    r = F.col("_R")
    summary = J.try_object_field(r, "input_summary")
    decoded = p.select(
        "id", "user_id", "created_at", F.to_date("created_at").alias("day"),
        (F.schema_of_variant("_R") == "OBJECT<>").alias("_no_result"),
        (F.schema_of_variant("_D") == "OBJECT<>").alias("_no_request"),
        F.coalesce(J.string_field(r, "model_type"), J.string_field(r, "model_used")).alias("model_name"),
        J.whole_number_field(r, "prediction").alias("prediction"),
        J.number_field(r, "probability").alias("probability"),
        J.string_field(r, "risk_level").alias("risk_level"),
        F.coalesce(J.string_field(r, "bp_category"), J.string_field(summary, "bp_category")).alias("bp_category"),
        F.coalesce(J.whole_number_field(summary, "age"), J.whole_number_field(summary, "age_years")).alias("age_years"))
    checked = user_key_status(dedupe_log(decoded), users)
    status = (F.when(F.col("status") != "ok", F.col("status")).when(F.col("_no_result"), "empty_result")
              .when(F.col("_no_request"), "empty_request").otherwise("ok"))
    return checked.withColumn("status", status).select(
        "id", "user_id", "created_at", "day", "status",
        *[c for c in decoded.columns[4:] if not c.startswith("_")])
