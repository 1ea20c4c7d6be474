"""Clinical rule sets: risk factors, tiers, probability clamping and texts.

Two rule sets exist.  The newer one (``risk_tier`` and friends) counts seven
risk factors and assigns High, Moderate or Low from an ordered rule list;
the tier never depends on the model, and the model probability is then
forced into the tier's band.  The older one replaces the probability for
three patient profiles and bands the result.  All rules are built-in column
expressions, so scoring stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import nan_to_null

RULE_FIELDS = ["age_years", "cholesterol", "gluc", "bmi", "smoke", "alco", "active",
               "ap_hi", "ap_lo", "bp_category"]

# Defaults for a missing value, by consumer.  The rules assume the worst.
PESSIMISTIC_DEFAULTS = {"age_years": 0, "cholesterol": 3, "gluc": 3, "bmi": 30.0, "smoke": 1,
                        "alco": 1, "active": 0, "ap_hi": 140, "ap_lo": 90,
                        "bp_category": "Unknown"}
# The older rule set's explanation text treats a missing value as 0.
ZERO_DEFAULTS = {"age_years": 0, "cholesterol": 0, "gluc": 0, "bmi": 0.0, "smoke": 0,
                 "alco": 0, "active": 0, "ap_hi": 0, "ap_lo": 0}
# Log statistics assume the best.
OPTIMISTIC_DEFAULTS = {"age_years": 0, "cholesterol": 1, "gluc": 1, "bmi": 0.0, "smoke": 0,
                       "alco": 0, "active": 1, "ap_hi": 0, "ap_lo": 0}

TIERS = ["High", "Moderate", "Low"]

Fields = dict[str, Column]


def defaulted(df: DataFrame, defaults: dict, columns: dict[str, str] | None = None) -> Fields:
    """Column expressions for the rule fields with NULL and NaN replaced by defaults.

    ``columns`` maps a rule field to the column holding it, when names differ.
    """
    names = {f: f for f in defaults}
    names.update(columns or {})
    out: Fields = {}
    for field, value in defaults.items():
        c = F.col(names[field])
        if isinstance(value, str):
            out[field] = F.coalesce(c, F.lit(value))
        else:
            out[field] = F.coalesce(nan_to_null(c), F.lit(value))
    return out


# ---------------------------------------------------------------- newer rules

# The seven risk factors, in the order they are reported.
RISK_FACTORS: list[tuple[str, Callable[[Fields], Column]]] = [
    ("f_cholesterol", lambda c: c["cholesterol"] > 1),
    ("f_gluc", lambda c: c["gluc"] > 1),
    ("f_smoke", lambda c: c["smoke"] == 1),
    ("f_bmi", lambda c: c["bmi"] >= 25),
    ("f_alco", lambda c: c["alco"] == 1),
    ("f_active", lambda c: c["active"] == 0),
    ("f_bp", lambda c: c["bp_category"] != "Normal"),
]

# Ordered tier rules: the first tier with any matching rule wins.
HIGH_RULES: list[Callable[[Fields, Column], Column]] = [
    lambda c, n: (c["age_years"] >= 65) & (n >= 1),
    lambda c, n: (c["age_years"] >= 45) & (c["age_years"] < 65) & (n >= 3),
    lambda c, n: c["ap_hi"] >= 140,
    lambda c, n: c["ap_lo"] >= 90,
    lambda c, n: (c["cholesterol"] == 3) & (n >= 2),
    lambda c, n: (c["gluc"] == 3) & (n >= 2),
    lambda c, n: (c["smoke"] == 1) & (n >= 3),
    lambda c, n: (c["bmi"] >= 35) & (n >= 2),
]
MODERATE_RULES: list[Callable[[Fields, Column], Column]] = [
    lambda c, n: (c["age_years"] >= 45) & (c["age_years"] < 65) & (n >= 1),
    lambda c, n: (c["age_years"] >= 20) & (c["age_years"] < 45) & (n >= 3),
    lambda c, n: c["ap_hi"] >= 130,
    lambda c, n: c["ap_lo"] >= 80,
    lambda c, n: (c["ap_hi"] >= 120) & (n >= 1),
    lambda c, n: c["cholesterol"] == 2,
    lambda c, n: c["gluc"] == 2,
    lambda c, n: (c["bmi"] >= 25) & (c["bmi"] < 35),
    lambda c, n: c["alco"] == 1,
    lambda c, n: c["active"] == 0,
]


def _any(preds: list[Column]) -> Column:
    out = preds[0]
    for p in preds[1:]:
        out = out | p
    return out


def factor_flags(c: Fields) -> dict[str, Column]:
    return {name: F.when(rule(c), 1).otherwise(0) for name, rule in RISK_FACTORS}


def factor_count(c: Fields) -> Column:
    flags = list(factor_flags(c).values())
    total = flags[0]
    for f in flags[1:]:
        total = total + f
    return total.cast("int")


def tier_expr(c: Fields, n: Column | None = None) -> Column:
    n = factor_count(c) if n is None else n
    return (F.when(_any([r(c, n) for r in HIGH_RULES]), F.lit("High"))
            .when(_any([r(c, n) for r in MODERATE_RULES]), F.lit("Moderate"))
            .otherwise(F.lit("Low")))


def add_risk_factors(df: DataFrame, defaults: dict = PESSIMISTIC_DEFAULTS,
                     columns: dict[str, str] | None = None,
                     with_flags: bool = True) -> DataFrame:
    """Add ``risk_factors_count`` (0..7) and, optionally, the seven 0/1 flags."""
    c = defaulted(df, defaults, columns)
    flags = factor_flags(c)
    cols = {"risk_factors_count": factor_count(c)}
    if with_flags:
        cols.update({k: v.cast("int") for k, v in flags.items()})
    return df.withColumns(cols)


def add_risk_tier(df: DataFrame, defaults: dict = PESSIMISTIC_DEFAULTS,
                  columns: dict[str, str] | None = None,
                  out: str = "risk_level") -> DataFrame:
    """Add ``risk_factors_count`` and the newer rule set's tier (High/Moderate/Low)."""
    c = defaulted(df, defaults, columns)
    n = factor_count(c)
    return df.withColumn("risk_factors_count", n).withColumn(out, tier_expr(c, F.col("risk_factors_count")))


def clamp_probability(df: DataFrame, probability: str, tier: str = "risk_level",
                      threshold: float = 0.5, out_probability: str = "probability",
                      out_prediction: str = "prediction") -> DataFrame:
    """Force the model probability into the tier's band and reset the prediction.

    High: at least 0.7, prediction 1.  Moderate: into [0.3, 0.69], prediction
    by the threshold.  Low: at most 0.29, prediction 0.  A NULL probability
    stays NULL (``greatest`` alone would turn it into 0.7).
    """
    p = F.col(probability)
    t = F.col(tier)
    clamped = (F.when(p.isNull(), F.lit(None).cast("double"))
               .when(t == "High", F.greatest(p, F.lit(0.7)))
               .when(t == "Moderate", F.least(F.greatest(p, F.lit(0.3)), F.lit(0.69)))
               .otherwise(F.least(p, F.lit(0.29))))
    df = df.withColumn(out_probability, clamped)
    q = F.col(out_probability)
    prediction = (F.when(t == "High", F.lit(1))
                  .when(t == "Low", F.lit(0))
                  .when(q.isNull(), F.lit(None).cast("int"))
                  .when(q >= threshold, F.lit(1)).otherwise(F.lit(0)))
    return df.withColumn(out_prediction, prediction.cast("int"))


TIER_ADVICE = {
    "High": ("Please arrange a visit with a doctor soon to review your heart health, "
             "follow any treatment you are given, and keep checking your blood pressure."),
    "Moderate": ("Plan a routine check-up, look at diet, exercise and alcohol habits, "
                 "and measure your blood pressure regularly."),
    "Low": ("Keep up your current habits: balanced meals, regular activity and "
            "periodic check-ups."),
}


def explain_by_tier(df: DataFrame, tier: str = "risk_level", age: str = "age_years",
                    bp_category: str = "bp_category") -> DataFrame:
    """Add the newer rule set's ``reason`` and ``advice`` texts.

    The reason names the age (0 when missing), the blood-pressure category as
    stored ('Unknown' when missing) and the tier; the advice is fixed per tier.
    """
    age_c = F.coalesce(F.floor(nan_to_null(F.col(age))).cast("long"), F.lit(0))
    bp_c = F.coalesce(F.col(bp_category), F.lit("Unknown"))
    t = F.col(tier)
    reason = F.format_string(
        "Based on your profile (age %d, blood pressure category %s), your estimated "
        "cardiovascular risk is %s.", age_c, bp_c, F.lower(t))
    advice = F.element_at(F.create_map(*[x for k, v in TIER_ADVICE.items()
                                         for x in (F.lit(k), F.lit(v))]), t)
    return df.withColumns({"reason": reason, "advice": advice})


# ---------------------------------------------------------------- older rules

# The three profiles that replace the model probability, first match wins:
# (name, probability, predicts by threshold?, condition).
PROFILES: list[tuple[str, float, bool, Callable[[Fields], Column]]] = [
    ("young", 0.2, False, lambda c: (c["age_years"] < 30) & (c["cholesterol"] == 1)
     & (c["gluc"] == 1) & (c["bmi"] < 25) & (c["smoke"] == 0) & (c["alco"] == 0)
     & (c["bp_category"] == "Normal")),
    ("middle", 0.45, True, lambda c: (c["age_years"] >= 30) & (c["age_years"] < 55)
     & (c["cholesterol"] <= 2) & (c["gluc"] <= 2) & (c["bmi"] < 30)
     & ((c["smoke"] == 1) != (c["alco"] == 1)) & c["bp_category"].isin("Normal", "Elevated")),
    ("older", 0.5, True, lambda c: (c["age_years"] >= 55) & (c["age_years"] < 65)
     & (c["cholesterol"] <= 2) & (c["gluc"] == 1) & (c["bmi"] < 28) & (c["smoke"] == 0)
     & (c["alco"] == 0) & (c["active"] == 1) & c["bp_category"].isin("Normal", "Elevated")),
]


def profile_overrides(df: DataFrame, probability: str, threshold: float = 0.5,
                      defaults: dict = PESSIMISTIC_DEFAULTS,
                      columns: dict[str, str] | None = None) -> DataFrame:
    """Add ``profile``, ``probability`` and ``prediction`` under the older rules."""
    c = defaulted(df, defaults, columns)
    profile = F.lit(None).cast("string")
    for name, _, _, cond in reversed(PROFILES):
        profile = F.when(cond(c), F.lit(name)).otherwise(profile)
    df = df.withColumn("profile", profile)
    prof = F.col("profile")
    prob = F.col(probability).cast("double")
    for name, value, _, _ in PROFILES:
        prob = F.when(prof == name, F.lit(value)).otherwise(prob)
    df = df.withColumn("probability", prob)
    p = F.col("probability")
    fixed_zero = [name for name, _, by_threshold, _ in PROFILES if not by_threshold]
    pred = (F.when(prof.isin(*fixed_zero), F.lit(0))
            .when(p.isNull(), F.lit(None).cast("int"))
            .when(p >= threshold, F.lit(1)).otherwise(F.lit(0)))
    return df.withColumn("prediction", pred.cast("int"))


def probability_bands(df: DataFrame, probability: str = "probability",
                      cuts: tuple[float, float] = (0.3, 0.6), out: str = "risk_level") -> DataFrame:
    """Band a probability: below cuts[0] Low, below cuts[1] Moderate, else High."""
    p = F.col(probability)
    return df.withColumn(out, F.when(p.isNull(), F.lit(None).cast("string"))
                         .when(p < cuts[0], F.lit("Low"))
                         .when(p < cuts[1], F.lit("Moderate"))
                         .otherwise(F.lit("High")))


# Good habits listed for low-risk rows, in report order.
GOOD_HABITS: list[tuple[str, str, Callable[[Fields], Column]]] = [
    ("non_smoker", "you do not smoke", lambda c: c["smoke"] == 0),
    ("no_alcohol", "you avoid alcohol", lambda c: c["alco"] == 0),
    ("active", "you are physically active", lambda c: c["active"] == 1),
    ("normal_bp", "your blood pressure is normal", lambda c: c["bp_category"] == "Normal"),
    ("normal_cholesterol", "your cholesterol is normal", lambda c: c["cholesterol"] == 1),
    ("normal_glucose", "your glucose is normal", lambda c: c["gluc"] == 1),
]
LOW_RISK_ADVICE = "Keep these habits and see your doctor for regular check-ups."

# Risk factors listed for other rows, in report order, each with its advice.
RISK_FACTOR_TEXT: list[tuple[str, str, str, Callable[[Fields], Column]]] = [
    ("high_bp", "raised blood pressure", "Have your blood pressure reviewed and reduce salt.",
     lambda c: c["bp_category"].isin("Hypertension Stage 1", "Hypertension Stage 2")),
    ("cholesterol", "cholesterol above normal", "Ask about a lipid test and limit saturated fat.",
     lambda c: c["cholesterol"] > 1),
    ("glucose", "glucose above normal", "Get your blood sugar checked and cut down on sugar.",
     lambda c: c["gluc"] > 1),
    ("smoking", "smoking", "Seek support to stop smoking.", lambda c: c["smoke"] == 1),
    ("alcohol", "alcohol use", "Drink less alcohol.", lambda c: c["alco"] == 1),
    ("inactivity", "physical inactivity", "Aim for 150 minutes of exercise a week.",
     lambda c: c["active"] == 0),
]


def _phrase_map(pairs: list[tuple[str, str]]) -> Column:
    return F.create_map(*[F.lit(x) for pair in pairs for x in pair])


def explain_by_factor(df: DataFrame, tier: str = "risk_level",
                      columns: dict[str, str] | None = None) -> DataFrame:
    """Add ``factors`` (ordered list), ``text`` and ``advice`` under the older rules.

    Low rows list the good habits that hold; Moderate and High rows list the
    risk factors present, each with one advice sentence.  A missing field
    counts as 0; a NULL tier gives an empty list.
    """
    zero = dict(ZERO_DEFAULTS)
    zero["bp_category"] = ""
    c = defaulted(df, zero, columns)
    c["bp_category"] = F.col((columns or {}).get("bp_category", "bp_category"))
    t = F.col(tier)
    good = F.array_compact(F.array(*[F.when(cond(c), F.lit(name)) for name, _, cond in GOOD_HABITS]))
    bad = F.array_compact(F.array(*[F.when(cond(c), F.lit(name))
                                    for name, _, _, cond in RISK_FACTOR_TEXT]))
    empty = F.array().cast("array<string>")
    factors = F.when(t == "Low", good).when(t.isNotNull(), bad).otherwise(empty)
    good_words = _phrase_map([(n, w) for n, w, _ in GOOD_HABITS])
    bad_words = _phrase_map([(n, w) for n, w, _, _ in RISK_FACTOR_TEXT])
    bad_advice = _phrase_map([(n, a) for n, _, a, _ in RISK_FACTOR_TEXT])
    df = df.withColumn("factors", factors)
    f = F.col("factors")
    text = (F.when(t.isNull(), F.lit(""))
            .when(F.size(f) == 0, F.lit("No specific factors were identified."))
            .when(t == "Low", F.concat(F.lit("Good signs: "), F.array_join(
                F.transform(f, lambda x: F.element_at(good_words, x)), "; "), F.lit(".")))
            .otherwise(F.concat(F.lit("Risk factors found: "), F.array_join(
                F.transform(f, lambda x: F.element_at(bad_words, x)), "; "), F.lit("."))))
    advice = (F.when(t.isNull(), F.lit(""))
              .when(t == "Low", F.lit(LOW_RISK_ADVICE))
              .otherwise(F.array_join(F.transform(f, lambda x: F.element_at(bad_advice, x)), " ")))
    return df.withColumns({"text": text, "advice": advice})


def assess_v1(df: DataFrame, probability: str, threshold: float = 0.5) -> DataFrame:
    """The older assessment record: overrides, bands, factors and display fields."""
    out = explain_by_factor(probability_bands(profile_overrides(df, probability, threshold)))
    return out.select(
        "id", "probability", "prediction", "risk_level",
        F.lit(float(threshold)).alias("threshold_used"),
        F.coalesce(F.col("age_years"), F.lit(0)).cast("int").alias("age_years"),
        F.round(nan_to_null(F.col("bmi")), 2).alias("bmi"),
        F.coalesce(F.col("bp_category"), F.lit("Unknown")).alias("bp_category"),
        "factors")


def tier_summary(df: DataFrame, tier: str = "risk_level", probability: str = "probability",
                 prediction: str = "prediction", label: str = "cardio") -> DataFrame:
    """Per tier, zeros kept: rows, mean probability, labelled positives, predicted positives."""
    aggs = []
    for i, t in enumerate(TIERS):
        inside = F.col(tier) == t
        aggs += [F.count_if(inside).alias(f"n{i}"),
                 F.avg(F.when(inside, F.col(probability))).alias(f"p{i}"),
                 F.count_if(inside & (F.col(label) == 1)).alias(f"y{i}"),
                 F.count_if(inside & (F.col(prediction) == 1)).alias(f"q{i}")]
    wide = df.agg(*aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(t).alias("risk_level"), F.col(f"n{i}").cast("long").alias("patients"),
                 F.col(f"p{i}").alias("mean_probability"),
                 F.col(f"y{i}").cast("long").alias("positives"),
                 F.col(f"q{i}").cast("long").alias("predicted_positive"))
        for i, t in enumerate(TIERS)])).alias("r")).select("r.*")


def compare_rule_sets(df: DataFrame, v1: str, v2: str, label: str = "cardio") -> DataFrame:
    """Cross-tab of older tiers (NULL as 'None') against newer tiers, zeros kept."""
    v1_levels = ["Low", "Moderate", "High", "None"]
    v2_levels = ["Low", "Moderate", "High"]
    a = F.coalesce(F.col(v1), F.lit("None"))
    cells = [(x, y) for x in v1_levels for y in v2_levels]
    aggs = []
    for i, (x, y) in enumerate(cells):
        inside = (a == x) & (F.col(v2) == y)
        aggs += [F.count_if(inside).alias(f"n{i}"),
                 F.count_if(inside & (F.col(label) == 1)).alias(f"y{i}")]
    wide = df.agg(*aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(x).alias("v1_level"), F.lit(y).alias("v2_level"),
                 F.col(f"n{i}").cast("long").alias("n"),
                 F.col(f"y{i}").cast("long").alias("positives"))
        for i, (x, y) in enumerate(cells)])).alias("r")).select("r.*")
