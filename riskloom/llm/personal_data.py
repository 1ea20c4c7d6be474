"""Find e-mail and IP addresses, card and phone numbers in whole texts.

Strict patterns with checks (Luhn's for cards, number ranges) give the base spans.
Other candidates are matches that fail a check and matches of looser patterns.
Four labelers vote on each candidate: the check, the words in front of it, lists
of known prefixes and endings, and its layout.  Expectation-maximisation over the
combinations of votes estimates how reliable each labeler is and how likely each
combination; a logistic classifier trained on these decides over the candidates.

Texts are searched with SQL functions only.  Positions are running sums over the
lengths of the matches and of what lies between them, in code points.  Overlaps are
found by running maxima, so the work grows with a text's matches, not with their pairs.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.weak_labels import ABSTAIN, NO, YES, estimate_truth, fit_logistic
from riskloom.session import checkpoint_dir
from riskloom.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

# A look-behind lets a search start at the first character of a run only, which keeps long runs linear.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    # Addresses written against harvesting: name (at) host (dot) org
    "email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]++\x20?[(\[]at[)\]]\x20?[a-z0-9-]++(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[a-z0-9-]++)++",
    # Numbers without a country code: (030) 555-1234, 212-555-0187
    "phone": r"(?<![0-9+().-])(?:\([0-9]{2,5}\)\x20?|[0-9]{3}[-.])[0-9]{3}[-.][0-9]{4}(?![0-9.-])",
}

# Characters in front of a candidate in which words speak for or against it.
CONTEXT = 40
SPEAKS_FOR = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write|reply|kontakt|correo|courriel)\b",
    "ip": r"(?i)\b(?:ip|address|host|server|client|login|adresse|direcci)",
    "card": r"(?i)\b(?:card|visa|mastercard|amex|credit|payment|karte|tarjeta|carte)\b",
    "phone": r"(?i)\b(?:phone|tel|call|mobile|cell|fax|telefon|tel[eé]fono|t[eé]l[eé]phone)\b",
}
SPEAKS_AGAINST = r"(?i)\b(?:version|release|isbn|issn|order|invoice|section|chapter|figure|serial|part)\b"

# What known numbers and addresses begin or end with.
KNOWN = {
    "email": r"(?i)(?:com|org|net|edu|gov|int|info|io|eu|uk|de|fr|es|it|nl|ch|at|us|ca|au|jp|in|br)$",
    "ip": r"^(?!0|10\.|127\.|169\.254\.|192\.168\.|22[4-9]\.|2[3-5][0-9]\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65|35)",
    "phone": r"^(?:\+(?:1|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58])|\(|[2-9])",
}
LAYOUT = {
    "email": r"^[A-Za-z0-9][^@]*(?<![.@])@?",
    "ip": r"^[1-9][0-9]{0,2}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}$",
    "card": r"^(?:[0-9]{12,19}|[0-9]{4}([\x20-])[0-9]{4}\1[0-9]{4}\1[0-9]{4})$",
    "phone": r"^\+?[0-9]{0,3}[\x20.-]?\(?[0-9]{2,5}\)?[\x20.-]?[0-9]{3,4}[\x20.-]?[0-9]{3,4}$",
}

LABELERS = ("check", "context", "known", "layout")
_NUMBER_UP_TO_255 = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        value = F.substring(F.reverse(digits), i, F.lit(1)).cast("int") * (F.lit(2) - i % 2)
        return total + value - F.when(value > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


CHECKS: dict[str, Callable[[Column], Column]] = {
    "email": lambda match: F.lit(True),
    "ip": lambda match: match.rlike(rf"^{_NUMBER_UP_TO_255}(?:\.{_NUMBER_UP_TO_255}){{3}}$"),
    "card": lambda match: F.when(F.length(_digits(match)).between(12, 19), _luhn(_digits(match))).otherwise(False),
    "phone": lambda match: F.length(_digits(match)).between(9, 15),
}


def _vote(yes: Column, no: Column | None = None) -> Column:
    against = F.lit(NO) if no is None else F.when(no, NO).otherwise(ABSTAIN)
    return F.when(yes, YES).otherwise(against)


def _candidates(text: Column, number: int, kind: str, pattern: str, strict: bool) -> Column:
    """Matches in the order in which they stand: the gap before each one, its size, and the votes on it."""
    def judge(pair: Column) -> Column:
        match, gap = pair["match"], pair["gap"]
        before = F.right(gap, F.lit(CONTEXT))
        passed = CHECKS[kind](match)
        # Shorter numbers are no cards at all.
        counts = F.length(_digits(match)).between(12, 19) if kind == "card" else F.lit(True)
        return F.struct(
            F.lit(number).alias("search"), F.lit(KINDS.index(kind)).alias("kind"), F.length(gap).alias("gap"),
            F.length(match).alias("size"), counts.alias("counts"), (passed if strict else F.lit(False)).alias("base"),
            (_vote(passed) if strict else F.lit(ABSTAIN)).alias("check"),
            _vote(before.rlike(SPEAKS_FOR[kind]), before.rlike(SPEAKS_AGAINST)).alias("context"),
            _vote(match.rlike(KNOWN[kind])).alias("known"), _vote(match.rlike(LAYOUT[kind])).alias("layout"))

    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    # Behind the last match is a gap without one.
    return F.when(text.rlike(pattern), F.transform(F.filter(pairs, lambda pair: pair["match"].isNotNull()), judge))


def _placed(found: DataFrame) -> DataFrame:
    """One row per candidate with its ``begin`` and ``end``, which follow from the gaps and sizes up to there."""
    so_far = Window.partitionBy("row", "search").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    single = found.select("row", F.posexplode("found").alias("place", "c")).select("row", "place", "c.*")
    ended = single.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far).cast("int"))
    return ended.where("counts").withColumn("begin", F.col("end") - F.col("size")).drop("place", "search", "gap", "size", "counts")


def _without_overlaps(spans: DataFrame) -> DataFrame:
    """Base spans, and those others that touch neither one of them nor an earlier other span."""
    forwards, backwards = (Window.partitionBy("row").orderBy(c) for c in (F.col("begin"), F.col("begin").desc()))
    base_end, base_begin = (F.when(F.col("base"), F.col(c)) for c in ("end", "begin"))
    reached = F.max(base_end).over(forwards.rangeBetween(Window.unboundedPreceding, 0))
    # Walked backwards, as a frame that reaches to the end is computed anew for every row.
    following = F.min(base_begin).over(backwards.rangeBetween(Window.unboundedPreceding, -1))
    free = spans.withColumns({"reached": reached, "following": following}).where(
        F.col("base") | ((F.coalesce("reached", F.lit(0)) <= F.col("begin"))
                         & (F.coalesce("following", F.col("end")) >= F.col("end"))))
    order = (F.col("begin").cast("bigint") * len(KINDS) + F.col("kind")).alias("order")
    earlier = Window.partitionBy("row").orderBy("order").rangeBetween(Window.unboundedPreceding, -1)
    other_end = F.when(~F.col("base"), F.col("end"))
    return free.withColumn("order", order).withColumn("taken", F.max(other_end).over(earlier)).where(
        F.col("base") | (F.coalesce("taken", F.lit(0)) <= F.col("begin")))


def _features() -> list[Column]:
    votes = [(F.col(name) == vote).cast("double") for name in LABELERS for vote in (YES, NO)]
    return votes + [(F.col("kind") == k).cast("double") for k in range(1, len(KINDS))]


def _written(spans: Column) -> Column:
    """Spans as kind:begin:end, in the order of their begin and then their kind."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["begin"].cast("string"), s["end"].cast("string"))), ",")


def find_personal_data(df: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, the base spans and all spans of every row, as arrays of begin, kind and end.

    Base spans always stay.  A candidate that overlaps one, or an earlier candidate
    that is kept, adds nothing.  Null and empty texts have no spans; repeated rows
    are searched each, and other columns are ignored.
    """
    checkpoint_dir(df.sparkSession)
    whole = F.coalesce(F.col("text"), F.lit(""))
    searches = [(k, STRICT[k], True) for k in KINDS] + [(k, LOOSE[k], False) for k in LOOSE]
    found = F.flatten(F.array_compact(F.array(*[_candidates(whole, i, *search) for i, search in enumerate(searches)])))
    rows = df.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).select(
        F.monotonically_increasing_id().alias("row"), "key", found.alias("found")).checkpoint()
    judged = _placed(rows).checkpoint()

    cases = (judged.groupBy("kind", *LABELERS).agg(F.count(F.lit(1)).alias("n"))
             .select("*", F.array(*_features()).alias("features")).orderBy("kind", *LABELERS).collect())
    counts = [c["n"] for c in cases]
    truth = estimate_truth([[c[name] for name in LABELERS] for c in cases], counts)
    weights = fit_logistic([c["features"] for c in cases], truth, counts).tolist()
    terms = [w * f for w, f in zip(weights, _features())]
    accepted = reduce(Column.__add__, terms, F.lit(weights[-1])) > 0 if weights else F.lit(False)

    span = F.struct("begin", "kind", "end")
    spans = _without_overlaps(judged.where(F.col("base") | accepted)).groupBy("row").agg(
        F.array_sort(F.collect_list(F.when(F.col("base"), span))).alias("base"),
        F.array_sort(F.collect_list(span)).alias("spans"))
    none = F.array().cast(spans.schema["spans"].dataType)
    return rows.select("row", "key").join(spans, "row", "left").select(
        F.col("key").alias(key), F.coalesce("base", none).alias("base"), F.coalesce("spans", none).alias("spans"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the base spans, and all spans."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{name}")
              for k, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_written(F.col("base")), 256).alias("base_sha256"),
                        _written(F.col("spans")).alias("spans"))
