"""Account-table maintenance as set operations: lookups, sign-ups, role changes.

Each single-row database statement of an online service becomes a batch
job: point lookups are one join from the batch of keys, inserts are
anti-joins plus in-batch de-duplication, updates are a join that writes a
new snapshot.  Per-key orderings use grouped aggregates (partially combined
before the shuffle), not windows, so a hot key never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A non-space run, '@', a non-space run, '.', a non-space run, anywhere in the text.
EMAIL_PATTERN = r"\S+@\S+\.\S+"


def lookup_by_name(users: DataFrame, names: DataFrame, name_col: str = "username") -> DataFrame:
    """One row per distinct non-null name: whether an account has exactly that name, and its fields."""
    keys = names.select(F.col(name_col).alias("username")).where(F.col("username").isNotNull()) \
        .distinct()
    found = users.select(F.col("username").alias("_u"), F.col("id").alias("user_id"), "email",
                         "role")
    joined = keys.join(found, keys["username"] == found["_u"], "left")
    return joined.select("username", F.col("_u").isNotNull().alias("found"), "user_id", "email",
                         "role")


def deterministic_uuid(*cols) -> F.Column:
    """A UUID-formatted id derived from the given columns (stable across reruns)."""
    h = F.md5(F.concat_ws("\u0001", *[F.col(c).cast("string") if isinstance(c, str) else c
                                        for c in cols]))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def register_users(users: DataFrame, signups: DataFrame) -> DataFrame:
    """Decide each sign-up: invalid, name_taken, email_taken, duplicate_in_batch or inserted.

    Comparisons are exact (case and spaces matter).  Among requests still
    undecided after the checks against existing accounts, a request loses to
    any earlier one (by requested_at, then signup_id) with the same name or
    the same email.  Inserted rows get role 'user' and a stable new id.
    """
    s = signups
    invalid = (F.col("username").isNull() | (F.trim(F.col("username")) == "")
               | F.col("email").isNull() | ~F.col("email").rlike(EMAIL_PATTERN))
    names = users.select(F.col("username").alias("_taken_name")).distinct()
    emails = users.select(F.col("email").alias("_taken_email")).distinct()
    s = s.withColumn("_invalid", F.coalesce(invalid, F.lit(True)))
    s = s.join(names, s["username"] == names["_taken_name"], "left") \
        .join(emails, s["email"] == emails["_taken_email"], "left")
    s = s.withColumn("_order", F.struct("requested_at", "signup_id"))
    open_ = ~F.col("_invalid") & F.col("_taken_name").isNull() & F.col("_taken_email").isNull()
    s = s.withColumn("_open", open_)
    candidates = s.where("_open")
    first_name = candidates.groupBy(F.col("username").alias("_n")).agg(
        F.min("_order").alias("_first_by_name"))
    first_email = candidates.groupBy(F.col("email").alias("_e")).agg(
        F.min("_order").alias("_first_by_email"))
    s = s.join(first_name, s["username"] == first_name["_n"], "left") \
        .join(first_email, s["email"] == first_email["_e"], "left")
    dup = (F.col("_order") > F.col("_first_by_name")) | (F.col("_order") > F.col("_first_by_email"))
    outcome = (F.when(F.col("_invalid"), F.lit("invalid"))
               .when(F.col("_taken_name").isNotNull(), F.lit("name_taken"))
               .when(F.col("_taken_email").isNotNull(), F.lit("email_taken"))
               .when(F.coalesce(dup, F.lit(False)), F.lit("duplicate_in_batch"))
               .otherwise(F.lit("inserted")))
    s = s.withColumn("outcome", outcome)
    inserted = F.col("outcome") == "inserted"
    return s.select("signup_id", "username", "email", "outcome",
                    F.when(inserted, F.lit("user")).alias("role"),
                    F.when(inserted, deterministic_uuid(F.lit("signup"), "signup_id"))
                    .alias("user_id"), "requested_at")


def accounts_after_signup(users: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The accounts snapshot after a sign-up batch: existing rows plus inserted ones."""
    new = outcomes.where(F.col("outcome") == "inserted").select(
        F.col("user_id").alias("id"), "username", "email", "role",
        F.col("requested_at").alias("created_at"))
    return users.select("id", "username", "email", "role", "created_at").unionByName(new)


def apply_role_changes(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply role changes: per account the latest change (changed_at, then change_id) wins.

    The new role is stored as given (NULL included).  ``changed`` is true when
    any change applied, even one that keeps the role.
    """
    last = changes.where(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("_cid")) \
        .agg(F.max_by(F.struct(F.col("new_role").alias("v")),
                      F.struct("changed_at", "change_id")).alias("_last"))
    joined = users.join(last, users["id"] == last["_cid"], "left")
    changed = F.col("_cid").isNotNull()
    return joined.select("id", "username", "email",
                         F.when(changed, F.col("_last.v")).otherwise(F.col("role")).alias("role"),
                         "created_at", changed.alias("changed"))


def unknown_role_changes(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Changes whose account id matches no account (NULL ids included)."""
    ids = users.select(F.col("id").alias("_id"))
    return changes.join(ids, changes["user_id"] == ids["_id"], "left_anti")


def lookup_by_key(df: DataFrame, key: str, keys: DataFrame, keys_col: str | None = None) -> DataFrame:
    """Bulk point lookup: one row per distinct non-null requested key, ``found`` and the
    matching record's columns (NULL when not found).  ``key`` must be unique in ``df``."""
    kc = keys_col or key
    wanted = keys.select(F.col(kc).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    hit = df.withColumn("_hit", F.lit(True))
    joined = wanted.join(hit, wanted["_key"] == hit[key], "left")
    rest = [c for c in df.columns if c != key]
    return joined.select(F.col("_key").alias(key), F.coalesce("_hit", F.lit(False)).alias("found"),
                         *rest)
