"""Request validation, derived features, alignment, and account maintenance."""

import datetime as dt
import json

from riskloom.operators import accounts

# The request bodies below are made up for the test.
GOOD = {"age_years": 50, "gender": 1, "height": 170, "weight": 70.5, "ap_hi": 120, "ap_lo": 80,
        "cholesterol": 1, "gluc": 1, "smoke": 0, "alco": 0, "active": 1,
        "bp_category": "Normal"}


def bodies(spark, items):
    rows = [(i, b if isinstance(b, str) else json.dumps(b)) for i, b in enumerate(items)]
    return spark.createDataFrame(rows, "request_id long, body string")


def ts(h):
    return dt.datetime(2025, 1, 1, h)


def test_register_users_outcomes(spark):
    users = spark.createDataFrame([("u1", "ann", "ann@x.org", "user", ts(0))],
                                  "id string, username string, email string, role string, "
                                  "created_at timestamp_ntz")
    # Sign-up requests made up for the test.
    signups = spark.createDataFrame([
        (1, "ann", "new@x.org", ts(1)), (2, "bob", "ann@x.org", ts(1)),
        (3, "  ", "c@x.org", ts(1)), (4, "cat", "no-at-sign", ts(1)),
        (5, "dan", "d@x.org", ts(2)), (6, "dan", "e@x.org", ts(3)),
        (7, "eve", "d@x.org", ts(1)), (8, "Ann", "ANN@x.org", ts(4))],
        "signup_id long, username string, email string, requested_at timestamp_ntz")
    out = {r["signup_id"]: r for r in accounts.register_users(users, signups).collect()}
    assert [out[i]["outcome"] for i in range(1, 9)] == [
        "name_taken", "email_taken", "invalid", "invalid", "duplicate_in_batch",
        "duplicate_in_batch", "inserted", "inserted"]
    assert out[7]["role"] == "user" and out[7]["user_id"] and out[1]["user_id"] is None
    snap = accounts.accounts_after_signup(users, accounts.register_users(users, signups))
    assert snap.count() == 3


def test_role_changes_latest_wins(spark):
    users = spark.createDataFrame([("u1", "a", "a@x.org", "user", ts(0)),
                                   ("u2", "b", "b@x.org", "admin", ts(0))],
                                  "id string, username string, email string, role string, "
                                  "created_at timestamp_ntz")
    changes = spark.createDataFrame([(1, "u1", "admin", ts(5)), (2, "u1", " Admin", ts(5)),
                                     (3, "zz", "user", ts(1)), (4, None, "user", ts(1))],
                                    "change_id long, user_id string, new_role string, "
                                    "changed_at timestamp_ntz")
    out = {r["id"]: r for r in accounts.apply_role_changes(users, changes).collect()}
    assert out["u1"]["role"] == " Admin" and out["u1"]["changed"]
    assert out["u2"]["role"] == "admin" and not out["u2"]["changed"]
    assert accounts.unknown_role_changes(users, changes).count() == 2
