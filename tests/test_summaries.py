"""Merged summaries against the values themselves."""

import math
import random

from pyspark.sql import functions as F

from riskloom.operators import summaries
from riskloom.plans import monitoring


def check(rows, found):
    months = sorted({m for m, _, _ in rows}, key=lambda m: (m is None, m))
    got = {(r.month, r.feature): r for r in found}
    assert len(got) == len(months) * 2
    for i, month in enumerate(months):
        so_far = [r for r in rows if r[0] in months[:i + 1]]
        for place, feature in ((1, "a"), (2, "b")):
            values = sorted(r[place] for r in so_far if r[place] is not None and not math.isnan(r[place]))
            r = got[month, feature]
            assert (r.rows, r["count"]) == (len(so_far), len(values))
            if not values:
                assert tuple(r)[4:] == (None,) * 6
                continue
            assert (r.min, r.max) == (values[0], values[-1]) and math.isclose(r.mean, sum(values) / len(values))
            for q, value in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
                slack = 0.01 * len(values) + 1
                low, high = sum(v < value for v in values), sum(v <= value for v in values)
                assert value in values and low - slack <= q * len(values) <= high + slack


def test_months_are_added_to_the_store(spark, tmp_path):
    draw = random.Random(1)
    rows = [(draw.choice([1, 2, 3, None]), draw.gauss(0, 9), draw.choice([None, math.nan, 5.0, 7.0])) for _ in range(20_000)]
    rows = [(m, a, b if m != 1 else None) for m, a, b in rows]
    df = spark.createDataFrame(rows, "month int, a double, b double").repartition(6)
    values, store = {"a": F.col("a"), "b": F.col("b")}, str(tmp_path / "store")
    early = df.where("month IN (1, 3)")
    check([r for r in rows if r[0] in (1, 3)], summaries.running_profile(summaries.add_periods(early, values, "month", store), "month").collect())
    # Stored months aren't read again: what they hold by now doesn't matter.
    later = df.withColumn("a", F.when(F.col("month").isin(1, 3), F.raise_error(F.lit("read again")).cast("double")).otherwise(F.col("a")))
    check(rows, summaries.running_profile(summaries.add_periods(later, values, "month", store), "month").collect())


def test_last_month_covers_all_requests(spark, small):
    found = monitoring.running_input_profile(spark, small).collect()
    requests = spark.read.parquet(f"{small}/score_requests.parquet").select("request_id").distinct().count()
    assert max(r.requests for r in found) == requests and {r.feature for r in found} == set(monitoring.DRIFT_FEATURES)
