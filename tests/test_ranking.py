"""Positions from one distributed sort equal those of a plain window."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from riskloom.functions.ranking import running_totals, sorted_positions


def test_positions_of_a_hot_partition_and_of_null_keys(spark):
    # Most rows share one owner, a third have no time and many share one.
    rows = spark.range(5000).select(
        "id", F.when(F.col("id") % 10 < 8, "hot").when(F.col("id") % 10 == 8, F.concat(F.lit("u"), F.col("id") % 70))
        .alias("owner"), F.when(F.col("id") % 3 > 0, F.pmod(F.hash("id"), F.lit(50))).alias("time"))
    order = [F.col("time").desc_nulls_last(), F.col("id").asc()]
    for parts in (None, ["owner"]):
        found = sorted_positions(rows, order, parts)
        wanted = rows.withColumn("position", F.row_number().over(Window.partitionBy(*parts or []).orderBy(*order)))
        assert found.columns == wanted.columns
        assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, wanted.collect()), key=str)


def test_no_rows_have_no_positions(spark):
    assert sorted_positions(spark.range(0), [F.col("id")]).count() == 0


def test_running_totals_equal_a_plain_window(spark):
    rows = spark.range(3000).select(F.when(F.col("id") % 10 < 8, "hot").when(F.col("id") % 10 == 8, "b").alias("owner"),
                                    F.hash("id").alias("time"), (F.col("id") % 7).alias("n")).repartition(5)
    for parts, descending in ((None, True), (["owner"], False)):
        order = F.col("time").desc() if descending else F.col("time")
        window = Window.partitionBy(*parts or []).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
        found = running_totals(rows, "time", ["n"], descending, parts)
        assert sorted(map(str, found.collect())) == sorted(map(str, rows.withColumn("cum_n", F.sum("n").over(window)).collect()))
    assert running_totals(rows.limit(0), "time", ["n"]).collect() == []
