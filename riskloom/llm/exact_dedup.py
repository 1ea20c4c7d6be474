"""Keep one row of each group of equal texts.

Texts are grouped by a 128-bit hash together with their bytes, so that a hash
collision never joins different texts; copies within a task collapse before the
shuffle, and one copy of each text travels.  Rows then find their group by two
digests, without their texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import checkpoint_dir
from riskloom.sources.tables import read_table

WHITE_SPACE_RUN = r"[\x20\x09-\x0D]+"


def single_spaced(text: Column) -> Column:
    """Text with each run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), WHITE_SPACE_RUN, " ")


def mark_exact_copies(df: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    The smallest key of a group stays.  Null texts equal empty ones.  Null keys
    stay only where a group has no other.  Rows that repeat a key and its text
    are each returned, all of them with the same mark.  Other columns are ignored.
    """
    checkpoint_dir(df.sparkSession)
    texts = df.select(F.col(key).alias("key"), single_spaced(F.col(text)).alias("text"))
    digests = F.md5("text").alias("hash"), F.sha2("text", 256).alias("text_sha256")
    groups = (texts.groupBy(F.md5("text").alias("hash"), "text")
              .agg(F.min("key").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .select("hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
              # Different texts under both digests would be two rows here; stop rather than join them.
              .groupBy("hash", "text_sha256")
              .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"),
                   F.count(F.lit(1)).alias("texts"))
              .withColumn("group_size", F.when(F.col("texts") > 1, F.raise_error(F.lit(
                  "different texts share a 128-bit and a 256-bit digest")).cast("bigint"))
                  .otherwise(F.col("group_size")))
              .drop("texts").checkpoint())
    return texts.select("key", *digests).join(groups, ["hash", "text_sha256"]).select(
        F.col("key").alias(key), "keep_id", "group_size",
        F.col("key").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group of equal texts of every document, and whether the document stays."""
    return mark_exact_copies(read_table(spark, folder, "documents"))
