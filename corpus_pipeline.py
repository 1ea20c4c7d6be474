"""Prepare the documents for training: filter, de-duplicate, decontaminate, mix, tokenize.

Each stage takes the documents that the one before has kept.  ``run`` writes every
stage's result as Parquet to the session's shared folder and reads it again, so a lost
executor costs no more than the stage at hand.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.decontaminate import find_passages
from riskloom.llm.mixing import domain_weights, mix, with_tree
from riskloom.llm.quality import score_quality
from riskloom.llm.simhash import near_duplicates
from riskloom.llm.token_store import tokenize_documents
from riskloom.session import scratch_path
from riskloom.sources.tables import read_table


def _whole(docs: DataFrame) -> DataFrame:
    """Documents as one column, ``row``, so that names of their own columns can't clash with those used here."""
    return docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))


def _only(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """``_whole`` documents whose id and hash of the text are among the chosen ones."""
    chosen = chosen.select(F.col("doc_id").alias("chosen_id"), F.col("text_hash").alias("chosen_hash")).distinct()
    return _whole(docs).join(chosen, F.col("id").eqNullSafe(F.col("chosen_id")) & (F.col("hash") == F.col("chosen_hash")),
                             "left_semi")


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely of poor quality than not.

    Null and empty texts are judged like any other, repeated rows alike.  Without labels
    nothing can be learnt, and every document stays.
    """
    hashed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    scored = score_quality(hashed, read_table(spark, folder, "labels"), keep=["doc_id", "text_hash"])
    return _only(docs, scored.where("predicted = 1")).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Of repeated rows one stays.  Null, empty and blank texts are copies of each other.
    """
    copies = Window.partitionBy("id", "hash").orderBy("id")
    kept = _only(docs, near_duplicates(docs).where("stays")).withColumn("copy", F.row_number().over(copies))
    return kept.where("copy = 1").select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark.

    Documents without words stay, as do all if the benchmark is empty; repeated rows stay or go together.
    """
    whole = docs.select(F.struct("*").alias("row"), "text")
    found = find_passages(whole, read_table(spark, folder, "benchmark"), keep=["row"])
    return found.where("n_hit = 0").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Thin out sources beyond their share of the mix; each document is read once at most.

    Documents that share an id stay or go together.  Those without a language or source form
    groups of their own.
    """
    chosen = mix(with_tree(docs), max_epochs=1, weights=domain_weights(spark)).select(F.col("doc_id").alias("chosen_id"))
    return _whole(docs).join(chosen, F.col("id").eqNullSafe(F.col("chosen_id")), "left_semi").select("row.*")


def write_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the documents' token ids and list where each document is.

    Null and empty texts have an end id only; repeated rows are written each.
    """
    return tokenize_documents(spark, docs)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token ids", write_token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; the last one's result is read back like the others."""
    docs = read_table(spark, folder, "documents")
    out = scratch_path(spark, f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
