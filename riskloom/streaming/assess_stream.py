"""Assess scoring requests as they arrive and append them to the assessment log.

Exactly-once without a transactional sink: the ids of recent requests are kept in
state, which drops retries.  The state forgets an id some time after its arrival, so
that it stays bounded; a retry that comes later still is found in the written results.
Times are those of arrival, so no request is too late to be assessed.  Each micro-batch
writes its outputs into folders named by the batch id with overwrite.  A batch replayed after a crash rewrites the
same folders with the same rows, because log ids and times come from the
request itself, never from ``uuid()`` or the clock.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators import assess
from riskloom.schemas import SCORE_REQUESTS

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


# How long after its arrival a request's id stays in state.
REMEMBERED = "7 days"


def _not_written(batch: DataFrame, batch_id: int, out_dir: str) -> DataFrame:
    """Requests of the batch that no earlier one has assessed; a batch that runs again ignores its own results."""
    spark = batch.sparkSession
    try:
        written = spark.read.parquet(os.path.join(out_dir, "results"))
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return batch
    # Ids rise with time, so their range rules out most files of the results.
    low, high = batch.agg(F.min("request_id"), F.max("request_id")).first()
    earlier = written.where((F.col("batch_id") < batch_id) & F.col("request_id").between(low, high))
    return batch.join(earlier.select("request_id"), "request_id", "left_anti")


def _batch_writer(users: DataFrame, bundle, out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.cache()
        assessed = assess.assess_requests(_not_written(batch, batch_id, out_dir), users, bundle).cache()
        part = f"batch_id={batch_id}"
        assess.results(assessed).write.mode("overwrite").parquet(
            os.path.join(out_dir, "results", part))
        assess.log_records(assessed).write.mode("overwrite").parquet(
            os.path.join(out_dir, "log", part))
        assess.quarantine(assessed).write.mode("overwrite").parquet(
            os.path.join(out_dir, "quarantine", part))
        assessed.unpersist()
        batch.unpersist()
    return write


def run_assessment_stream(spark: SparkSession, source: str, users: DataFrame, bundle,
                          out_dir: str, available_now: bool = True,
                          max_files_per_trigger: int | None = None,
                          file_pattern: str | None = None, remembered: str = REMEMBERED) -> StreamingQuery:
    """Start the stream over the Parquet request files at ``source`` (a file or a folder).

    ``file_pattern`` restricts the files read (a glob on the file name), and
    ``remembered`` is how long ids stay in state.

    The checkpoint lives in ``out_dir/checkpoint``; restarting with the same
    ``out_dir`` resumes after the last committed batch.
    """
    reader = spark.readStream.schema(SCORE_REQUESTS)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = (reader.parquet(source).withColumn("_arrived", F.current_timestamp())
              .withWatermark("_arrived", remembered).dropDuplicatesWithinWatermark(["request_id"]).drop("_arrived"))
    writer = (stream.writeStream.foreachBatch(_batch_writer(users, bundle, out_dir))
              .option("checkpointLocation", os.path.join(out_dir, "checkpoint")))
    if available_now:
        writer = writer.trigger(availableNow=True)
    # The ids of a busy week may not fit in the heap, so they are kept on disk.
    usual = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKS_DB)
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, usual)


def read_results(spark: SparkSession, out_dir: str) -> DataFrame:
    """All assessed requests written by the stream so far."""
    return spark.read.parquet(os.path.join(out_dir, "results")).drop("batch_id")


def read_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """All log records appended by the stream so far."""
    return spark.read.parquet(os.path.join(out_dir, "log")).drop("batch_id")
