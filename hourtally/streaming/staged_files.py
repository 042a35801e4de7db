"""Staging files picked up as a stream as they land.

Each landed file holds the lines of one staging file (line_id, file_id,
batch_id, line_no, line), header included.  A file is the unit of arrival,
so a micro-batch always holds whole files and every line meets its header
inside the same batch.  Accepted rows and rejected lines are written per
epoch; the checkpoint's file log guarantees a file is never read twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourtally.schema import STAGED_LINES
from hourtally.sources.staging import parse_staged
from hourtally.streaming.feeds import read_epochs, write_epoch

ACCEPTED_SCHEMA = "line_id bigint, file_id bigint, batch_id bigint, user_id string, ts_s bigint, spend decimal(18,2)"
REJECTED_SCHEMA = "line_id bigint, file_id bigint, batch_id bigint, line_no int, reason string"


def land(lines: DataFrame, landing: str) -> None:
    """Write the lines of each staging file as one file under ``landing/file_id=<id>/``."""
    (lines.repartition("file_id").sortWithinPartitions("file_id", "line_no")
     .write.mode("errorifexists").partitionBy("file_id").parquet(landing))


def landed_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of the lines of staging files landing under ``folder``."""
    reader = spark.readStream.schema(STAGED_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def ingest_landed(spark: SparkSession, landing: str, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain newly landed staging files: accepted rows and rejected lines to their tables.

    Returns the accepted rows read back.  Running again with no new files adds nothing.
    """
    accepted_path = os.path.join(folder, "accepted")
    rejected_path = os.path.join(folder, "rejected")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        parsed = parse_staged(batch).persist()  # parsed once for both sinks
        write_epoch(parsed.where(F.col("kind") == "kept").select(
            "line_id", "file_id", "batch_id", "user_id", "ts_s", "spend"), epoch_id, accepted_path)
        write_epoch(parsed.where(F.col("kind") == "rejected").select(
            "line_id", "file_id", "batch_id", "line_no", "reason"), epoch_id, rejected_path)
        parsed.unpersist()

    (landed_file_stream(spark, landing, max_files_per_trigger).writeStream.foreachBatch(handle)
     .option("checkpointLocation", os.path.join(folder, "checkpoint"))
     .trigger(availableNow=True).start().awaitTermination())
    return read_epochs(spark, accepted_path, ACCEPTED_SCHEMA).drop("epoch")
