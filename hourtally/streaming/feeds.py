"""Reading the message feed as a stream and draining it into tables."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.errors import AnalysisException

from hourtally.schema import SPEND_MESSAGES
from hourtally.sources.messages import with_decoded
from hourtally.tables import table_path

MESSAGES_FILE_GLOB = "spend_messages*.parquet"
# Files that a trigger reads at most, so that a long backlog is drained in parts.
FILES_PER_TRIGGER = 1000


def message_stream(spark: SparkSession, folder: str, topics: Iterable[str] | None = None,
                   glob: str | None = MESSAGES_FILE_GLOB, max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Streaming DataFrame of queued messages landing as Parquet files in ``folder``.

    The schema is declared, so no file is sampled, and only files matching
    ``glob`` (None: all) are read.
    """
    reader = spark.readStream.schema(SPEND_MESSAGES).option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.parquet(folder)
    if topics is not None:
        df = df.where(F.col("topic").isin(list(topics)))
    return df


def message_table_stream(spark: SparkSession, root: str, topics: Iterable[str] | None = None,
                         max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """The ``spend_messages`` table under ``root`` as a stream, whether it is one file or a folder of part files.

    A stream may only start from a plain path if that is a folder; a pattern
    may match either.
    """
    return message_stream(spark, table_path(root, "spend_messages")[:-1] + "[t]", topics, glob=None,
                          max_files_per_trigger=max_files_per_trigger)


def arrivals(messages: DataFrame, landing: str, parts: int) -> Iterator[str]:
    """Land ``messages`` at ``landing`` in order of publish time, yielding the folder after each of ``parts`` equal spans of time.

    The caller runs its stream in between, as a scheduler would.  Each part
    reads only the messages of its span.
    """
    first, last = messages.agg(F.min("publish_ts"), F.max("publish_ts")).first()
    if first is None:
        messages.limit(0).write.parquet(landing)
        yield landing
        return
    bounds = [first + (last - first) * i / parts for i in range(parts)]
    for lower, upper in zip(bounds, [*bounds[1:], None]):
        span = F.col("publish_ts") >= F.lit(lower)
        messages.where(span if upper is None else span & (F.col("publish_ts") < F.lit(upper))).write.mode("append").parquet(landing)
        yield landing


def stream_session(spark: SparkSession, state_partitions: int | None = None) -> SparkSession:
    """A session for a stateful stream whose state has ``state_partitions`` partitions.

    A stream's state partition count is fixed when its checkpoint is
    created (later restarts keep it), so it is chosen here explicitly: by
    default the cluster's parallelism.  The new session shares the Spark
    context and its settings otherwise.
    """
    session = spark.newSession()
    n = state_partitions or spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", str(n))
    return session


def write_epoch(df: DataFrame, epoch_id: int, path: str) -> None:
    """Write one micro-batch under its epoch, replacing that epoch's earlier attempt."""
    (df.withColumn("epoch", F.lit(epoch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("epoch").parquet(path))


def drain(stream: DataFrame, purchases_path: str, quarantine_path: str, checkpoint: str,
          query_name: str | None = None) -> StreamingQuery:
    """Process everything pending, then stop: valid purchases and quarantined messages
    go to their own tables.  A later run with the same checkpoint sees only new files."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        # Messages are decoded once for both sinks; a lost block is decoded again from the source files.
        d = F.col("_d")
        decoded = with_decoded(batch).select("message_id", "topic", "publish_ts", d["user_id"].alias("user_id"), d["ts_s"].alias("ts_s"),
                                             d["spend"].alias("spend"), d["reason"].alias("reason")).persist()
        try:
            write_epoch(decoded.where("reason is null").select("message_id", "user_id", "ts_s", "spend"), epoch_id, purchases_path)
            write_epoch(decoded.where("reason is not null").select("message_id", "topic", "publish_ts", "reason"), epoch_id,
                        quarantine_path)
        finally:
            decoded.unpersist()

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.trigger(availableNow=True).start()


def read_epochs(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a foreachBatch sink; a sink never written reads as no rows."""
    full = schema + ", epoch long"
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException:  # the stream has not written yet
        return spark.createDataFrame([], full)


def drain_once(spark: SparkSession, stream: DataFrame, folder: str) -> None:
    """Run one drain to completion, with the purchases, quarantine and checkpoint under ``folder``."""
    q = drain(stream, os.path.join(folder, "purchases"), os.path.join(folder, "quarantine"),
              os.path.join(folder, "checkpoint"))
    q.awaitTermination()


PURCHASES_SCHEMA = "message_id bigint, user_id string, ts_s bigint, spend decimal(18,2)"
