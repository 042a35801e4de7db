"""Continuous aggregations over the decoded message stream.

* :func:`hourly_with_delay` -- hourly spend on event time; an hour is final
  once the watermark (latest event time minus a delay) passes its end, and
  messages arriving later than that are dropped.
* :func:`restating_aggregate` -- per-key sums kept in state without eviction;
  every trigger publishes the keys it changed.  Readers take each key's
  latest published row.
* :func:`sketch_stream` -- one KLL sketch per user and trigger, stored; any
  set of triggers merges into per-user percentiles.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hourtally.functions.timecols import HOUR, bucket_start, whole_seconds
from hourtally.operators.percentiles import KLL_K
from hourtally.schema import TOTAL
from hourtally.sources.messages import decode_messages
from hourtally.streaming.feeds import write_epoch


def decoded_stream(messages: DataFrame) -> DataFrame:
    """Valid purchases of a message stream, decoded by field name."""
    return decode_messages(messages).select("message_id", "user_id", "ts_s", "spend")


def hourly_with_delay(purchases: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Append-mode hourly sums: (user_id, hour_s, spend, messages) emitted once the watermark passes the hour."""
    timed = purchases.withColumn("event_time", F.timestamp_seconds(F.col("ts_s")))
    return (timed.withWatermark("event_time", delay)
            .groupBy("user_id", F.window("event_time", "1 hour").alias("w"))
            .agg(F.sum("spend").cast(TOTAL).alias("spend"), F.count("*").alias("messages"))
            .select("user_id", whole_seconds(F.col("w.start")).alias("hour_s"), "spend", "messages"))


def start_append(df: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Append a stream to a Parquet folder (exactly once through the file sink log); drain and stop."""
    return (df.writeStream.format("parquet").outputMode("append").option("path", path)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def restating_aggregate(purchases: DataFrame, keys: list, aggs: list, path: str,
                        checkpoint: str) -> StreamingQuery:
    """Update-mode aggregation whose changed rows are published per trigger under the epoch."""
    agg = purchases.groupBy(*keys).agg(*aggs)
    return (agg.writeStream.outputMode("update")
            .foreachBatch(lambda batch, epoch_id: write_epoch(batch, epoch_id, path))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def latest_rows(published: DataFrame, keys: list[str]) -> DataFrame:
    """The most recent published row of each key (highest epoch)."""
    value_cols = [c for c in published.columns if c not in keys and c != "epoch"]
    latest = published.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), F.col("epoch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def sketch_stream(purchases: DataFrame, path: str, checkpoint: str, k: int = KLL_K) -> StreamingQuery:
    """Store one KLL sketch of spend per user and trigger; replays overwrite their own epoch."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        sketches = (batch.where(F.col("spend").isNotNull()).groupBy("user_id")
                    .agg(F.kll_sketch_agg_double(F.col("spend").cast("double"), F.lit(k)).alias("sketch")))
        write_epoch(sketches, epoch_id, path)

    return (purchases.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def final_before(query: StreamingQuery) -> int:
    """The epoch second up to which a finished stream's hours are closed: its last watermark."""
    mark = query.lastProgress["eventTime"].get("watermark", "1970-01-01T00:00:00.000Z")
    return math.floor(datetime.fromisoformat(mark).timestamp())


def late_drops(emitted: DataFrame, purchases: DataFrame, final_s: int) -> DataFrame:
    """Purchases missing from the hours that :func:`hourly_with_delay` emitted, per user and hour.

    ``purchases`` are all that the stream was given.  Only hours that ended by
    ``final_s`` are compared; later ones may still be emitted.
    """
    hour = bucket_start(F.col("ts_s"), HOUR)
    given = (purchases.where(hour + HOUR <= final_s).groupBy("user_id", hour.alias("hour_s"))
             .agg(F.count("*").alias("n"), F.sum("spend").cast(TOTAL).alias("total")))
    counted = emitted.select("user_id", "hour_s", "messages", "spend")
    return given.join(counted, ["user_id", "hour_s"], "left").select(
        "user_id", "hour_s", (F.col("n") - F.coalesce("messages", F.lit(0))).alias("dropped_messages"),
        (F.col("total") - F.coalesce("spend", F.lit(0))).cast(TOTAL).alias("dropped_spend")).where("dropped_messages > 0")


__all__ = ["decoded_stream", "hourly_with_delay", "start_append", "restating_aggregate", "latest_rows",
           "sketch_stream", "final_before", "late_drops"]
