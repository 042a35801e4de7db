"""Message queues: what a queue of limited size drops, and what a replay brings back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourtally.operators.ranges import materialize
from hourtally.operators.windows import next_run
from hourtally.schema import TOTAL

REPLAY_TOPIC = "spend-events-replay"


def overflow(messages: DataFrame, runs: DataFrame, limit: int = 20) -> DataFrame:
    """(topic, batch_id, published, dropped, lost_spend) for each topic and each run that empties its queue.

    ``messages`` has topic, publish_ts, message_id and spend (null if the message
    is no purchase); every topic has a queue that holds ``limit`` messages and
    that every one of ``runs`` empties when it starts.  batch_id is null for
    messages after the last run.  What is dropped is what comes after the first
    ``limit`` messages since the last run, so no queue need be played through.
    Messages are counted by the minute, and only the minute in which a queue
    fills up is sorted: no task holds all messages of a topic.
    """
    queued = materialize(next_run(messages, "publish_ts", runs).select(
        "topic", "batch_id", F.date_trunc("minute", "publish_ts").alias("minute"), "publish_ts", "message_id", "spend"), "queued")
    queue = ["topic", "batch_id"]
    minutes = queued.groupBy(*queue, "minute").agg(F.count("*").alias("n"), F.sum("spend").alias("spend"))
    earlier = Window.partitionBy(*queue).orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = materialize(minutes.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "queue-minutes")

    fills = minutes.where((F.col("before") < limit) & (F.col("before") + F.col("n") > limit)).select(
        F.col("topic").alias("_topic"), F.col("batch_id").alias("_batch"), F.col("minute").alias("_minute"), "before")
    same = (F.col("topic") == F.col("_topic")) & F.col("batch_id").eqNullSafe(F.col("_batch")) & (F.col("minute") == F.col("_minute"))
    place = F.row_number().over(Window.partitionBy(*queue, "minute").orderBy("publish_ts", "message_id"))
    late = (queued.join(fills, same).withColumn("place", place + F.col("before")).where(F.col("place") > limit)
            .select(*queue, F.lit(0).cast("long").alias("n"), F.col("spend").alias("lost")))
    counted = minutes.select(*queue, "n", F.when(F.col("before") >= limit, F.col("spend")).alias("lost"))
    return counted.unionByName(late).groupBy(*queue).agg(F.sum("n").alias("published"), F.sum("lost").alias("lost")).select(
        *queue, "published", F.greatest(F.col("published") - limit, F.lit(0)).alias("dropped"),
        F.coalesce("lost", F.lit(0)).cast(TOTAL).alias("lost_spend"))


def with_replayed(purchases: DataFrame, replay_topic: str = REPLAY_TOPIC) -> DataFrame:
    """(message_id, user_id, ts_s, spend, restored): all live purchases, and once each that only a replay holds.

    ``purchases`` are decoded messages.  Two hold the same purchase if user,
    time and amount agree.  A restored one bears the smallest id among its
    replays, so replaying again changes nothing.
    """
    content = ["user_id", "ts_s", "spend"]
    decoded = materialize(purchases.select("topic", "message_id", *content), "decoded")
    live = decoded.where(F.col("topic") != replay_topic)
    replayed = decoded.where(F.col("topic") == replay_topic).groupBy(*content).agg(F.min("message_id").alias("message_id"))
    missing = replayed.join(live.select(*content).distinct(), content, "left_anti")
    return live.select("message_id", *content, F.lit(False).alias("restored")).unionByName(
        missing.select("message_id", *content, F.lit(True).alias("restored")))
