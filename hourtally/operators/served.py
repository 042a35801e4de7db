"""What requests were told, given what the store held when they arrived.

Purchases are stored by batch runs, so a late one counts from the first run that
finds it.  Hourly sums are therefore kept apart by the time from which they can
be read.  A request sums the parts of its hours that were there in time, and for
comparison all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourtally.functions.timecols import DAY, HOUR, floor_div, hour_start
from hourtally.operators.ranges import (in_pyramid, materialize, pyramid_levels, requested_rows, time_extent,
                                        valid_requests, whole_hour_blocks)
from hourtally.operators.rollup import usable
from hourtally.operators.windows import window_days
from hourtally.schema import TOTAL
from hourtally.session import broadcast_if_small


def dated_hourly_sums(tx: DataFrame, runs: DataFrame) -> DataFrame:
    """(user_id, hour_s, visible_ts, spend, hours): hourly sums by the run that first stored their purchases.

    A run stores the purchases strictly inside its window that have arrived
    when it starts.  ``hours`` is 1 for the first part of an hour and 0 for
    later ones, so it counts hours when summed.
    """
    run = F.struct("started_ts", "from_s", "to_s")
    by_day = window_days(runs.select("started_ts", "from_s", "to_s")).groupBy("_day").agg(
        F.sort_array(F.collect_set(run)).alias("_runs"))  # the first that stores a purchase is the earliest
    rows = usable(tx).select("user_id", "ts_s", "spend", "ingest_ts").withColumn("_day", floor_div(F.col("ts_s"), DAY))
    stored_by = F.filter("_runs", lambda r: (F.col("ts_s") > r["from_s"]) & (F.col("ts_s") < r["to_s"])
                         & (F.col("ingest_ts") <= r["started_ts"]))
    # Dealt by hour at once, which suits both the sums and the comparison of an hour's parts.
    sums = (rows.join(broadcast_if_small(by_day), "_day").withColumn("visible_ts", F.get(stored_by, F.lit(0))["started_ts"])
            .where("visible_ts is not null").select("user_id", hour_start(F.col("ts_s")).alias("hour_s"), "visible_ts", "spend")
            .repartition("user_id", "hour_s")
            .groupBy("user_id", "hour_s", "visible_ts").agg(F.sum("spend").cast(TOTAL).alias("spend")))
    opened = F.min("visible_ts").over(Window.partitionBy("user_id", "hour_s"))
    return sums.withColumn("hours", (F.col("visible_ts") == opened).cast("int"))


def answers_as_served(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """(request_id, hours, served, settled) for every request with a user and both bounds.

    ``requests`` has request_id, requested_ts, user_id, from_s and to_s, and
    ``stored`` is as :func:`dated_hourly_sums` returns it.  Hours count that
    start in [from_s, to_s).  ``served`` sums what could be read at
    requested_ts, ``settled`` everything; sums of nothing are 0.00.
    """
    answerable = requests.where("user_id is not null and from_s is not null and to_s is not null").select(
        "request_id", "requested_ts", "user_id", "from_s", "to_s")
    asked = materialize(answerable, "requests")
    zero = F.lit(0).cast(TOTAL)
    extent = time_extent(stored, "hour_s")
    if extent is None:
        return asked.select("request_id", F.lit(0).cast("long").alias("hours"), zero.alias("served"), zero.alias("settled"))
    base, last = (s // HOUR for s in extent)
    pyramid = (in_pyramid(requested_rows(stored, asked, "hour_s"), floor_div(F.col("hour_s"), HOUR), base, pyramid_levels(base, last))
               .groupBy("user_id", "lvl", "blk", "visible_ts").agg(F.sum("spend").alias("spend"), F.sum("hours").alias("hours")))
    blocks = whole_hour_blocks(valid_requests(asked), base, last, keep=("requested_ts",))
    in_time = F.col("visible_ts") <= F.col("requested_ts")
    found = (pyramid.join(blocks, ["user_id", "lvl", "blk"]).groupBy("request_id")
             .agg(F.sum(F.when(in_time, F.col("hours"))).alias("hours"), F.sum(F.when(in_time, F.col("spend"))).alias("served"),
                  F.sum("spend").alias("settled")))
    return asked.select("request_id").join(found, "request_id", "left").select(
        "request_id", F.coalesce("hours", F.lit(0)).cast("long").alias("hours"),
        F.coalesce("served", zero).cast(TOTAL).alias("served"), F.coalesce("settled", zero).cast(TOTAL).alias("settled"))
