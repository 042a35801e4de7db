"""Figures for running the service: records by component, batch schedules and the store's read load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourtally.functions.timecols import HOUR, bucket_start, floor_div, whole_seconds
from hourtally.operators.ranges import range_totals
from hourtally.operators.windows import rows_in_windows
from hourtally.schema import TOTAL
from hourtally.sources import kvstore

SCHEDULE_HOURS = (1, 2, 5, 10, 24)
WAIT_S = 600
# The store family that answers each kind of request.
FAMILY_READ = {"list": kvstore.FAMILY_LIST, "hour": kvstore.FAMILY_HOUR, "sum": kvstore.FAMILY_HOUR}


def compare_schedules(tx: DataFrame, lengths: tuple[int, ...] = SCHEDULE_HOURS, wait_s: int = WAIT_S) -> DataFrame:
    """What batches of each of ``lengths`` hours would store and miss, one row per length.

    Windows follow each other from the epoch on, and each is stored once,
    ``wait_s`` seconds after its end: purchases that arrive later are missed.
    Purchases without time or amount don't count.  Returns length_hours, runs
    (windows with a purchase), stored, missed, missed_spend and mean_delay_s,
    the mean time from a stored purchase to its run (null if there is none).
    Purchases are summed by window before anything is shuffled.
    """
    bought = tx.where(F.col("ts_s").isNotNull() & F.col("spend").isNotNull()).select(
        "ts_s", "spend", F.explode(F.array(*map(F.lit, lengths))).alias("length_hours"),
        floor_div(F.unix_micros("ingest_ts") + 999_999, 1_000_000).alias("_arrived"))
    length_s = F.col("length_hours").cast("long") * HOUR
    delay = length_s - F.pmod("ts_s", length_s) + wait_s
    in_time = F.col("_arrived") <= F.col("ts_s") + F.col("_delay")
    windows = (bought.withColumn("_delay", delay).groupBy("length_hours", (F.col("ts_s") + F.col("_delay")).alias("_run"))
               .agg(F.count(F.when(in_time, 1)).alias("stored"), F.count(F.when(~in_time, 1)).alias("missed"),
                    F.sum(F.when(~in_time, F.col("spend"))).alias("spend"), F.sum(F.when(in_time, F.col("_delay"))).alias("delay")))
    found = windows.groupBy("length_hours").agg(
        F.count("*").alias("runs"), F.sum("stored").alias("stored"), F.sum("missed").alias("missed"),
        F.sum("spend").alias("spend"), (F.sum("delay") / F.sum("stored")).alias("mean_delay_s"))
    zero = F.lit(0).cast("long")
    every = tx.sparkSession.createDataFrame([(n,) for n in lengths], "length_hours int")
    return every.join(found, "length_hours", "left").select(
        "length_hours", *(F.coalesce(c, zero).alias(c) for c in ("runs", "stored", "missed")),
        F.coalesce("spend", F.lit(0)).cast(TOTAL).alias("missed_spend"), "mean_delay_s")


def component_health(runs: DataFrame, timed: dict[str, DataFrame], by_batch: dict[str, DataFrame]) -> DataFrame:
    """(batch_id, component, records, bad): one row for each of ``runs`` and each component, zeros included.

    ``timed`` has a table (time, bad) for each component whose records belong to
    every run with from_s <= time < to_s, and ``by_batch`` a table (batch_id, bad)
    for each whose records name their batch.  A null ``bad`` counts as good.
    Windows meet counts by the second, so a busy day costs no more than its
    86,400 seconds.
    """
    def counted(tables: dict[str, DataFrame], key: str) -> DataFrame:
        return reduce(DataFrame.unionByName, (
            rows.groupBy(F.lit(name).alias("component"), key).agg(F.count("*").alias("records"), F.count(F.when(F.col("bad"), 1)).alias("bad"))
            for name, rows in tables.items()))

    seconds = counted({name: rows.select(whole_seconds(F.col("time")).alias("ts_s"), "bad") for name, rows in timed.items()}, "ts_s")
    found = rows_in_windows(seconds, runs).select("batch_id", "component", "records", "bad").unionByName(counted(by_batch, "batch_id"))
    found = found.groupBy("batch_id", "component").agg(F.sum("records").alias("records"), F.sum("bad").alias("bad"))
    every = runs.select("batch_id", F.explode(F.array(*map(F.lit, [*timed, *by_batch]))).alias("component"))
    return every.join(found, ["batch_id", "component"], "left").select(
        "batch_id", "component", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("records", "bad")))


def read_load(requests: DataFrame, cells: DataFrame) -> DataFrame:
    """(hour_s, requests, cells, largest) for each hour with requests: the store cells they read, in all and at most.

    ``requests`` have resolved bounds; kinds that read no family are left out.
    A request reads every version of its user's cells with from_s <= time < to_s,
    whatever qualifier and value they have, and none if a bound or the user is missing.
    """
    family = F.create_map(*[F.lit(x) for pair in FAMILY_READ.items() for x in pair])
    asked = requests.where(F.col("kind").isin(*FAMILY_READ)).select(
        "request_id", bucket_start(whole_seconds(F.col("requested_ts")), HOUR).alias("hour_s"),
        F.concat(family[F.col("kind")], F.lit("/"), "user_id").alias("user_id"), "from_s", "to_s")
    # The family becomes a part of the user, so that one pass over the cells answers all kinds.
    stored = kvstore.parse_cells(cells.where(F.col("family").isin(*set(FAMILY_READ.values())))).select(
        F.concat("family", F.lit("/"), "user_id").alias("user_id"), "ts_s", F.lit(1).alias("cells"))
    read = range_totals(asked, stored, "ts_s", "cells").select("request_id", F.col("total").cast("long").alias("cells"))
    return asked.join(read, "request_id", "left").groupBy("hour_s").agg(
        F.count("*").alias("requests"), F.coalesce(F.sum("cells"), F.lit(0)).alias("cells"),
        F.coalesce(F.max("cells"), F.lit(0)).cast("long").alias("largest"))
