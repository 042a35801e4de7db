"""Data-quality reports over purchases, batch windows and store dumps.

Each report is one or two aggregations with conditional sums rather than
joins of separately aggregated sides, so each needs a single shuffle and
gets partial aggregation for free.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourtally.functions.timecols import DAY, HOUR, bucket_start
from hourtally.operators.windows import rows_in_windows, scheduled
from hourtally.schema import TOTAL
from hourtally.session import broadcast_if_small

def _zero():
    return F.lit(0).cast(TOTAL)


def same_second_versions(tx: DataFrame) -> DataFrame:
    """(user, second) keys holding more than one purchase: count, distinct amounts, sum."""
    return (tx.where(F.col("ts_s").isNotNull())
            .groupBy("user_id", "ts_s")
            .agg(F.count("*").alias("rows"), F.countDistinct("spend").alias("distinct_amounts"),
                 F.coalesce(F.sum("spend"), _zero()).cast(TOTAL).alias("spend"))
            .where(F.col("rows") > 1))


def batch_boundary_losses(tx: DataFrame, batch_runs: DataFrame) -> DataFrame:
    """Purchases sitting exactly on a scheduled window bound, per bound second."""
    runs = scheduled(batch_runs)
    bounds = (runs.select(F.col("from_s").alias("boundary_s"))
              .union(runs.select(F.col("to_s").alias("boundary_s"))).distinct())
    b = broadcast_if_small(bounds)
    on_bound = (tx.join(b, tx["ts_s"] == b["boundary_s"], "left_semi")
                .groupBy(F.col("ts_s").alias("boundary_s"))
                .agg(F.count("*").alias("rows"), F.sum("spend").alias("spend")))
    return (b.join(on_bound, "boundary_s", "left")
            .select("boundary_s", F.coalesce("rows", F.lit(0).cast("long")).alias("rows"),
                    F.coalesce("spend", _zero()).cast(TOTAL).alias("spend")))


def late_arrivals_by_batch(tx: DataFrame, batch_runs: DataFrame) -> DataFrame:
    """Per scheduled window: rows, rows that arrived after the run started, their spend and worst delay."""
    runs = scheduled(batch_runs).select("batch_id", "from_s", "to_s", "started_ts")
    rows = rows_in_windows(tx.select("user_id", "ts_s", "spend", "ingest_ts"), runs, closed="left",
                           window_cols=("batch_id", "from_s", "to_s", "started_ts"))
    late = F.col("ingest_ts") > F.col("started_ts")
    delay = F.floor((F.unix_micros("ingest_ts") - F.unix_micros("started_ts")) / 1_000_000).cast("long")
    per_batch = (rows.groupBy("batch_id")
                 .agg(F.count("*").alias("rows"), F.count(F.when(late, 1)).alias("late_rows"),
                      F.sum(F.when(late, F.col("spend"))).alias("late_spend"),
                      F.max(F.when(late, delay)).alias("max_delay_s")))
    return (runs.select("batch_id").join(per_batch, "batch_id", "left")
            .select("batch_id", F.coalesce("rows", F.lit(0).cast("long")).alias("rows"),
                    F.coalesce("late_rows", F.lit(0).cast("long")).alias("late_rows"),
                    F.coalesce("late_spend", _zero()).cast(TOTAL).alias("late_spend"),
                    "max_delay_s"))


def late_hour_corrections(tx: DataFrame, batch_runs: DataFrame) -> DataFrame:
    """Hours whose sum changes once purchases that arrived after their batch ran are counted."""
    runs = scheduled(batch_runs).select("batch_id", "from_s", "to_s", "started_ts")
    rows = rows_in_windows(
        tx.where(F.col("spend").isNotNull()).select("user_id", "ts_s", "spend", "ingest_ts"), runs,
        closed="left", window_cols=("batch_id", "from_s", "to_s", "started_ts"))
    on_time = F.col("ingest_ts") <= F.col("started_ts")
    return (rows.groupBy("user_id", bucket_start(F.col("ts_s"), HOUR).alias("hour_s"))
            .agg(F.coalesce(F.sum(F.when(on_time, F.col("spend"))), _zero()).cast(TOTAL).alias("on_time"),
                 F.sum("spend").cast(TOTAL).alias("final"))
            .where(F.col("on_time") != F.col("final")))


def unusual_hours(hourly: DataFrame, factor: float = 5, days: int = 7) -> DataFrame:
    """Hourly sums of more than ``factor`` times the mean of the user's hours in the ``days`` before.

    Returns them with ``active_hours`` (the earlier hours with purchases) and
    ``usual`` (their mean).  Users without earlier hours, or with a mean of zero
    or less, have no usual spend.  The comparison is exact.  A user has one row
    an hour at most, so a window over all of them stays small.
    """
    earlier = Window.partitionBy("user_id").orderBy("hour_s").rangeBetween(-days * DAY, -1)
    seen = hourly.withColumn("active_hours", F.count("*").over(earlier)).withColumn("_sum", F.sum("spend").over(earlier))
    return (seen.where((F.col("_sum") > 0) & (F.col("spend") * F.col("active_hours") > F.col("_sum") * F.lit(factor)))
            .select("user_id", "hour_s", "spend", "active_hours",
                    (F.col("_sum").cast("double") / F.col("active_hours")).alias("usual")))
