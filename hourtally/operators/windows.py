"""Joining purchases to a log of batch windows.

A window test ``from_s <= ts < to_s`` is a range join.  Rather than compare
every row with every window (a nested-loop join), each window is listed
under the UTC days it touches and rows meet only the windows of their own
day: an equi-join on the day plus the exact range test.  The window table
is broadcast after a row count proves it small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourtally.functions.timecols import DAY, floor_div
from hourtally.operators.rollup import in_window
from hourtally.session import broadcast_if_small


def window_days(windows: DataFrame) -> DataFrame:
    """One row per window and UTC day number it overlaps (windows with from_s < to_s)."""
    return (windows.where(F.col("from_s") < F.col("to_s"))
            .withColumn("_day", F.explode(F.sequence(floor_div(F.col("from_s"), DAY),
                                                      floor_div(F.col("to_s") - 1, DAY)))))


def rows_in_windows(rows: DataFrame, windows: DataFrame, closed: str = "left",
                    window_cols: tuple[str, ...] = ("batch_id", "from_s", "to_s")) -> DataFrame:
    """Each row paired with every window holding its ``ts_s``; window columns are appended.

    ``closed`` is as in :func:`hourtally.operators.rollup.in_window`.
    """
    w = window_days(windows.select(*window_cols))
    w = w.select("_day", *[F.col(c).alias(f"_w_{c}") for c in window_cols])
    keyed = rows.where(F.col("ts_s").isNotNull()).withColumn("_day", floor_div(F.col("ts_s"), DAY))
    joined = keyed.join(broadcast_if_small(w), "_day")
    joined = joined.where(in_window(F.col("ts_s"), F.col("_w_from_s"), F.col("_w_to_s"), closed))
    out = joined.drop("_day")
    for c in window_cols:
        out = out.withColumnRenamed(f"_w_{c}", c if c not in rows.columns else f"window_{c}")
    return out


def scheduled(batch_runs: DataFrame) -> DataFrame:
    """The scheduled runs of the batch log."""
    return batch_runs.where(F.col("kind") == "scheduled")


def next_run(rows: DataFrame, time_col: str, runs: DataFrame) -> DataFrame:
    """``rows`` with the ``batch_id`` of the run that starts next, at the row's time or after it; null after the last.

    Of runs that start at the same moment the smallest batch_id counts.  Each
    run is listed under the days since the run before it, so rows meet only the
    few runs of their day.
    """
    in_order = Window.orderBy("started_ts")  # over the run log, which has a row for each run
    spans = (runs.groupBy("started_ts").agg(F.min("batch_id").alias("batch_id"))
             .withColumn("_since", F.lag("started_ts").over(in_order)))
    day = lambda c: F.unix_date(F.to_date(c))
    days = F.sequence(day(F.coalesce("_since", "started_ts")), day(F.col("started_ts")))
    listed = spans.select("batch_id", "_since", F.col("started_ts").alias("_until"), F.explode(days).alias("_day"))
    first_day = runs.agg(F.min(day(F.col("started_ts")))).first()[0]
    # Rows before the first run's day wait for that run.
    keyed = rows.withColumn("_own_day", F.greatest(day(F.col(time_col)), F.lit(first_day)))
    meets = ((F.col("_own_day") == F.col("_day")) & (F.col(time_col) <= F.col("_until"))
             & (F.col("_since").isNull() | (F.col(time_col) > F.col("_since"))))
    return keyed.join(broadcast_if_small(listed), meets, "left").drop("_own_day", "_day", "_since", "_until")
