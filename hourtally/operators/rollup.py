"""Batch-window filtering and the hourly and per-user rollups.

The rollups are plain ``groupBy().agg(sum())`` over exact decimals, so Spark
plans a partial aggregate before the shuffle and a final one after it: a
user holding a third of all rows costs one pre-aggregated row per task, not
a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourtally.functions.timecols import hour_start
from hourtally.schema import TOTAL


def in_window(ts: Column, from_s, to_s, closed: str = "neither") -> Column:
    """Predicate for a batch window.

    ``closed='neither'`` keeps ``from_s < ts < to_s`` (the batch job's default,
    which drops rows on either bound); ``'left'`` keeps ``from_s <= ts < to_s``,
    which tiles back-to-back windows without losing the shared second.
    """
    lo = F.lit(from_s) if not isinstance(from_s, Column) else from_s
    hi = F.lit(to_s) if not isinstance(to_s, Column) else to_s
    if closed == "neither":
        return (ts > lo) & (ts < hi)
    if closed == "left":
        return (ts >= lo) & (ts < hi)
    raise ValueError(f"closed must be 'neither' or 'left', not {closed!r}")


def batch_rows(tx: DataFrame, from_s: int, to_s: int, closed: str = "neither") -> DataFrame:
    """Rows of one batch window; all columns unchanged, repeats kept.

    The predicate is on stored columns, so it reaches the Parquet scan.
    """
    return tx.where(in_window(F.col("ts_s"), from_s, to_s, closed))


def usable(tx: DataFrame) -> DataFrame:
    """Purchases that can be aggregated: time and amount both present."""
    return tx.where(F.col("ts_s").isNotNull() & F.col("spend").isNotNull())


def hourly_spend(tx: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Exact spend per (``keys``..., user_id, hour_s); hours without purchases are absent."""
    return (usable(tx)
            .groupBy(*keys, "user_id", hour_start(F.col("ts_s")).alias("hour_s"))
            .agg(F.sum("spend").cast(TOTAL).alias("spend")))


def user_totals(hourly: DataFrame, to_s, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per-user totals re-summed from the hourly rollup, stamped with the batch end.

    Summing hourly partials is exact with decimals and reads far fewer rows
    than the raw purchases.
    """
    stamp = F.lit(to_s) if not isinstance(to_s, Column) else to_s
    return (hourly.groupBy(*keys, "user_id")
            .agg(F.sum("spend").cast(TOTAL).alias("spend"))
            .select(*keys, "user_id", stamp.cast("long").alias("ts_s"), "spend"))


def merge_hourly(partials: DataFrame) -> DataFrame:
    """Merge partial hourly sums (for example one set per batch) into one row per user and hour."""
    return (partials.groupBy("user_id", "hour_s")
            .agg(F.sum("spend").cast(TOTAL).alias("spend")))
