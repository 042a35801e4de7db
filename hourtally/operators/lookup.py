"""Single-user range reads and key lookups, as the serving endpoints answer them.

Reads include ``from_s`` and exclude ``to_s``.  Hourly reads and sums pick
whole buckets by their start second, so a partial first hour is left out
and a partial last hour is included whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourtally.functions.timecols import HOUR
from hourtally.operators.rollup import hourly_spend
from hourtally.schema import TOTAL


def list_transactions(tx: DataFrame, user_id: str, from_s: int, to_s: int,
                      time_col: str = "ts_s") -> DataFrame:
    """Rows of one user (exact text) with from_s <= time < to_s; every repeat kept."""
    return tx.where((F.col("user_id") == F.lit(user_id)) & (F.col(time_col) >= from_s)
                    & (F.col(time_col) < to_s))


def hourly_series(tx: DataFrame, user_id: str, from_s: int, to_s: int) -> DataFrame:
    """One user's hourly sums whose bucket start lies in [from_s, to_s); empty hours absent.

    The user and the times that such hours can hold are filtered before
    aggregating, so only those rows are read and grouped.
    """
    hourly = hourly_spend(tx.where((F.col("user_id") == F.lit(user_id)) & (F.col("ts_s") >= from_s)
                                   & (F.col("ts_s") < to_s + HOUR)))
    return (hourly.where((F.col("hour_s") >= from_s) & (F.col("hour_s") < to_s))
            .select("hour_s", "spend"))


def range_sum(tx: DataFrame, user_id: str, from_s: int, to_s: int) -> DataFrame:
    """[from_s, to_s, total] summed from the hourly rollup by bucket start; 0.00 when empty."""
    return (hourly_series(tx, user_id, from_s, to_s)
            .agg(F.coalesce(F.sum("spend"), F.lit(0)).cast(TOTAL).alias("total"))
            .select(F.lit(from_s).cast("long").alias("from_s"), F.lit(to_s).cast("long").alias("to_s"),
                    "total"))


def range_sum_raw(tx: DataFrame, user_id: str, from_s: int, to_s: int) -> DataFrame:
    """[from_s, to_s, total] summed from raw purchases, exact to the second; 0.00 when empty."""
    return (list_transactions(tx, user_id, from_s, to_s)
            .agg(F.coalesce(F.sum("spend"), F.lit(0)).cast(TOTAL).alias("total"))
            .select(F.lit(from_s).cast("long").alias("from_s"), F.lit(to_s).cast("long").alias("to_s"),
                    "total"))


def point_lookup(tx: DataFrame, keys: DataFrame) -> DataFrame:
    """Every row of ``tx`` whose exact (user_id, ts_s) is among ``keys``.

    A left-semi join: repeated keys never multiply rows, and every stored
    version at a key is returned.
    """
    k = keys.select("user_id", "ts_s").where(F.col("user_id").isNotNull() & F.col("ts_s").isNotNull())
    return tx.join(k, ["user_id", "ts_s"], "left_semi")
