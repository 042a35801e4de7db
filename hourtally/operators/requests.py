"""Logged range requests: resolving their time bounds and answering them in bulk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourtally.functions.timecols import bound_text, resolve_time, whole_seconds
from hourtally.operators.ranges import (candidate_hours, range_totals, rows_in_ranges,
                                        totals_for_all)

# Bounds used when a request leaves one out: the last hour up to now.
DEFAULT_FROM = "-1h"
DEFAULT_TO = "0m"


def resolve_time_ranges(requests: DataFrame) -> DataFrame:
    """Add from_s and to_s, resolved against the request's own arrival second.

    Each bound is a signed duration (``-2h30m``) relative to requested_ts,
    an ISO-8601 date or date-time (no zone means UTC), or integer epoch
    seconds; anything else resolves to null.
    """
    # Each text is its own column, so its regular expressions run once per row.
    return (requests
            .withColumn("_now_s", whole_seconds(F.col("requested_ts")))
            .withColumn("_from_text", bound_text(F.col("from_expr"), DEFAULT_FROM))
            .withColumn("_to_text", bound_text(F.col("to_expr"), DEFAULT_TO))
            .withColumn("from_s", resolve_time(F.col("_from_text"), F.col("_now_s")))
            .withColumn("to_s", resolve_time(F.col("_to_text"), F.col("_now_s")))
            .drop("_now_s", "_from_text", "_to_text"))


def of_kind(requests: DataFrame, kind: str) -> DataFrame:
    """Resolved requests of one kind ('list', 'hour' or 'sum')."""
    return resolve_time_ranges(requests.where(F.col("kind") == kind)).select(
        "request_id", "user_id", "from_s", "to_s")


def answer_list(requests: DataFrame, tx: DataFrame) -> DataFrame:
    """Every purchase of the request's user with from_s <= ts_s < to_s, per request."""
    return (rows_in_ranges(requests, tx.select("user_id", "ts_s", "spend"), "ts_s")
            .select("request_id", "user_id", "ts_s", "spend"))


def answer_hour(requests: DataFrame, hourly: DataFrame) -> DataFrame:
    """Hourly sums of the request's user whose bucket start lies in [from_s, to_s)."""
    return (rows_in_ranges(requests, hourly.select("user_id", "hour_s", "spend"), "hour_s")
            .select("request_id", "hour_s", "spend"))


def answer_sum(requests: DataFrame, hourly: DataFrame) -> DataFrame:
    """One row per request: from_s, to_s and the total of the hourly sums whose
    bucket start lies in [from_s, to_s)."""
    totals = range_totals(requests, hourly.select("user_id", "hour_s", "spend"), "hour_s", "spend")
    return totals_for_all(requests.select("request_id", "user_id", "from_s", "to_s"), totals)


def answer_sum_from_purchases(requests: DataFrame, tx: DataFrame) -> DataFrame:
    """The same answers as :func:`answer_sum`, computed from purchases in one pass.

    Hours that start in [from_s, to_s) are whole hours once both bounds are
    rounded up, so the pyramid of hourly sums answers alone and no request
    meets raw purchases.
    """
    totals = range_totals(requests, tx.select("user_id", "ts_s", "spend"), "ts_s", "spend", whole_buckets=True)
    return totals_for_all(requests.select("request_id", "user_id", "from_s", "to_s"), totals)


def raw_totals(requests: DataFrame, tx: DataFrame) -> DataFrame:
    """One row per request: total of the raw purchases in [from_s, to_s), exact to the second."""
    totals = range_totals(requests, tx.select("user_id", "ts_s", "spend"), "ts_s", "spend")
    return totals_for_all(requests.select("request_id", "user_id", "from_s", "to_s"), totals)


def rollup_vs_raw(requests: DataFrame, tx: DataFrame) -> DataFrame:
    """Rollup-based and raw totals side by side, with their difference.

    Both come from one pass: whole hours from the hourly pyramid, then the
    partial end hours counted to the second (raw) or whole (rollup).
    """
    req = requests.where(F.col("user_id").isNotNull() & F.col("from_s").isNotNull()
                         & F.col("to_s").isNotNull())
    both = range_totals(req, tx.select("user_id", "ts_s", "spend"), "ts_s", "spend", with_bucket_start=True)
    zero = F.lit(0).cast("decimal(28,2)")
    return (req.select("request_id").join(both, "request_id", "left")
            .select("request_id", F.coalesce("total", zero).alias("raw_total"),
                    F.coalesce("bucket_total", zero).alias("rollup_total"))
            .withColumn("gap", (F.col("rollup_total") - F.col("raw_total")).cast("decimal(29,2)")))


__all__ = ["resolve_time_ranges", "of_kind", "answer_list", "answer_hour", "answer_sum", "answer_sum_from_purchases",
           "raw_totals", "rollup_vs_raw", "candidate_hours"]
