"""Spend percentiles per user: exact, sketched, and estimated from batch medians.

The exact percentile uses Spark's ``percentile`` aggregate, whose buffer is
a map from distinct value to count; it merges partial buffers across tasks,
so a heavy user costs memory in proportion to its distinct amounts, not its
rows.  The sketch keeps a KLL summary per user: summaries of disjoint parts
merge into one with the same error bound, so they can be stored per batch
or per stream trigger and combined later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourtally.functions.timecols import HOUR, floor_div, hour_start
from hourtally.operators.ranges import (in_pyramid, materialize, pyramid_levels, requested_rows, time_extent,
                                        valid_requests, whole_hour_blocks)
from hourtally.operators.windows import rows_in_windows, scheduled

DEFAULT_PS = (0.5, 0.9, 0.99)
# KLL size parameter.  With k = 2000 the normalised rank error is about
# 0.15%, well inside a 1% bound; groups with fewer values than the sketch
# holds are kept exactly.
KLL_K = 2000
# For the many small sketches of single hours: a rank error of about 0.4%.
HOURLY_K = 800


def _explode_ps(df: DataFrame, ps, values_col: str) -> DataFrame:
    arr = F.arrays_zip(F.array(*[F.lit(float(p)) for p in ps]).alias("p"), F.col(values_col).alias("value"))
    return (df.select("user_id", F.explode(arr).alias("pv"))
            .select("user_id", F.col("pv.p").alias("p"), F.col("pv.value").alias("value")))


def exact_percentiles(tx: DataFrame, ps=DEFAULT_PS) -> DataFrame:
    """(user_id, p, value): linearly interpolated percentiles of each user's non-null spend."""
    agg = (tx.where(F.col("spend").isNotNull())
           .groupBy("user_id")
           .agg(F.percentile(F.col("spend").cast("double"), F.array(*[F.lit(float(p)) for p in ps]))
                .alias("_vals")))
    return _explode_ps(agg, ps, "_vals")


def spend_sketches(tx: DataFrame, keys: tuple[str, ...] = (), k: int = KLL_K) -> DataFrame:
    """One KLL sketch (BINARY) of non-null spend per (``keys``..., user_id)."""
    return (tx.where(F.col("spend").isNotNull())
            .groupBy(*keys, "user_id")
            .agg(F.kll_sketch_agg_double(F.col("spend").cast("double"), F.lit(k)).alias("sketch")))


def merge_sketches(sketches: DataFrame, k: int = KLL_K) -> DataFrame:
    """Merge stored sketches into one per user."""
    return sketches.groupBy("user_id").agg(F.kll_merge_agg_double("sketch", F.lit(k)).alias("sketch"))


def sketch_percentiles(sketches: DataFrame, ps=DEFAULT_PS) -> DataFrame:
    """(user_id, p, value) read from one merged sketch per user."""
    quantiles = sketches.select("user_id", F.kll_sketch_get_quantile_double(
        "sketch", F.array(*[F.lit(float(p)) for p in ps])).alias("_vals"))
    return _explode_ps(quantiles, ps, "_vals")


def approx_percentiles(tx: DataFrame, ps=DEFAULT_PS) -> DataFrame:
    """Sketch-based percentiles straight from purchases (sketch, then read)."""
    return sketch_percentiles(spend_sketches(tx), ps)


def batch_weighted_median(tx: DataFrame, batch_runs: DataFrame) -> DataFrame:
    """Count-weighted mean of each user's per-batch medians over scheduled windows.

    A cheap cross-batch estimate: medians do not merge exactly, but per-batch
    (count, median) pairs do combine into a weighted mean.
    """
    rows = rows_in_windows(tx.where(F.col("spend").isNotNull()).select("user_id", "ts_s", "spend"),
                           scheduled(batch_runs), closed="left")
    per_batch = (rows.groupBy("user_id", "batch_id")
                 .agg(F.count("*").alias("c"), F.percentile(F.col("spend").cast("double"), F.lit(0.5)).alias("m")))
    return (per_batch.groupBy("user_id")
            .agg((F.sum(F.col("c") * F.col("m")) / F.sum("c")).alias("estimate")))


def hourly_sketches(tx: DataFrame, k: int = HOURLY_K) -> DataFrame:
    """(hour_s, user_id, sketch): a KLL sketch of each user's non-null spends per hour."""
    timed = tx.where(F.col("ts_s").isNotNull()).withColumn("hour_s", hour_start(F.col("ts_s")))
    return spend_sketches(timed, keys=("hour_s",), k=k)


def range_percentiles(requests: DataFrame, sketches: DataFrame, ps=DEFAULT_PS, k: int = HOURLY_K) -> DataFrame:
    """(request_id, p, purchases, value) for each request whose user spent something in its range.

    ``sketches`` are as :func:`hourly_sketches` returns them; hours count that
    start in [from_s, to_s).  They are merged in levels first, so a range
    merges few, however long it is.  Requests of one user for the same hours
    share one merged sketch.  ``purchases`` is exact; a merged sketch keeps the
    rank error of a single one.
    """
    asked = materialize(valid_requests(requests).select("request_id", "user_id", "from_s", "to_s"), "requests")
    extent = time_extent(sketches, "hour_s")
    merged = F.kll_merge_agg_double("sketch", F.lit(k)).alias("sketch")
    if extent is None:
        return asked.sparkSession.createDataFrame([], "request_id long, p double, purchases long, value double")
    base, last = (s // HOUR for s in extent)
    # Bounds are cut to the hours with sketches, so that open-ended ranges coincide too, and moved to the next hour start.
    cut = lambda c: F.least(F.greatest(c, F.lit(base * HOUR)), F.lit((last + 1) * HOUR))
    next_hour = lambda c: floor_div(cut(c) + (HOUR - 1), HOUR) * HOUR
    asked = asked.withColumns({"from_s": next_hour("from_s"), "to_s": next_hour("to_s")})
    ranges = materialize(valid_requests(asked).groupBy("user_id", "from_s", "to_s").agg(F.min("request_id").alias("request_id")), "ranges")
    pyramid = (in_pyramid(requested_rows(sketches, ranges, "hour_s"), floor_div(F.col("hour_s"), HOUR), base, pyramid_levels(base, last))
               .groupBy("user_id", "lvl", "blk").agg(merged))
    array = F.array(*[F.lit(float(p)) for p in ps])
    found = (pyramid.join(whole_hour_blocks(ranges, base, last), ["user_id", "lvl", "blk"]).groupBy("request_id").agg(merged)
             .select("request_id", F.kll_sketch_get_n_double("sketch").alias("purchases"),
                     F.kll_sketch_get_quantile_double("sketch", array).alias("value")))
    answers = ranges.join(found, "request_id").drop("request_id")
    return asked.join(answers, ["user_id", "from_s", "to_s"]).select(
        "request_id", "purchases", F.explode(F.arrays_zip(array.alias("p"), "value")).alias("pv")).select(
        "request_id", "pv.p", "purchases", "pv.value")
