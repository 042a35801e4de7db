"""Seeded synthetic purchases for load tests, generated as a Spark job.

For each user with mean gap ``scale``, purchase times are ``from_s`` plus
running sums of gaps ``floor(Exp(scale))``; times up to ``to_s`` are kept
and the first time past it ends the user's sequence.  Amounts are uniform
on [20, 100] in cents.

Every random draw is a hash of (seed, user, draw index, purpose), so the
rows depend only on the inputs and the seed, never on partitioning.  The
running sums are a two-level prefix sum -- chunk totals, then positions
inside a chunk -- so no window holds more than one chunk of a user's
draws, however many purchases that user makes.  Enough draws are made to
pass ``to_s`` with a wide margin, and users whose draws fall short get
more until every sequence has passed it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourtally.operators.ranges import materialize
from hourtally.session import work_root

# Draws per chunk of the two-level prefix sum.
CHUNK = 1024
# Most draws one user's sequence may need: as many chunks as Spark can list in an array.
MAX_DRAWS_PER_USER = (2 ** 31 - 16) * CHUNK
# Lowest and highest amount, in currency units.
SPEND_LOW, SPEND_HIGH = 20, 100
_TWO53 = float(2 ** 53)


def _uniform(seed: int, user: str, idx: str, purpose: int, open_low: bool):
    h = F.pmod(F.xxhash64(F.lit(seed), F.col(user), F.col(idx), F.lit(purpose)), F.lit(2 ** 53))
    if open_low:
        return (h + 1) / F.lit(_TWO53)  # in (0, 1]
    return h / F.lit(_TWO53 - 1)  # in [0, 1]


def _draw_count(scale: F.Column, span: int) -> F.Column:
    """Draws that pass ``span`` seconds with a wide margin: mean, plus 8 standard deviations."""
    mean = 1 / F.expm1(1 / scale)  # mean of floor(Exp(scale)); exact for any large scale
    var = mean * (mean + 1)
    safe_mean = F.greatest(mean, F.lit(1e-9))
    need = (span + 1) / safe_mean + 8 * F.sqrt(F.lit(span + 1) * var / (safe_mean * safe_mean * safe_mean)) + 16
    return F.ceil(need).cast("long")


def _draws(users: DataFrame, seed: int, span: int) -> DataFrame:
    """(user_id, scale, c, i, gap, spend) for draws i = 1..n of every user, by chunk.

    A gap that leaves the window of ``span`` seconds is cut to just beyond it,
    so that no sum of gaps overflows.
    """
    chunks = users.select("user_id", "scale", "n",
                          F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("n") - 1) / CHUNK).cast("long")))
                          .alias("c")).repartition("user_id", "c")  # a busy user's draws spread over all tasks
    draws = chunks.select("user_id", "scale", "n", "c",
                          F.explode(F.sequence(F.col("c") * CHUNK + 1,
                                               F.least(F.col("n"), (F.col("c") + 1) * CHUNK))).alias("i"))
    u = _uniform(seed, "user_id", "i", 1, open_low=True)
    v = _uniform(seed, "user_id", "i", 2, open_low=False)
    return draws.select("user_id", "scale", "c", "i",
                        F.least(F.floor(-F.col("scale") * F.log(u)), F.lit(span + 1)).cast("long").alias("gap"),
                        (F.lit(SPEND_LOW) + F.lit(SPEND_HIGH - SPEND_LOW) * v).cast("decimal(18,2)").alias("spend"))


def generate_spend(profiles: DataFrame, from_s: int, to_s: int, seed: int) -> DataFrame:
    """(user_id, ts_s, spend) purchases for every usable profile (user_id, scale)."""
    span = to_s - from_s
    users = (profiles.where(F.col("scale").isNotNull() & ~F.isnan("scale") & (F.col("scale") > 0)
                            & (F.col("scale") < float("inf")))
             .select("user_id", "scale", _draw_count(F.col("scale"), span).alias("n")))
    work_root(profiles.sparkSession)  # checkpoint folder for the rare extra rounds
    # With a tiny mean gap almost every gap rounds down to 0 and the sequence
    # never passes to_s; refuse such profiles rather than truncate them.
    worst = users.agg(F.max("n").alias("n"), F.max_by("user_id", "n").alias("user_id")).first()
    if worst is not None and worst["n"] is not None and worst["n"] > MAX_DRAWS_PER_USER:
        raise ValueError(f"profile {worst['user_id']!r} needs about {worst['n']} purchases in the window; "
                         "its mean gap is too small for whole-second gaps to pass the window end")
    # Make sure each user's draws pass to_s; the margin makes a second round rare.
    for _ in range(64):
        draws = materialize(_draws(users, seed, span), "draws")
        totals = draws.groupBy("user_id").agg(F.sum("gap").alias("_total"))
        short = totals.where(F.col("_total") <= span)
        if short.limit(1).count() == 0:
            break
        users = (users.join(short.select("user_id", F.lit(True).alias("_short")), "user_id", "left")
                 .select("user_id", "scale",
                         F.when(F.col("_short"), F.col("n") * 2).otherwise(F.col("n")).alias("n"))
                 .checkpoint())
    else:
        raise RuntimeError("the draws of some profile do not pass the end of the window")
    chunk_totals = draws.groupBy("user_id", "c").agg(F.sum("gap").alias("_chunk_gap"))
    before = Window.partitionBy("user_id").orderBy("c").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunk_totals.select("user_id", "c", F.coalesce(F.sum("_chunk_gap").over(before), F.lit(0))
                                  .alias("_offset"))
    within = Window.partitionBy("user_id", "c").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    timed = (draws.withColumn("_run", F.sum("gap").over(within))
             .join(offsets, ["user_id", "c"])
             .select("user_id", (F.lit(from_s) + F.col("_offset") + F.col("_run")).cast("long").alias("ts_s"),
                     "spend"))
    return timed.where(F.col("ts_s") <= to_s)


def expected_count(scale: float, span: int) -> float:
    """Expected number of purchases in ``span`` seconds for a mean gap ``scale``."""
    return span * math.expm1(1.0 / scale)
