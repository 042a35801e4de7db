"""Bulk range answers against a brute-force evaluation on random made-up requests."""

import random
from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from hourtally.operators import ranges
from hourtally.schema import PURCHASE


def _brute(rows, reqs):
    listed, totals, buckets = {}, {}, {}
    for rid, user, lo, hi in reqs:
        if user is None or lo is None or hi is None:
            continue
        hits = [r for r in rows if r[0] == user and r[1] is not None and lo <= r[1] < hi]
        listed[rid] = sorted((r[1], r[2]) for r in hits)
        vals = [r[2] for r in hits if r[2] is not None]
        if vals:
            totals[rid] = sum(vals, Decimal(0))
        # an hourly rollup picks whole hours by their start second
        whole = [r[2] for r in rows if r[0] == user and r[1] is not None and r[2] is not None
                 and lo <= r[1] - r[1] % 3600 < hi]
        if whole:
            buckets[rid] = sum(whole, Decimal(0))
    return listed, totals, buckets


def test_ranges_match_brute_force(spark):
    rng = random.Random(7)
    users = ["u1", "u2", "U1", " u1", "u1#x", "u10"]
    rows = []
    for _ in range(600):
        t = rng.choice([0, -7201, 1704067200, 1704067200 + 3600 * 24 * 365 * 2]) + rng.randint(-20000, 200000)
        rows.append((rng.choice(users), t if rng.random() > 0.02 else None,
                     Decimal(rng.randint(-500, 10000)) / 100 if rng.random() > 0.05 else None))
    rows += rows[:40]  # exact repeats
    reqs = []
    for rid in range(300):
        base = rng.choice([r[1] for r in rows if r[1] is not None])
        lo = base + rng.randint(-10000, 3000)
        hi = lo + rng.choice([0, 1, 59, 3600, 7250, 86400 * 3, 10 ** 10, -50])
        if rng.random() < 0.05:
            lo = -(10 ** 12)
        reqs.append((rid, rng.choice(users + [None, "nobody"]), lo, hi))
    tx = spark.createDataFrame(rows, PURCHASE)
    req_df = spark.createDataFrame(reqs, "request_id long, user_id string, from_s long, to_s long")
    want_list, want_tot, want_buckets = _brute(rows, reqs)

    got = {}
    for r in ranges.rows_in_ranges(req_df, tx, "ts_s").collect():
        got.setdefault(r.request_id, []).append((r.ts_s, r.spend))
    got = {k: sorted(v, key=lambda x: (x[0], x[1] is None, x[1] or 0)) for k, v in got.items()}
    want = {k: sorted(v, key=lambda x: (x[0], x[1] is None, x[1] or 0)) for k, v in want_list.items() if v}
    assert got == want

    totals = {r.request_id: r.total for r in ranges.range_totals(req_df, tx, "ts_s", "spend").collect()}
    assert totals == want_tot

    both = ranges.range_totals(req_df, tx, "ts_s", "spend", with_bucket_start=True).collect()
    assert {r.request_id: r.total for r in both if r.total is not None} == want_tot
    assert {r.request_id: r.bucket_total for r in both if r.bucket_total is not None} == want_buckets


def test_answers_of_a_heavy_user_are_unpacked_by_many_tasks(spark):
    purchases = spark.range(4000).select(F.lit("u").alias("user_id"), (F.col("id") * 360).alias("ts_s"), F.lit(Decimal("1.00")).cast("decimal(18,2)").alias("spend"))
    asked = spark.createDataFrame([(i, "u", 0, 10**7) for i in range(20)], "request_id long, user_id string, from_s long, to_s long")
    answers = [r["count"] for r in ranges.rows_in_ranges(asked, purchases).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(answers) == 80_000 and max(answers) < 20_000
