"""Answers as served, percentile requests, bulk-load files, queues, replays and unusual hours, on rows built here.

All purchases, runs, requests and messages are made up for the tests.
"""

import math
import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hourtally import jobs
from hourtally.operators import audits, percentiles, queues, served
from hourtally.operators.ranges import materialize
from hourtally.operators.requests import resolve_time_ranges
from hourtally.sources import bulkload
from hourtally.tables import read_table

D = Decimal
H = 3600


def at(rows, *columns):
    """Epoch seconds as timestamps in the named columns."""
    for c in columns:
        rows = rows.withColumn(c, F.timestamp_seconds(c))
    return rows


def test_answers_count_what_was_stored_in_time(spark):
    tx = at(spark.createDataFrame([
        ("u", 10, D("1.00"), 20), ("u", 10, D("1.00"), 20),    # repeated purchases, stored by run 1
        ("u", 20, D("2.00"), 2 * H),                           # same hour, late: stored by the rerun only
        ("u", H + 5, D("4.00"), H + 6),                        # run 2
        ("u", 2 * H, D("8.00"), 2 * H),                        # on a bound of its window: never stored
        ("u", 30, None, 31), ("u", None, D("16.00"), 32), ("v", 40, D("32.00"), 41)],
        "user_id string, ts_s long, spend decimal(18,2), ingest_ts long"), "ingest_ts")
    runs = at(spark.createDataFrame([(1, 0, H, H + 60), (2, H, 2 * H, 2 * H + 60), (3, 0, H, 3 * H)],
                                    "batch_id long, from_s long, to_s long, started_ts long"), "started_ts")
    requests = at(spark.createDataFrame([
        (1, "u", 0, 2 * H, H + 59), (2, "u", 0, 2 * H, H + 60), (3, "u", 0, 2 * H, 2 * H + 60), (4, "u", 0, 2 * H, 3 * H),
        (5, "u", 1, 2 * H, 9 * H), (6, "w", 0, 2 * H, 9 * H), (7, "u", 2 * H, 0, 9 * H), (8, None, 0, H, 9 * H),
        (9, "u", None, H, 9 * H), (10, "v", -10**12, 10**12, 9 * H)],
        "request_id long, user_id string, from_s long, to_s long, requested_ts long"), "requested_ts")
    got = {r[0]: tuple(r)[1:] for r in served.answers_as_served(requests, served.dated_hourly_sums(tx, runs)).collect()}
    assert got == {1: (0, D("0.00"), D("8.00")), 2: (1, D("2.00"), D("8.00")), 3: (2, D("6.00"), D("8.00")),
                   4: (2, D("8.00"), D("8.00")), 5: (1, D("4.00"), D("4.00")), 6: (0, D("0.00"), D("0.00")),
                   7: (0, D("0.00"), D("0.00")), 10: (1, D("32.00"), D("32.00"))}
    nothing = served.answers_as_served(requests, served.dated_hourly_sums(tx.limit(0), runs)).collect()
    assert len(nothing) == 8 and {tuple(r)[1:] for r in nothing} == {(0, D("0.00"), D("0.00"))}


def test_load_files_split_keys_evenly_and_in_byte_order(spark, tmp_path):
    keys = [f"u{i % 90}#{i}" for i in range(900)] + ["m#1"] * 400 + ["A#1", "a#1", "é#1", "Z#9", "\U0001F600#1", "�#1", " #1"]
    cells = spark.createDataFrame([(k, "f", "dc", str(i)) for i, k in enumerate(keys)],
                                  "row_key string, family string, qualifier string, value string")
    bulkload.write_load_files(cells.limit(5), str(tmp_path / "load"), 16)
    bulkload.write_load_files(cells, str(tmp_path / "load"), 16)
    rows = bulkload.read_load_files(spark, str(tmp_path / "load")).collect()
    assert Counter((r.row_key, r.value) for r in rows) == Counter((k, str(i)) for i, k in enumerate(keys))
    ordered = sorted(rows, key=lambda r: (r.file_no, r.position))
    found = [r.row_key.encode() for r in ordered]
    assert found == sorted(found)
    sizes = Counter(r.file_no for r in rows)
    files_of = {}
    for r in rows:
        files_of.setdefault(r.row_key, set()).add(r.file_no)
    assert all(len(f) == 1 for f in files_of.values()) and 8 < len(sizes) <= 16 and set(sizes) <= set(range(1, 17))
    for number, size in sizes.items():
        assert [r.position for r in ordered if r.file_no == number] == list(range(1, size + 1))
        assert size <= len(keys) / 16 + max(Counter(r.row_key for r in rows if r.file_no == number).values())


@pytest.mark.parametrize("limit", [1, 2, 3, 100])
def test_queues_drop_what_comes_after_they_are_full(spark, limit):
    runs = at(spark.createDataFrame([(5, 100), (4, 100), (6, 90_000), (7, 400_000)], "batch_id long, started_ts long"), "started_ts")
    sent = [("a", 1, 100, D("1.00")), ("a", 2, 100, None), ("a", 9, 40, D("2.00")), ("a", 3, 101, D("4.00")), ("a", 4, 500, D("8.00")),
            ("a", 5, 500, D("16.00")), ("a", 6, 89_999, None), ("a", 7, 90_001, D("32.00")), ("b", 8, 400_001, D("64.00")),
            ("b", 10, 900_000, D("128.00")), ("b", 11, -500_000, D("256.00")), ("b", 12, 900_000, D("512.00"))]
    messages = at(spark.createDataFrame(sent, "topic string, message_id long, publish_ts long, spend decimal(18,2)"), "publish_ts")
    waiting = {}
    for topic, number, when, spend in sorted(sent, key=lambda m: (m[2], m[1])):
        run = 4 if when <= 100 else 6 if when <= 90_000 else 7 if when <= 400_000 else None
        waiting.setdefault((topic, run), []).append(spend or 0)
    want = {k: (len(v), max(0, len(v) - limit), sum(v[limit:], D("0.00"))) for k, v in waiting.items()}
    assert {(r[0], r[1]): tuple(r)[2:] for r in queues.overflow(messages, runs, limit).collect()} == want


def test_replays_restore_lost_purchases_once(spark):
    live, replay = "spend-events", queues.REPLAY_TOPIC
    rows = [(1, live, "u", 5, D("1.00")), (2, live, "u", 5, D("1.00")), (3, replay, "u", 5, D("1.00")), (9, replay, "u", 6, D("1.00")),
            (4, replay, "u", 6, D("1.00")), (5, replay, "U", 5, D("1.00")), (6, "spend-events-eu", "v", 7, D("2.00")), (7, replay, "v", 7, D("2.00"))]
    schema = "message_id long, topic string, user_id string, ts_s long, spend decimal(18,2)"
    want = {(1, False), (2, False), (6, False), (4, True), (5, True)}
    for more in ([], [(n + 100, *rest) for n, *rest in rows if rest[0] == replay]):  # the second time, all replays come again
        got = queues.with_replayed(spark.createDataFrame(rows + more, schema)).collect()
        assert {(r.message_id, r.restored) for r in got} == want and len(got) == 5


def test_unusual_hours_exceed_the_factor(spark):
    week = 7 * 24 * H
    rows = [("u", 0, D("10.00")), ("u", H, D("30.00")), ("u", 2 * H, D("100.00")),           # exactly five times the mean of 20
            ("u", 3 * H, D("233.34")),                                                       # just over five times 46.66...
            ("u", week + 4 * H, D("9999.00")),                                               # no earlier hour within a week
            ("v", 0, D("-5.00")), ("v", H, D("5.00")), ("v", 2 * H, D("9.00")),              # a mean of zero is no usual spend
            ("w", 0, D("1.00")), ("w", week, D("5.01"))]                                     # a week before still counts
    hourly = spark.createDataFrame(rows, "user_id string, hour_s long, spend decimal(28,2)")
    got = {tuple(r)[:4]: r.usual for r in audits.unusual_hours(hourly).collect()}
    assert got == {("u", 3 * H, D("233.34"), 3): pytest.approx(140 / 3), ("w", week, D("5.01"), 1): 1.0}


def test_load_files_are_written_from_sorted_blocks(spark, tmp_path, monkeypatch):
    written = []
    monkeypatch.setattr(bulkload, "materialize", lambda df, label: written.append(materialize(df, label)) or written[-1])
    cells = spark.range(40_000).select(  # the key m fills several blocks and files
        F.when(F.col("id") % 2 == 0, "m").otherwise(F.concat(F.lit("k"), F.col("id") * 7919 % 40_000)).alias("row_key"),
        F.lit("f").alias("family"), F.lit("dc").alias("qualifier"), F.col("id").cast("string").alias("value"))
    bulkload.write_load_files(cells, str(tmp_path / "load"), 8)
    blocks = written[0].select("n").collect()
    assert sum(b.n for b in blocks) == 40_000 and len(blocks) < 100  # what the tasks of the files put in order
    rows = sorted(bulkload.read_load_files(spark, str(tmp_path / "load")).collect(), key=lambda r: (r.file_no, r.position))
    assert sorted(int(r.value) for r in rows) == list(range(40_000))
    assert [r.row_key for r in rows] == sorted(r.row_key for r in rows)
    assert len({r.file_no for r in rows if r.row_key == "m"}) == 1
    sizes = Counter(r.file_no for r in rows)
    assert set(sizes) == set(range(1, len(sizes) + 1)) and max(sizes.values()) <= 2 * 5_000 + 100 + 20_000
    bulkload.write_load_files(cells.limit(0), str(tmp_path / "load"), 8)
    assert bulkload.read_load_files(spark, str(tmp_path / "load")).count() == 0


def test_requests_for_the_same_hours_share_a_sketch(spark, monkeypatch):
    written = {}
    monkeypatch.setattr(percentiles, "materialize", lambda df, label: written.setdefault(label, materialize(df, label)))
    tx = spark.createDataFrame([("u", 10, D("1.00")), ("u", H, D("3.00")), ("v", 10, D("5.00"))], "user_id string, ts_s long, spend decimal(18,2)")
    asked = spark.createDataFrame([(i, "u", -i, H + 1 + i) for i in range(50)] + [(50, "v", -5, 10**12), (51, "u", 1, 2 * H), (52, "u", 1, 9),
                                                                                     (53, "u", 2**63 - 9, 2**63 - 1), (54, "u", -2**63, 2**63 - 1)],
                                  "request_id long, user_id string, from_s long, to_s long")
    got = {(r.request_id, r.purchases, r.value) for r in percentiles.range_percentiles(asked, percentiles.hourly_sketches(tx), ps=(0.9,)).collect()}
    assert got == {(i, 2, 3.0) for i in [*range(50), 54]} | {(50, 1, 5.0), (51, 1, 3.0)}
    assert written["ranges"].count() == 3


def test_percentile_answers_are_within_one_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    spends = {}
    for r in read_table(spark, root, "transactions").where("ts_s is not null and spend is not null").collect():
        spends.setdefault(r.user_id, []).append((r.ts_s - r.ts_s % H, float(r.spend)))
    want = {}
    for r in resolve_time_ranges(read_table(spark, root, "range_requests")).collect():
        if None not in (r.user_id, r.from_s, r.to_s):
            values = sorted(v for hour, v in spends.get(r.user_id, []) if r.from_s <= hour < r.to_s)
            if values:
                want[r.request_id] = values
    got = jobs.answer_percentile_requests(spark, root).collect()
    assert {(r.request_id, r.p) for r in got} == {(q, p) for q in want for p in (0.5, 0.9, 0.99)}
    for r in got:
        values, n = want[r.request_id], len(want[r.request_id])
        assert r.purchases == n
        low, high = max(1, math.floor((r.p - 0.01) * n + 1e-9)), min(n, math.ceil((r.p + 0.01) * n - 1e-9))
        assert values[low - 1] <= r.value <= values[high - 1]


def test_merged_sketches_keep_their_error(spark):
    tx = spark.range(60_000).select(F.lit("u").alias("user_id"), (F.col("id") * 97 % 5_000_000).alias("ts_s"),
                                    (F.col("id") * 7919 % 60_000).cast("decimal(18,2)").alias("spend"))
    asked = spark.createDataFrame([(1, "u", 0, 10**10)], "request_id long, user_id string, from_s long, to_s long")
    for r in percentiles.range_percentiles(asked, percentiles.hourly_sketches(tx)).collect():
        assert r.purchases == 60_000 and abs(r.value / 60_000 - r.p) < 0.01
    assert percentiles.range_percentiles(asked, percentiles.hourly_sketches(tx.limit(0))).count() == 0


def test_stored_sums_are_dealt_once(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    sums = served.dated_hourly_sums(read_table(spark, root, "transactions"), read_table(spark, root, "batch_runs"))
    plan = sums._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(user_id") == 1
