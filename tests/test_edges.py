"""Edge cases of windows, rollups, range reads and time expressions on small built rows.

All rows here are made up for the tests.  Times are offsets from
T0 = 2024-01-01 00:00:00 UTC.
"""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hourtally.functions.timecols import hour_start
from hourtally.operators import lookup, requests, rollup
from hourtally.schema import PURCHASE

T0 = 1704067200
D = Decimal


@pytest.fixture(scope="module")
def edge_tx(spark):
    rows = [
        ("u1", T0 + 0, D("20.00")),      # on the lower bound: dropped by an open window
        ("u1", T0 + 1, D("30.10")),
        ("u1", T0 + 1800, D("40.20")),   # two identical purchases: both kept
        ("u1", T0 + 1800, D("40.20")),
        ("u1", T0 + 3599, D("25.00")),
        ("u1", T0 + 3600, D("50.50")),
        ("u1", T0 + 7300, D("99.99")),
        ("u1", T0 + 10800, D("60.00")),  # on the upper bound: dropped
        ("u10", T0 + 100, D("70.00")),   # id with 'u1' as prefix
        ("u2", T0 + 9000, D("21.05")),
        ("u1", None, D("5.00")),         # no time: never aggregated
        ("u1", T0 + 50, None),           # no amount: never aggregated
    ]
    return spark.createDataFrame(rows, PURCHASE)


def test_open_window_drops_both_bounds(edge_tx):
    kept = rollup.batch_rows(edge_tx, T0, T0 + 10800).where(F.col("spend").isNotNull())
    assert kept.count() == 8


def test_left_closed_window_keeps_start(edge_tx):
    kept = rollup.batch_rows(edge_tx, T0, T0 + 10800, closed="left").where(F.col("spend").isNotNull())
    assert kept.count() == 9


def test_hourly_and_totals(edge_tx):
    rows = rollup.batch_rows(edge_tx, T0, T0 + 10800)
    hourly = {(r.user_id, r.hour_s - T0): r.spend for r in rollup.hourly_spend(rows).collect()}
    assert hourly == {("u1", 0): D("135.50"), ("u1", 3600): D("50.50"), ("u1", 7200): D("99.99"),
                      ("u10", 0): D("70.00"), ("u2", 7200): D("21.05")}
    totals = {(r.user_id, r.ts_s): r.spend
              for r in rollup.user_totals(rollup.hourly_spend(rows), T0 + 10800).collect()}
    assert totals == {("u1", T0 + 10800): D("285.99"), ("u10", T0 + 10800): D("70.00"),
                      ("u2", T0 + 10800): D("21.05")}


def test_empty_input_keeps_schema(spark):
    empty = spark.createDataFrame([], PURCHASE)
    hourly = rollup.hourly_spend(empty)
    assert hourly.count() == 0
    assert [f.name for f in hourly.schema] == ["user_id", "hour_s", "spend"]
    assert rollup.user_totals(hourly, 5).count() == 0


def test_hour_buckets_floor_and_do_not_overflow(spark):
    df = spark.createDataFrame([(2147486400,), (-1,), (0,), (3599,)], "t long")
    got = [r.h for r in df.select(hour_start(F.col("t")).alias("h")).collect()]
    assert got == [2147486400, -3600, 0, 0]


def test_point_lookup_returns_every_version(spark, edge_tx):
    keys = spark.createDataFrame([("u1", T0 + 1800), ("u1", T0 + 1800), ("u1", T0 + 2)], "user_id string, ts_s long")
    assert lookup.point_lookup(edge_tx, keys).count() == 2


REQS = [
    # request, user, from offset, to offset, list rows, list total, hour rows, sum total
    (1, "u1", 0, 10800, 6, D("285.99"), 3, D("285.99")),
    (2, "u1", 1800, 7250, 4, D("155.90"), 2, D("150.49")),
    (3, "u1", 1, 3600, 4, D("135.50"), 0, D("0.00")),
    (4, "u3", 0, 10800, 0, D("0.00"), 0, D("0.00")),
    (5, "u10", 0, 3600, 1, D("70.00"), 1, D("70.00")),
]


@pytest.fixture(scope="module")
def stored(spark, edge_tx):
    rows = rollup.usable(rollup.batch_rows(edge_tx, T0, T0 + 10800))
    return rows, rollup.hourly_spend(rows)


@pytest.mark.parametrize("req", REQS, ids=lambda r: f"request{r[0]}")
def test_single_user_reads(stored, req):
    rid, user, f, t, n_list, list_total, n_hour, sum_total = req
    rows, hourly = stored
    listed = lookup.list_transactions(rows, user, T0 + f, T0 + t)
    assert listed.count() == n_list
    assert lookup.range_sum_raw(rows, user, T0 + f, T0 + t).first().total == list_total
    assert lookup.hourly_series(rows, user, T0 + f, T0 + t).count() == n_hour
    assert lookup.range_sum(rows, user, T0 + f, T0 + t).first().total == sum_total


def test_bulk_answers_equal_single_reads(spark, stored):
    rows, hourly = stored
    reqs = spark.createDataFrame([(r[0], r[1], T0 + r[2], T0 + r[3]) for r in REQS],
                                 "request_id long, user_id string, from_s long, to_s long")
    listed = requests.answer_list(reqs, rows).groupBy("request_id").count().collect()
    assert {r.request_id: r["count"] for r in listed} == {r[0]: r[4] for r in REQS if r[4]}
    hours = requests.answer_hour(reqs, hourly).groupBy("request_id").count().collect()
    assert {r.request_id: r["count"] for r in hours} == {r[0]: r[6] for r in REQS if r[6]}
    sums = {r.request_id: r.total for r in requests.answer_sum(reqs, hourly).collect()}
    assert sums == {r[0]: r[7] for r in REQS}
    one_pass = {r.request_id: r.total for r in requests.answer_sum_from_purchases(reqs, rows).collect()}
    assert one_pass == sums
    raw = {r.request_id: r.total for r in requests.raw_totals(reqs, rows).collect()}
    assert raw == {r[0]: r[5] for r in REQS}


def test_sum_of_missing_user_or_bound_is_null(spark, stored):
    rows, hourly = stored
    reqs = spark.createDataFrame([(1, None, T0, T0 + 100), (2, "u1", None, T0 + 100), (3, "u1", T0 + 100, T0)],
                                 "request_id long, user_id string, from_s long, to_s long")
    sums = {r.request_id: r.total for r in requests.answer_sum(reqs, hourly).collect()}
    assert sums == {1: None, 2: None, 3: D("0.00")}
    assert {r.request_id: r.total for r in requests.answer_sum_from_purchases(reqs, rows).collect()} == sums


NOW = 1704078000


@pytest.mark.parametrize("text,expected", [
    ("0m", NOW), ("-1m", NOW - 60), ("-1h", NOW - 3600), ("-2h30m", NOW - 9000), ("-6h", NOW - 21600),
    ("+1h", NOW + 3600), ("-1d12h", NOW - 129600), ("-1w", NOW - 604800), ("45s", NOW + 45),
    ("2018-08-19T01:06:28-07:00", 1534665988), ("2018-08-19T01:06:28Z", 1534640788),
    ("2018-08-19 01:06:28", 1534640788), ("2018-08-19T01:06:28.975+05:30", 1534620988),
    ("2025-06-01", 1748736000), ("1704067200", 1704067200), ("-5", -5),
    ("garbage", None), ("yesterday", None), ("1 hour ago", None), ("-1x", None), ("2025-02-30", None),
    ("2025-06-01T25:00:00Z", None), ("1h2h", None), ("30m1h", None), ("99999999999999999999", None),
    ("99999999999999999999w", None), (" -1h ", NOW - 3600), (None, None), ("", None),
])
def test_time_expressions(spark, text, expected):
    reqs = spark.createDataFrame([(1, "2024-01-01 03:00:00", text, "0m")],
                                 "request_id long, requested_ts string, from_expr string, to_expr string")
    reqs = reqs.withColumn("requested_ts", F.to_timestamp(F.concat("requested_ts", F.lit("Z"))))
    got = requests.resolve_time_ranges(reqs).first()
    default_from = NOW - 3600
    assert got.from_s == (default_from if text in (None, "") else expected)
    assert got.to_s == NOW


def test_resolution_ignores_session_time_zone(spark):
    reqs = spark.createDataFrame([(1, "2018-08-19 01:06:28", "2025-06-01")],
                                 "request_id long, from_expr string, to_expr string")
    reqs = reqs.withColumn("requested_ts", F.lit(None).cast("timestamp"))
    before = requests.resolve_time_ranges(reqs).first()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        after = requests.resolve_time_ranges(reqs).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (before.from_s, before.to_s) == (after.from_s, after.to_s) == (1534640788, 1748736000)
