"""Monitoring figures over a few records made up here, against rows worked out by hand."""

from decimal import Decimal as D

from pyspark.sql import functions as F

from hourtally.operators import monitoring

H = 3600


def at(df, *columns):
    return df.withColumns({c: F.timestamp_micros((F.col(c) * 1_000_000).cast("long")) for c in columns})


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_longer_batches_miss_less_and_show_later(spark):
    bought = [(0, "1.00", 5.0), (H - 1, "2.00", H + 600.0),          # arrives with the run: stored
              (H - 1, "4.00", H + 600.000001),                       # a microsecond after it
              (H - 1, "4.00", H + 600.000001), (2 * H, "8.00", 9.0 * H), (-1, "16.00", 0.0),
              (None, "32.00", 0.0), (5, None, 0.0)]
    tx = at(spark.createDataFrame(bought, "ts_s long, spend string, ingest_ts double"), "ingest_ts").withColumn(
        "spend", F.col("spend").cast("decimal(18,2)"))
    hour = (1, 3, 3, 3, D("16.00"), (H + 600 + 601 + 601) / 3)
    two = (2, 3, 5, 1, D("8.00"), (2 * H + 600 + 3 * (H + 601) + 601) / 5)
    assert rows(monitoring.compare_schedules(tx, (1, 2))) == {hour, two}
    assert rows(monitoring.compare_schedules(tx.limit(0), (1,))) == {(1, 0, 0, 0, D("0.00"), None)}


def test_every_batch_reports_every_component(spark):
    runs = spark.createDataFrame([(1, 0, H), (2, H // 2, 2 * H), (3, 9 * H, 9 * H)], "batch_id long, from_s long, to_s long")
    timed = at(spark.createDataFrame(
        [(0.0, True), (0.0, True), (H - 0.000001, False), (float(H), None), (2.0 * H, True)], "time double, bad boolean"), "time")
    staged = spark.createDataFrame([(1, False), (1, True), (7, True), (None, True)], "batch_id long, bad boolean")
    got = rows(monitoring.component_health(runs, {"queue": timed, "store": timed.limit(0)}, {"staging": staged}))
    assert got == {(1, "queue", 3, 2), (2, "queue", 2, 0), (3, "queue", 0, 0), (1, "staging", 2, 1), (2, "staging", 0, 0),
                   (3, "staging", 0, 0), (1, "store", 0, 0), (2, "store", 0, 0), (3, "store", 0, 0)}


def test_requests_read_all_versions_of_their_family(spark):
    cells = at(spark.createDataFrame(
        [("u#5", "dcflist", "dc", "1.00", 1), ("u#5", "dcflist", "dc", "1.00", 2), ("u#9", "dcflist", "x", "oops", 1),
         ("u#10", "dcflist", "dc", "1.00", 1), ("u#0", "dcfbhour", "dc", "1.00", 1), ("v#5", "dcflist", "dc", "1.00", 1),
         ("u#5", "dcfsum", "dc", "1.00", 1), ("u", "dcflist", "dc", "1.00", 1)],
        "row_key string, family string, qualifier string, value string, cell_ts long"), "cell_ts")
    asked = at(spark.createDataFrame(
        [(1, "list", "u", 5, 10, 10), (2, "list", "u", 0, 11, 20), (3, "hour", "u", 0, 10, 30), (4, "sum", "u", 1, 10, H),
         (5, "list", None, 0, 10, H), (6, "list", "u", None, 10, H), (7, "list", "u", 10, 5, H), (8, "other", "u", 0, 10, 5 * H)],
        "request_id long, kind string, user_id string, from_s long, to_s long, requested_ts long"), "requested_ts")
    assert rows(monitoring.read_load(asked, cells)) == {(0, 3, 3 + 4 + 1, 4), (H, 4, 0, 0)}
    assert rows(monitoring.read_load(asked, cells.limit(0))) == {(0, 3, 0, 0), (H, 4, 0, 0)}
