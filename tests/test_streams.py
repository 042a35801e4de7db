"""Streaming jobs over small made-up message files: restarts, independent consumers, late data."""

import datetime as dt
import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hourtally import jobs
from hourtally.operators import percentiles
from hourtally.sources import messages
from hourtally.streaming import aggregates, feeds, staged_files

T0 = 1704067200
D = Decimal
SCHEMA = pa.schema([("message_id", pa.int64()), ("topic", pa.string()),
                    ("publish_ts", pa.timestamp("us", tz="UTC")), ("payload", pa.string())])


def land(folder, name, rows):
    """Write one message file; every payload is made up for the test."""
    os.makedirs(folder, exist_ok=True)
    cols = list(zip(*rows))
    ts = [dt.datetime.fromtimestamp(T0 + i, dt.timezone.utc) for i in range(len(rows))]
    table = pa.table({"message_id": list(cols[0]), "topic": list(cols[1]), "publish_ts": ts,
                      "payload": list(cols[2])}, schema=SCHEMA)
    pq.write_table(table, os.path.join(folder, f"spend_messages_{name}.parquet"))


def msg(mid, t, user="u1", spend="10.00", topic="spend-events"):
    return mid, topic, f'{{"timestamp": {t}, "user_id": "{user}", "spend": {spend}}}'


def test_drain_restart_adds_no_duplicates(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    land(src, "1", [msg(1, T0 + 1), msg(2, T0 + 2), (3, "spend-events", "not json"), msg(4, T0 + 4)])

    def stream():
        return feeds.message_stream(spark, src, [messages.MAIN_TOPIC])

    def read():
        return feeds.read_epochs(spark, os.path.join(out, "purchases"), feeds.PURCHASES_SCHEMA)

    feeds.drain_once(spark, stream(), out)
    assert sorted(r.message_id for r in read().collect()) == [1, 2, 4]
    feeds.drain_once(spark, stream(), out)  # nothing new
    assert read().count() == 3
    land(src, "2", [msg(5, T0 + 5), msg(6, T0 + 1)])  # 6 repeats the payload of 1
    feeds.drain_once(spark, stream(), out)
    assert sorted(r.message_id for r in read().collect()) == [1, 2, 4, 5, 6]
    quarantined = feeds.read_epochs(spark, os.path.join(out, "quarantine"),
                                    "message_id long, topic string, publish_ts timestamp, reason string")
    assert [r.message_id for r in quarantined.collect()] == [3]


def test_consumers_progress_independently(spark, tmp_path):
    src = str(tmp_path / "src")
    land(src, "1", [msg(1, T0 + 1), msg(2, T0 + 2, topic="spend-events-eu")])
    main, everything = str(tmp_path / "main"), str(tmp_path / "all")
    feeds.drain_once(spark, feeds.message_stream(spark, src, ["spend-events"]), main)
    land(src, "2", [msg(3, T0 + 3, topic="spend-events-replay"), msg(4, T0 + 4)])
    feeds.drain_once(spark, feeds.message_stream(spark, src, messages.ALL_TOPICS), everything)

    def read(folder):
        rows = feeds.read_epochs(spark, os.path.join(folder, "purchases"), feeds.PURCHASES_SCHEMA).collect()
        return sorted(r.message_id for r in rows)

    assert read(main) == [1]          # main has not caught up, and is not affected by the other
    assert read(everything) == [1, 2, 3, 4]
    feeds.drain_once(spark, feeds.message_stream(spark, src, ["spend-events"]), main)
    assert read(main) == [1, 4]


def test_watermark_drops_late_and_finalises_hours(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "hourly")
    ck = str(tmp_path / "ck")
    first = [msg(1, T0 + 1, spend="30.10"), msg(2, T0 + 1800, spend="40.20"), msg(3, T0 + 1800, spend="40.20"),
             msg(4, T0 + 3599, spend="25.00"), msg(5, T0 + 3600, spend="50.50"), msg(6, T0 + 7300, spend="99.99")]
    land(src, "1", first)

    def run():
        stream = aggregates.decoded_stream(feeds.message_stream(spark, src, [messages.MAIN_TOPIC]))
        aggregates.start_append(aggregates.hourly_with_delay(stream, "10 minutes"), out, ck).awaitTermination()
        return {(r.hour_s - T0): r.spend for r in
                spark.read.schema("user_id string, hour_s long, spend decimal(28,2)").parquet(out).collect()}

    assert run() == {0: D("135.50")}
    land(src, "2", [msg(7, T0 + 2000, spend="10.00"), msg(8, T0 + 20000, spend="20.00")])
    assert run() == {0: D("135.50"), 3600: D("50.50"), 7200: D("99.99")}


@pytest.mark.parametrize("late", [True, False])
def test_late_report_finds_what_the_hourly_stream_dropped(spark, tmp_path, late):
    src, out, ck = (str(tmp_path / x) for x in ("src", "hourly", "ck"))
    arrivals = [[msg(1, T0 + 1, "a", "1.00"), msg(2, T0 + 30000, "a", "2.00")],
                [msg(3, T0 + (2 if late else 30001), "a", "4.00"), msg(4, T0 + (3700 if late else 30002), "b", "8.00")],
                [msg(5, T0 + 60000, "b", "16.00")]]
    for i, batch in enumerate(arrivals):
        land(src, str(i), batch)
        stream = aggregates.decoded_stream(feeds.message_stream(spark, src, [messages.MAIN_TOPIC]))
        q = aggregates.start_append(aggregates.hourly_with_delay(stream, "10 minutes"), out, ck)
        q.awaitTermination()
    emitted = spark.read.schema("user_id string, hour_s long, spend decimal(28,2), messages long").parquet(out)
    given = messages.decode_messages(spark.read.parquet(src))
    got = sorted((r.user_id, r.hour_s - T0, r.dropped_messages, r.dropped_spend)
                 for r in aggregates.late_drops(emitted, given, aggregates.final_before(q)).collect())
    assert got == ([("a", 0, 1, D("4.00")), ("b", 3600, 1, D("8.00"))] if late else [])


def test_restating_totals_equal_batch_totals(spark, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "totals"), str(tmp_path / "ck")
    land(src, "1", [msg(1, T0, "a", "1.00"), msg(2, T0, "b", "2.00")])

    def run():
        stream = aggregates.decoded_stream(feeds.message_stream(spark, src, [messages.MAIN_TOPIC]))
        aggregates.restating_aggregate(stream, ["user_id"], [F.count("*").alias("purchases"),
                                                             F.sum("spend").alias("spend")], out, ck).awaitTermination()
        published = feeds.read_epochs(spark, out, "user_id string, purchases long, spend decimal(28,2)")
        return {r.user_id: (r.purchases, r.spend) for r in aggregates.latest_rows(published, ["user_id"]).collect()}

    assert run() == {"a": (1, D("1.00")), "b": (1, D("2.00"))}
    land(src, "2", [msg(3, T0 - 99999, "a", "5.00")])  # very late: still counted
    assert run() == {"a": (2, D("6.00")), "b": (1, D("2.00"))}
    assert run() == {"a": (2, D("6.00")), "b": (1, D("2.00"))}


def test_sketches_merge_across_triggers(spark, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "sk"), str(tmp_path / "ck")
    values = list(range(1, 2001))
    land(src, "1", [msg(i, T0 + i, "u", f"{v}.00") for i, v in enumerate(values[:1000])])
    land(src, "2", [msg(5000 + i, T0 + i, "u", f"{v}.00") for i, v in enumerate(values[1000:])])
    stream = aggregates.decoded_stream(feeds.message_stream(spark, src, [messages.MAIN_TOPIC], max_files_per_trigger=1))
    aggregates.sketch_stream(stream, out, ck).awaitTermination()
    stored = feeds.read_epochs(spark, out, "user_id string, sketch binary")
    assert stored.select("epoch").distinct().count() == 2
    got = {r.p: r.value for r in percentiles.sketch_percentiles(percentiles.merge_sketches(stored)).collect()}
    n = len(values)
    for p, v in got.items():
        lo = max(1, int(p * n - 0.01 * n))
        hi = min(n, -int(-(p * n + 0.01 * n) // 1))
        assert values[lo - 1] <= v <= values[hi - 1]


def test_landed_staging_files_ingest_once(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    rows = [(1, 10, 1, 1, "timestamp,user_id,spend"), (2, 10, 1, 2, "1,u1,1.00"), (3, 10, 1, 3, "2,u1,oops")]
    spark.createDataFrame(rows, "line_id long, file_id long, batch_id long, line_no int, line string") \
        .coalesce(1).write.parquet(os.path.join(landing, "file_id=10"))
    got = staged_files.ingest_landed(spark, landing, out)
    assert [r.line_id for r in got.collect()] == [2]
    more = [(4, 11, 1, 1, "user_id,spend,timestamp"), (5, 11, 1, 2, "u2,3.00,7")]
    spark.createDataFrame(more, "line_id long, file_id long, batch_id long, line_no int, line string") \
        .coalesce(1).write.parquet(os.path.join(landing, "file_id=11"))
    got = staged_files.ingest_landed(spark, landing, out)
    assert sorted(r.line_id for r in got.collect()) == [2, 5]
    assert staged_files.ingest_landed(spark, landing, out).count() == 2
    rejected = staged_files.read_epochs(spark, os.path.join(out, "rejected"), staged_files.REJECTED_SCHEMA)
    assert [r.line_id for r in rejected.collect()] == [3]


def test_late_drop_report_does_not_depend_on_files(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    spark.read.parquet(f"{root}/spend_messages.parquet").repartition(30).write.parquet(f"{tmp_path}/spend_messages.parquet")
    one, many = (sorted(map(tuple, jobs.stream_late_drop_audit(spark, r, triggers=3).collect())) for r in (root, str(tmp_path)))
    assert one == many and one
