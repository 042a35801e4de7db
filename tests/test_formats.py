"""JSON messages, CSV staging lines and key-value cells: decoding, rejects and round trips.

Every payload, line and cell here is made up for the tests, including the
deliberately broken ones.
"""

import csv
import io
from decimal import Decimal

from pyspark.sql import functions as F

from hourtally.sources import messages, staging
from hourtally.schema import PURCHASE, SPEND_MESSAGES, STAGED_LINES

D = Decimal


def _messages(spark, payloads):
    rows = [(i, "spend-events", None, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, SPEND_MESSAGES)


def test_json_decoding_by_name(spark):
    payloads = [
        '{"timestamp": 1704067201, "user_id": "u1", "spend": 30.1}',
        '{"spend": 21.05, "user_id": "u2", "timestamp": 1704076200}',
        '{"timestamp": 1704067203, "user_id": "u1", "spend": 20.0, "x": 1}',
        '  {"timestamp": 5, "user_id": " U\\u00e9\\"q", "spend": 42.17000000000001}\n',
        '{"timestamp": 7, "user_id": "u3", "spend": 4.2e1}',
        '{"timestamp": 1704067202, "user_id": "u1"}',
        '{"timestamp": "abc", "user_id": "u1", "spend": 20.0}',
        '{"timestamp": "17", "user_id": "u1", "spend": 20.0}',
        '{"timestamp": 1.5, "user_id": "u1", "spend": 20.0}',
        '{"timestamp": 99999999999999999999, "user_id": "u1", "spend": 1}',
        '{"timestamp": 1, "user_id": 5, "spend": 1}',
        '{"timestamp": 1, "user_id": "u1", "spend": "oops"}',
        '{"timestamp": 1, "user_id": "u1", "spend": null}',
        '{"timestamp": 1, "user_id": "u1", "spend": 1e30}',
        'not json', '', None, '[1, 2]', '{"timestamp": 1, "user_id": "u1", "spend": 1} x',
        '{"timestamp": 17048',
        '{"timestamp": 1, "user_id": "u1", "spend": 1} {"timestamp": 1, "user_id": "u1", "spend": 1}',
        '{"timestamp": 1, "user_id": "u1", "spend": 1},{"timestamp": 1, "user_id": "u1", "spend": 1}',
        '{"timestamp": 1, "user_id": "u1", "spend": 1}}', '{"timestamp": 1, "user_id": "u1", "spend": 1} garbage}',
        '{"timestamp": 1, "user_id": "u1", "spend": 1}]', '{"timestamp": 1, "user_id": "u1", "spend": 1},1]',
    ]
    msgs = _messages(spark, payloads)
    valid = {r.message_id: (r.user_id, r.ts_s, r.spend) for r in messages.decode_messages(msgs).collect()}
    assert valid == {0: ("u1", 1704067201, D("30.10")), 1: ("u2", 1704076200, D("21.05")),
                     2: ("u1", 1704067203, D("20.00")), 3: (' Ué"q', 5, D("42.17")), 4: ("u3", 7, D("42.00"))}
    bad = {r.message_id: r.reason for r in messages.quarantine(msgs).collect()}
    assert set(bad) == set(range(5, len(payloads)))
    assert all(bad.values())
    assert bad[6] == bad[7]  # the same problem gets the same label


def test_json_encode_round_trip(spark):
    rows = [("u1", 1, D("20.00")), ("u1", 1, D("20.00")), (' a"b,c', -5, D("-3.10")), ("Ünï", 0, D("0.00")),
            ("u2", None, D("1.00")), ("u3", 4, None)]
    tx = spark.createDataFrame(rows, PURCHASE)
    encoded = messages.encode_transactions(tx)
    msgs = encoded.select(F.monotonically_increasing_id().alias("message_id"), F.lit("t").alias("topic"),
                          F.lit(None).cast("timestamp").alias("publish_ts"), F.col("message").alias("payload"))
    back = sorted((r.user_id, r.ts_s, r.spend) for r in messages.decode_messages(msgs).collect())
    assert back == sorted(r for r in rows if r[1] is not None and r[2] is not None)
    first = encoded.first().message
    assert first.index('"timestamp"') < first.index('"user_id"') < first.index('"spend"')


def _lines(spark, files):
    rows, line_id = [], 0
    for file_id, (batch_id, lines) in files.items():
        for n, text in enumerate(lines, start=1):
            rows.append((line_id, file_id, batch_id, n, text))
            line_id += 1
    return spark.createDataFrame(rows, STAGED_LINES)


def test_csv_validation(spark):
    lines = _lines(spark, {
        1: (1, ["timestamp,user_id,spend", "1704067201,u1,30.10", "1704067202,u1", "1704067203,u1,40.20,extra",
                "abc,u1,10.00", "1704067204,u1,oops", '1704067205,"u,3",22.00', "1704067206,u1,", "",
                "timestamp,user_id,spend", "1704067207,u4, 5.005 \r", '1704067208,"a""b",1', "1704067209,,1"]),
        2: (1, ["spend,user_id,timestamp,currency", "10.5,u9,1704067300,EUR", "10.5,u9,1704067301"]),
    })
    kept = {r.ts_s: (r.user_id, r.spend) for r in staging.accepted_rows(lines).collect()}
    assert kept == {1704067201: ("u1", D("30.10")), 1704067205: ("u,3", D("22.00")),
                    1704067207: ("u4", D("5.01")), 1704067208: ('a"b', D("1.00")), 1704067300: ("u9", D("10.50"))}
    rejected = staging.rejected_lines(lines).collect()
    assert sorted(r.line_no for r in rejected if r.file_id == 1) == [3, 4, 5, 6, 8, 13]
    assert sorted(r.line_no for r in rejected if r.file_id == 2) == [3]
    # kept + rejected + blank + header lines account for every line once
    kinds = staging.parse_staged(lines).groupBy("kind").count().collect()
    assert sum(r["count"] for r in kinds) == lines.count()
    # the kept rows do not depend on which columns are asked for
    assert staging.accepted_rows(lines).select("line_id").count() == len(kept)
    scanned = {r.line_id: r for r in staging.scan_staged(lines).collect()}
    assert len(scanned) == 12
    assert scanned[4].ts_s is None and scanned[4].spend == D("10.00")
    assert scanned[5].spend is None and scanned[5].user_id == "u1"


def test_csv_write_read_round_trip(spark, tmp_path):
    rows = [("u1", 1, D("20.00")), (' a"b,c', -5, D("-3.10")), ("Ünï x", 0, D("0.00"))]
    tx = spark.createDataFrame(rows, PURCHASE)
    folder = str(tmp_path / "staging")
    staging.write_staging_file(tx, folder)
    lines = [r.line for r in staging.read_staging_lines(spark, folder).orderBy("line_no").collect()]
    assert lines[0] == "timestamp,user_id,spend"
    parsed = list(csv.reader(io.StringIO("\n".join(lines))))
    assert sorted((u, int(t), D(s)) for t, u, s in parsed[1:]) == sorted((u, t, s) for u, t, s in rows)
    staging.write_staging_file(tx.limit(1), folder)  # replaces the previous file
    assert staging.read_staging_lines(spark, folder).count() == 2


def test_staging_file_of_many_parts_keeps_order_and_numbers(spark, tmp_path):
    tx = spark.range(5000).select(F.concat(F.lit("u"), "id").alias("user_id"), F.col("id").alias("ts_s"),
                                  F.lit(1).cast("decimal(18,2)").alias("spend")).repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        staging.write_staging_file(tx, str(tmp_path / "staging"), order_by=("ts_s",))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(list((tmp_path / "staging").glob("part-*"))) > 2
    lines = staging.read_staging_lines(spark, str(tmp_path / "staging"))
    got = sorted((r.line_no, r.line) for r in lines.collect())
    assert got == [(1, staging.HEADER)] + [(i + 2, f"{i},u{i},1.00") for i in range(5000)]
    assert staging.accepted_rows(staging.as_staged_lines(lines)).count() == 5000
