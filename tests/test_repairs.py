"""Table layouts, sessions and odd values that jobs must not depend on."""

import os

import pytest
from pyspark.sql import functions as F

from hourtally import jobs
from hourtally.operators import lookup, synth
from hourtally.plans import batch
from hourtally.sources import messages, store
from hourtally.tables import read_table


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("parts", [1, 5])
def test_streams_read_a_table_of_any_layout(spark, data_dir, tmp_path, parts):
    source = read_table(spark, os.path.join(data_dir, "sf0.001"), "spend_messages")
    source.repartition(parts).write.parquet(f"{tmp_path}/spend_messages.parquet")
    want = rows(jobs.drain_message_stream(spark, os.path.join(data_dir, "sf0.001")))
    assert want and rows(jobs.drain_message_stream(spark, str(tmp_path))) == want


def test_bad_json_fields_do_not_need_generated_code(spark):
    texts = ['{"timestamp": "abc", "user_id": "u", "spend": 1}', '{"timestamp": 5, "user_id": "u", "spend": 1.5}']
    df = spark.createDataFrame([(t,) for t in texts], "payload string")
    spark.conf.set("spark.sql.codegen.wholeStage", "false")
    try:
        found = [r["_d"] for r in messages.with_decoded(df).select("_d").collect()]
    finally:
        spark.conf.unset("spark.sql.codegen.wholeStage")
    assert found[0]["reason"] == "timestamp not an integer" and found[1]["ts_s"] == 5


def test_refresh_leaves_nothing_behind_in_a_session_with_dynamic_overwrite(spark, tmp_path):
    purchase = "user_id string, ts_s long, spend decimal(18,2)"
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for ts in (10, 10 + 86400):
            df = spark.createDataFrame([("u", ts)], "user_id string, ts_s long").withColumn("spend", F.lit(2).cast("decimal(18,2)"))
            out = batch.full_refresh(df, str(tmp_path), 999999)
            assert {r["ts_s"] for r in out.where("dataset = 'list'").collect()} == {ts}, purchase
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_rerun_without_rows_empties_its_batch(spark, tmp_path):
    windows = spark.createDataFrame([(1, 0, 100)], "batch_id long, from_s long, to_s long")
    tx = spark.createDataFrame([("u", 5)], "user_id string, ts_s long").withColumn("spend", F.lit(2).cast("decimal(18,2)"))
    assert batch.incremental_hourly(tx, windows, f"{tmp_path}/p").count() == 1
    assert batch.incremental_hourly(tx.where("false"), windows, f"{tmp_path}/p").count() == 0


def test_range_reads_open_only_their_days(spark, tmp_path):
    tx = spark.createDataFrame([("u", d * 86400 + 7) for d in range(5)], "user_id string, ts_s long").withColumn(
        "spend", F.lit(2).cast("decimal(18,2)"))
    batch.full_refresh(tx, str(tmp_path), 999999)
    got = store.read_range(spark, str(tmp_path), "hour", "u", 86400, 3 * 86400)
    assert [r["ts_s"] for r in got.orderBy("ts_s").collect()] == [86400, 2 * 86400]
    assert "PartitionFilters: [isnotnull(day" in got._jdf.queryExecution().toString()


def test_hourly_series_pushes_its_times_to_the_scan(spark, data_dir):
    tx = read_table(spark, os.path.join(data_dir, "sf0.001"), "transactions")
    plan = lookup.hourly_series(tx, "u5", 3600, 7200)._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(ts_s,3600), LessTha" in plan


def test_extreme_mean_gaps(spark):
    profiles = spark.createDataFrame([("rare", 1e17), ("busy", 0.2)], "user_id string, scale double")
    counts = {r["user_id"]: r["count"] for r in synth.generate_spend(profiles, 0, 50, 1).groupBy("user_id").count().collect()}
    assert "rare" not in counts and counts["busy"] > 1000
