"""Batch jobs: stored datasets reconcile, refreshes and reruns are idempotent, replays restart safely."""

import os
from decimal import Decimal

from pyspark.sql import functions as F

from hourtally import jobs
from hourtally.plans import batch
from hourtally.schema import PURCHASE
from hourtally.sources import store

D = Decimal


def _per_user(stored):
    sums = stored.groupBy("dataset", "user_id").agg(F.sum("spend").alias("s")).collect()
    out = {}
    for r in sums:
        out.setdefault(r.user_id, {})[r.dataset] = r.s
    return out


def test_ingest_datasets_reconcile(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for name in ("ingest_message_batch", "ingest_staged_csv_batch", "full_refresh_store", "load_test_run"):
        per_user = _per_user(getattr(jobs, name)(spark, root))
        assert per_user, name
        for user, by_set in per_user.items():
            assert by_set["list"] == by_set["hour"] == by_set["sum"], (name, user, by_set)


def test_load_test_stores_generated_purchases(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    generated = jobs.generate_load_test_spend(spark, root).where(
        (F.col("ts_s") > jobs.LOAD_FROM_S) & (F.col("ts_s") < jobs.LOAD_TO_S))
    stored = jobs.load_test_run(spark, root).where(F.col("dataset") == "list")
    assert sorted((r.user_id, r.ts_s, r.spend) for r in stored.collect()) == \
        sorted((r.user_id, r.ts_s, D(r.spend)) for r in generated.collect())


def test_full_refresh_twice_gives_same_contents(spark, data_dir, tmp_path):
    tx = spark.read.parquet(os.path.join(data_dir, "sf0.001", "transactions.parquet"))
    root = str(tmp_path / "store")
    first = sorted(batch.full_refresh(tx, root, 99).collect())
    second = sorted(batch.full_refresh(tx, root, 99).collect())
    assert first == second and len(first) > 0
    assert any(d.startswith("day=") for d in os.listdir(os.path.join(root, "list")))


def test_append_keeps_every_row_and_partitions_by_day(spark, tmp_path):
    rows = spark.createDataFrame([("u", 0, D("1.00")), ("u", 0, D("1.00")), ("u", None, D("2.00"))], PURCHASE)
    path = str(tmp_path / "t")
    store.write_day_partitioned(rows, path, "append")
    store.write_day_partitioned(rows, path, "append")
    back = store.read_stored(spark, path, PURCHASE["spend"].dataType).collect()
    assert len(back) == 6
    assert sorted(str(r.day) for r in back if r.ts_s is not None) == ["1970-01-01"] * 4
    assert {d for d in os.listdir(path) if d.startswith("day=")} == {"day=1970-01-01", "day=__HIVE_DEFAULT_PARTITION__"}


def _replay_inputs(spark):
    # made-up purchases and run log: scheduled windows [0, 10) and [10, 20), a rerun
    # of the first and a re-aggregation of its second half
    purchases = spark.createDataFrame(
        [("u", 0, D("1.00")), ("u", 5, D("2.00")), ("u", 10, D("4.00")), ("u", 19, D("8.00")),
         ("u", 20, D("16.00")), ("v", 7, D("32.00"))], PURCHASE)
    runs = spark.createDataFrame(
        [(1, 0, 10, "scheduled", "2024-01-01 00:00:00"), (2, 10, 20, "scheduled", "2024-01-01 01:00:00"),
         (3, 0, 10, "rerun", "2024-01-02 00:00:00"), (4, 5, 10, "reaggregate", "2024-01-01 00:30:00")],
        "batch_id long, from_s long, to_s long, kind string, started_ts string"
    ).withColumn("started_ts", F.to_timestamp("started_ts"))
    return purchases, runs


def test_replay_counts_each_purchase_once_and_restarts(spark, tmp_path):
    purchases, runs = _replay_inputs(spark)
    want = {("u", 0): D("15.00"), ("v", 0): D("32.00")}
    folder = str(tmp_path / "replay")
    got = {(r.user_id, r.hour_s): r.spend for r in batch.replay_runs(purchases, runs, folder).collect()}
    assert got == want
    # running again (all runs recorded as done) changes nothing
    assert {(r.user_id, r.hour_s): r.spend for r in batch.replay_runs(purchases, runs, folder).collect()} == want
    # a replay stopped after the first two runs, then restarted, ends the same
    part = str(tmp_path / "partial")
    batch.replay_runs(purchases, runs.where("batch_id in (1, 4)"), part)
    assert {(r.user_id, r.hour_s): r.spend for r in batch.replay_runs(purchases, runs, part).collect()} == want


def test_incremental_rerun_replaces_partials(spark, tmp_path):
    purchases, runs = _replay_inputs(spark)
    windows = runs.where("kind = 'scheduled'")
    path = str(tmp_path / "partials")
    first = sorted(batch.incremental_hourly(purchases, windows, path).collect())
    again = sorted(batch.incremental_hourly(purchases, windows.where("batch_id = 2"), path).collect())
    assert first == again
    assert {(r.user_id, r.spend) for r in first} == {("u", D("15.00")), ("v", D("32.00"))}


def test_empty_batch_writes_empty_tables(spark, tmp_path):
    rows = spark.createDataFrame([("u", 5, D("1.00"))], PURCHASE)
    root = str(tmp_path / "store")
    batch.run_batch(rows, root, 100, 200)
    for name in ("list", "hour", "sum"):
        assert os.path.isdir(os.path.join(root, name))
    stored = store.read_datasets(spark, root)
    assert stored.count() == 0
    assert [f.name for f in stored.schema] == ["dataset", "user_id", "ts_s", "spend"]


def test_a_growing_log_moves_spans_between_runs(spark, tmp_path):
    purchases, runs = _replay_inputs(spark)
    folder = str(tmp_path / "replay")
    batch.replay_runs(purchases, runs.where("batch_id in (2, 4)"), folder)
    earlier = spark.createDataFrame([(9, -5, 12, "rerun", None)], "batch_id long, from_s long, to_s long, kind string, started_ts timestamp")
    got = {(r.user_id, r.hour_s): r.spend for r in batch.replay_runs(purchases, runs.unionByName(earlier), folder).collect()}
    assert got == {("u", 0): D("15.00"), ("v", 0): D("32.00")}
    spans = [tuple(r) for r in batch.covered_spans(runs.unionByName(earlier)).orderBy("batch_id").collect()]
    assert sum(b - a for _, a, b in spans) == 25 and [a for a, *_ in spans] == [1, 2, 3, 4, 9]


def test_running_a_window_again_replaces_its_rows(spark, tmp_path):
    day = 86400
    rows = spark.createDataFrame([("u", day - 5, D("1.00")), ("u", day + 5, D("2.00")), ("v", 3 * day, D("4.00"))], PURCHASE)
    root = str(tmp_path / "store")
    batch.run_batch(rows, root, 0, 2 * day)
    batch.run_batch(rows, root, 2 * day, 4 * day)
    batch.run_batch(rows.where(F.col("ts_s") > day), root, 0, 2 * day)  # nothing is left of the first day
    got = sorted((r.dataset, r.user_id, r.ts_s, r.spend) for r in store.read_datasets(spark, root).collect())
    assert got == [("hour", "u", day, D("2.00")), ("hour", "v", 3 * day, D("4.00")), ("list", "u", day + 5, D("2.00")),
                   ("list", "v", 3 * day, D("4.00")), ("sum", "u", 2 * day, D("2.00")), ("sum", "v", 4 * day, D("4.00"))]


def test_reaggregating_again_replaces_whole_days(spark, tmp_path):
    day = 86400
    # made-up staging file of the scheduled batch 1, redone by run 2 over its last two days
    lines = spark.createDataFrame(
        [(i, 1, 1, i, line) for i, line in enumerate(
            ["timestamp,user_id,spend", f"{day - 1},u,1.00", f"{day + 5},u,2.00", f"{2 * day + 5},u,4.00"], 1)],
        "line_id long, file_id long, batch_id long, line_no int, line string")
    runs = spark.createDataFrame([(1, 0, 3 * day, "scheduled", None), (2, day, 3 * day, "reaggregate", None)],
                                 "batch_id long, from_s long, to_s long, kind string, started_ts timestamp")

    def stored(lines):
        return sorted((r.dataset, r.batch_id, r.user_id, r.ts_s, r.spend)
                      for r in batch.reaggregate_recent(spark, lines, runs, str(tmp_path)).collect())

    assert stored(lines) == [
        ("hour", 2, "u", day, D("2.00")), ("hour", 2, "u", 2 * day, D("4.00")), ("list", 2, "u", day + 5, D("2.00")),
        ("list", 2, "u", 2 * day + 5, D("4.00")), ("sum", 2, "u", 3 * day, D("6.00"))]
    assert stored(lines.where("line_no <> 3")) == [
        ("hour", 2, "u", 2 * day, D("4.00")), ("list", 2, "u", 2 * day + 5, D("4.00")), ("sum", 2, "u", 3 * day, D("4.00"))]
