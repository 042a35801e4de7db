"""Batch jobs that ingest purchases and maintain the three stored datasets.

Text inputs (JSON messages, CSV lines) are decoded once into Parquet tables
-- valid rows and set-aside rows side by side -- and every later step reads
those tables with column pruning and pushed filters.  The writes cut the
lineage, so an executor lost later recomputes from stored files rather than
by parsing text again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from hourtally.functions.timecols import HOUR
from hourtally.operators.ranges import materialize
from hourtally.operators.rollup import batch_rows, hourly_spend, merge_hourly, usable, user_totals
from hourtally.operators.windows import rows_in_windows
from hourtally.sources import store
from hourtally.sources.messages import with_decoded
from hourtally.sources.staging import parse_staged
from hourtally.schema import AMOUNT
from hourtally.session import broadcast_if_small


def run_batch(purchases: DataFrame, store_root: str, from_s: int, to_s: int, closed: str = "neither") -> None:
    """One batch: store the window's purchases, hourly sums and user totals.

    ``closed='neither'`` drops rows on either bound (the scheduled batch's
    rule); totals are stamped with ``to_s``.  Running the same window again
    replaces what it stored.  Empty windows still write empty tables.
    """
    run = f"{from_s}_{to_s}"
    rows = usable(batch_rows(purchases.select("user_id", "ts_s", "spend"), from_s, to_s, closed))
    store.replace_run(rows, store.dataset_path(store_root, "list"), run, from_s, to_s)
    hour_path = store.dataset_path(store_root, "hour")
    store.replace_run(hourly_spend(rows).withColumnRenamed("hour_s", "ts_s"), hour_path, run, from_s - HOUR, to_s, cluster=True)
    hourly = store.read_stored(purchases.sparkSession, hour_path, extra=(("run", T.StringType()),)).where(F.col("run") == run)
    store.replace_run(user_totals(hourly, to_s), store.dataset_path(store_root, "sum"), run, to_s, to_s, cluster=True)


def batch_window(batch_runs: DataFrame, batch_id: int) -> tuple[int, int]:
    """(from_s, to_s) of one logged run."""
    row = batch_runs.where(F.col("batch_id") == batch_id).select("from_s", "to_s").first()
    if row is None:
        raise ValueError(f"no batch {batch_id} in the run log")
    return int(row["from_s"]), int(row["to_s"])


def decoded_table(messages: DataFrame, folder: str) -> DataFrame:
    """Decode messages once into a table under ``folder`` and read it back.

    ``valid`` parts purchases from quarantined messages, which keep their
    reason; a filter on it reads one of the two alone.
    """
    path = os.path.join(folder, "decoded")
    (with_decoded(messages)
     .select("message_id", "topic", "publish_ts", F.col("_d.reason").alias("reason"),
             F.col("_d.user_id").alias("user_id"), F.col("_d.ts_s").alias("ts_s"),
             F.col("_d.spend").alias("spend"), F.col("_d.reason").isNull().alias("valid"))
     .write.mode("overwrite").partitionBy("valid").parquet(path))
    return messages.sparkSession.read.schema(
        "message_id bigint, topic string, publish_ts timestamp, reason string, user_id string, "
        "ts_s bigint, spend decimal(18,2), valid boolean").parquet(path)


def ingest_messages(spark: SparkSession, messages: DataFrame, batch_runs: DataFrame, folder: str,
                    batch_id: int = 1, topic: str = "spend-events") -> DataFrame:
    """One batch run over queued messages of ``topic``; returns the stored rows.

    Invalid messages are quarantined with their message_id; valid purchases
    strictly inside the window are stored as purchases, hourly sums and totals.
    """
    from_s, to_s = batch_window(batch_runs, batch_id)
    purchases = decoded_table(messages.where(F.col("topic") == topic), folder).where("valid")
    store_root = os.path.join(folder, "store")
    run_batch(purchases, store_root, from_s, to_s)
    return store.read_datasets(spark, store_root)


def parsed_table(lines: DataFrame, folder: str) -> DataFrame:
    """Parse staged lines once into a table under ``folder`` and read it back; ``kind`` tells kept from rejected lines."""
    path = os.path.join(folder, "parsed")
    parse_staged(lines).write.mode("overwrite").partitionBy("kind").parquet(path)
    return lines.sparkSession.read.schema(
        "line_id bigint, file_id bigint, batch_id bigint, line_no int, user_id string, ts_s bigint, "
        "spend decimal(18,2), reason string, kind string").parquet(path)


def ingest_staged_csv(spark: SparkSession, lines: DataFrame, batch_runs: DataFrame, folder: str,
                      batch_id: int = 1) -> DataFrame:
    """One batch run over the staging files of ``batch_id``; returns the stored rows."""
    from_s, to_s = batch_window(batch_runs, batch_id)
    accepted = parsed_table(lines.where(F.col("batch_id") == batch_id), folder).where("kind = 'kept'")
    store_root = os.path.join(folder, "store")
    run_batch(accepted, store_root, from_s, to_s)
    return store.read_datasets(spark, store_root)


def reaggregate_recent(spark: SparkSession, lines: DataFrame, batch_runs: DataFrame, folder: str) -> DataFrame:
    """Re-aggregate already staged files for every 'reaggregate' run of the log.

    A re-aggregation reads the staging files of the scheduled run sharing its
    end and keeps rows strictly inside its own (shorter) window.  Output is
    stored per batch_id and day, and running it again replaces all of its own
    rows: every day of a window also gets a row without an amount, since only
    partitions with a row are replaced.
    """
    re_runs = batch_runs.where(F.col("kind") == "reaggregate").select(
        F.col("batch_id").alias("re_batch_id"), F.col("from_s").alias("re_from"), F.col("to_s").alias("re_to"))
    sched = batch_runs.where(F.col("kind") == "scheduled").select(
        F.col("batch_id").alias("staged_batch"), F.col("to_s").alias("re_to"))
    plan = broadcast_if_small(re_runs.join(sched, "re_to"))
    accepted = parsed_table(
        lines.join(plan.select(F.col("staged_batch").alias("batch_id")).distinct(), "batch_id", "left_semi"),
        os.path.join(folder, "staged")).where("kind = 'kept'")
    rows = (accepted.join(plan, accepted["batch_id"] == plan["staged_batch"])
            .where((F.col("ts_s") > F.col("re_from")) & (F.col("ts_s") < F.col("re_to")))
            .select(F.col("re_batch_id").alias("batch_id"), "user_id", "ts_s", "spend", "re_to"))
    store_root = os.path.join(folder, "store")
    list_path = store.dataset_path(store_root, "list")
    marks = store.day_marks(plan.select(F.col("re_batch_id").alias("batch_id"), F.col("re_from").alias("from_s"),
                                        F.col("re_to").alias("to_s")))

    def replace(stored: DataFrame, dataset: str, cluster: bool) -> None:
        marked = stored.select("batch_id", "user_id", "ts_s", "spend").unionByName(marks, allowMissingColumns=True)
        store.write_day_partitioned(marked, store.dataset_path(store_root, dataset), "overwrite", ("batch_id",), cluster)

    replace(rows, "list", cluster=False)
    written = store.read_stored(spark, list_path, AMOUNT, (("batch_id", T.LongType()),))
    ends = plan.select(F.col("re_batch_id").alias("batch_id"), "re_to")
    hourly = hourly_spend(written, keys=("batch_id",))
    totals = user_totals(hourly.join(ends, "batch_id"), F.col("re_to"), keys=("batch_id", "re_to")).drop("re_to")
    replace(hourly.withColumnRenamed("hour_s", "ts_s"), "hour", cluster=True)
    replace(totals, "sum", cluster=True)
    return store.read_datasets(spark, store_root, (("batch_id", T.LongType()),))


def full_refresh(tx: DataFrame, store_root: str, as_of_s: int) -> DataFrame:
    """Replace all three stored tables with datasets rebuilt from every usable purchase.

    Each table is written in overwrite mode, so nothing from earlier runs
    survives and a repeated refresh yields the same contents.
    """
    spark = tx.sparkSession
    rows = usable(tx).select("user_id", "ts_s", "spend")
    store.write_day_partitioned(rows, store.dataset_path(store_root, "list"), "overwrite", run="refresh")
    hour_path = store.dataset_path(store_root, "hour")
    store.write_day_partitioned(hourly_spend(rows).withColumnRenamed("hour_s", "ts_s"), hour_path, "overwrite", cluster=True, run="refresh")
    totals = user_totals(store.read_stored(spark, hour_path), as_of_s)
    store.write_day_partitioned(totals, store.dataset_path(store_root, "sum"), "overwrite", cluster=True, run="refresh")
    return store.read_datasets(spark, store_root)


PARTIALS = "user_id string, hour_s long, spend decimal(28,2), from_s long, to_s long, batch_id long"


def write_batch_partials(tx: DataFrame, windows: DataFrame, partials_path: str) -> None:
    """Partial hourly sums per batch window (start included), stored by batch_id.

    Dynamic partition overwrite makes a rerun of a batch replace that batch's
    partials instead of adding to them.  It only replaces partitions that get
    a row, so each window also gets a marker: a row without user and hour that
    keeps the window's bounds.  Rows are dealt out by batch before the write,
    large batches over several tasks, so each task writes few files.
    """
    windows = windows.select("batch_id", "from_s", "to_s")
    rows = rows_in_windows(usable(tx).select("user_id", "ts_s", "spend"), windows, closed="left")
    partials = hourly_spend(rows, keys=("batch_id",)).unionByName(windows, allowMissingColumns=True)
    (partials.hint("rebalance", "batch_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(partials_path))


def read_partials(spark: SparkSession, partials_path: str) -> DataFrame:
    return spark.read.schema(PARTIALS).parquet(partials_path).where(F.col("hour_s").isNotNull())


def incremental_hourly(tx: DataFrame, windows: DataFrame, partials_path: str) -> DataFrame:
    """Hourly sums built batch by batch from stored partials and merged per user and hour."""
    write_batch_partials(tx, windows, partials_path)
    return merge_hourly(read_partials(tx.sparkSession, partials_path))


def covered_spans(batch_runs: DataFrame) -> DataFrame:
    """(batch_id, from_s, to_s): of each run's window, the part that no window starting before it reaches.

    The spans are disjoint and together cover what the windows cover.  A run
    whose window others cover has an empty span.
    """
    before = Window.orderBy("from_s", "batch_id").rowsBetween(Window.unboundedPreceding, -1)  # one row for each run
    start = F.greatest("from_s", F.max("to_s").over(before))
    return batch_runs.where("from_s < to_s").select("batch_id", start.alias("from_s"), F.greatest(start, "to_s").alias("to_s"))


def replay_runs(purchases: DataFrame, batch_runs: DataFrame, folder: str) -> DataFrame:
    """Replay a run log over purchases so every purchase in any window counts once.

    Each run owns the span of its window that no earlier window covers, and
    stores partial hourly sums for it.  Stored partials say what span they are
    for: a replay computes those runs whose span is missing or has changed since,
    all in one pass, and leaves the others.  So a stopped replay may start again,
    a rerun changes nothing, and the log may grow.
    """
    spark = purchases.sparkSession
    path = os.path.join(folder, "partials")
    spans = covered_spans(batch_runs)
    try:
        known = spark.read.schema(PARTIALS).parquet(path).where("hour_s is null").select("batch_id", "from_s", "to_s")
        spans = spans.join(known, ["batch_id", "from_s", "to_s"], "left_anti")
    except AnalysisException:  # nothing is stored yet
        pass
    pending = materialize(spans, "pending-runs")
    if not pending.isEmpty():
        write_batch_partials(purchases, pending, path)
    return merge_hourly(read_partials(spark, path))


__all__ = ["run_batch", "ingest_messages", "ingest_staged_csv", "reaggregate_recent", "full_refresh",
           "incremental_hourly", "covered_spans", "replay_runs"]
