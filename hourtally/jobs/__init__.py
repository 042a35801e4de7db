"""Ready-to-run jobs: each reads the input tables under ``root`` and returns a DataFrame.

Every job takes ``(spark, root)``, where ``root`` is the folder holding the
input tables (``transactions.parquet``, ``spend_messages.parquet`` and so
on), plus keyword parameters with the defaults described below.  Jobs that
store tables, stage files or run streams write under a fresh folder inside
the session's work folder (see :func:`hourtally.session.work_root`) and
return what they stored, read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourtally.functions.timecols import HOUR
from hourtally.operators import (audits, lookup, monitoring, percentiles, profiles, queues, ranges, requests,
                                 rollup, served, synth)
from hourtally.operators.windows import rows_in_windows, scheduled
from hourtally.plans import batch
from hourtally.schema import TOTAL, TRANSACTIONS
from hourtally.session import new_run_folder
from hourtally.sources import bulkload, messages, staging, store
from hourtally.streaming import aggregates, feeds, staged_files
from hourtally.tables import read_table

# A batch window used by the window and single-user reports: 2025-06-05
# 00:30:00 to 2025-06-20 12:30:00 UTC, deliberately not on the hour.
WINDOW_FROM_S = 1749083400
WINDOW_TO_S = 1750422600
# The heaviest user, used by the single-user reads.
DEFAULT_USER = "u5"
# Stamp of the per-user totals written by a full refresh or export:
# 2025-06-29 00:00:00 UTC, after the data's span.
AS_OF_S = 1751155200
# Ten hours of load-test purchases: 2025-06-05 00:00 to 10:00 UTC.
LOAD_FROM_S = 1749081600
LOAD_TO_S = 1749117600
LOAD_SEED = 20250605


def _tx(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "transactions")


# ---------------------------------------------------------------- rollups

def hourly_spend(spark: SparkSession, root: str, from_s: int = WINDOW_FROM_S,
                 to_s: int = WINDOW_TO_S) -> DataFrame:
    """Spend per user and UTC hour over one batch window, both bounds excluded."""
    return rollup.hourly_spend(rollup.batch_rows(_tx(spark, root), from_s, to_s))


def user_totals(spark: SparkSession, root: str, from_s: int = WINDOW_FROM_S,
                to_s: int = WINDOW_TO_S) -> DataFrame:
    """Spend per user over one batch window, stamped with the window end."""
    return rollup.user_totals(hourly_spend(spark, root, from_s, to_s), to_s)


def batch_range_filter(spark: SparkSession, root: str, from_s: int = WINDOW_FROM_S,
                       to_s: int = WINDOW_TO_S, closed: str = "neither") -> DataFrame:
    """The purchases of one batch window, columns unchanged."""
    return rollup.batch_rows(_tx(spark, root), from_s, to_s, closed)


def batch_user_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per-user totals of every scheduled window of the run log, both bounds excluded."""
    runs = scheduled(read_table(spark, root, "batch_runs"))
    rows = rows_in_windows(rollup.usable(_tx(spark, root)).select("user_id", "ts_s", "spend"), runs,
                           closed="neither")
    return (rows.groupBy("batch_id", "user_id", "to_s")
            .agg(F.sum("spend").cast(TOTAL).alias("spend"))
            .select("batch_id", "user_id", F.col("to_s").alias("ts_s"), "spend"))


def incremental_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly spend merged from per-batch partials of the scheduled windows (start included)."""
    runs = scheduled(read_table(spark, root, "batch_runs"))
    folder = new_run_folder(spark, "incremental-hourly")
    return batch.incremental_hourly(_tx(spark, root), runs, os.path.join(folder, "partials"))


# ---------------------------------------------------------- single-user reads

def list_transactions(spark: SparkSession, root: str, user_id: str = DEFAULT_USER,
                      from_s: int = WINDOW_FROM_S, to_s: int = WINDOW_TO_S) -> DataFrame:
    """One user's purchases with from_s <= ts_s < to_s."""
    return lookup.list_transactions(_tx(spark, root), user_id, from_s, to_s).select("ts_s", "spend")


def hourly_series(spark: SparkSession, root: str, user_id: str = DEFAULT_USER,
                  from_s: int = WINDOW_FROM_S, to_s: int = WINDOW_TO_S) -> DataFrame:
    """One user's hourly sums whose bucket start lies in [from_s, to_s)."""
    return lookup.hourly_series(_tx(spark, root), user_id, from_s, to_s)


def range_sum(spark: SparkSession, root: str, user_id: str = DEFAULT_USER,
              from_s: int = WINDOW_FROM_S, to_s: int = WINDOW_TO_S) -> DataFrame:
    """One user's total over whole hourly buckets starting in [from_s, to_s)."""
    return lookup.range_sum(_tx(spark, root), user_id, from_s, to_s)


def range_sum_raw(spark: SparkSession, root: str, user_id: str = DEFAULT_USER,
                  from_s: int = WINDOW_FROM_S, to_s: int = WINDOW_TO_S) -> DataFrame:
    """One user's total over raw purchases in [from_s, to_s)."""
    return lookup.range_sum_raw(_tx(spark, root), user_id, from_s, to_s)


# ------------------------------------------------------------- requests

def resolve_time_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Both bounds of every logged request, resolved to epoch seconds."""
    return requests.resolve_time_ranges(read_table(spark, root, "range_requests")).select(
        "request_id", "from_s", "to_s")


def _requests(spark: SparkSession, root: str, kind: str) -> DataFrame:
    return requests.of_kind(read_table(spark, root, "range_requests"), kind)


def answer_list_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every 'list' request answered: the user's purchases in its range."""
    return requests.answer_list(_requests(spark, root, "list"), _tx(spark, root))


def answer_hour_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every 'hour' request answered: hourly sums whose bucket start is in its range."""
    return requests.answer_hour(_requests(spark, root, "hour"), rollup.hourly_spend(_tx(spark, root)))


def answer_sum_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every 'sum' request answered from the hourly rollup by bucket start."""
    return requests.answer_sum_from_purchases(_requests(spark, root, "sum"), _tx(spark, root))


def rollup_vs_raw_range_gap(spark: SparkSession, root: str) -> DataFrame:
    """Rollup-based against raw total for every answerable 'sum' request."""
    return requests.rollup_vs_raw(_requests(spark, root, "sum"), _tx(spark, root))


def answers_as_served(spark: SparkSession, root: str) -> DataFrame:
    """Every 'hour' and 'sum' request answered from the hourly sums stored when it arrived, and from those of all runs."""
    path = os.path.join(new_run_folder(spark, "dated-hours"), "hour")
    sums = served.dated_hourly_sums(_tx(spark, root), read_table(spark, root, "batch_runs"))
    store.write_day_partitioned(sums.withColumnRenamed("hour_s", "ts_s"), path, cluster=True)
    stored = spark.read.schema("user_id string, ts_s long, visible_ts timestamp, spend decimal(28,2), hours int, day date").parquet(path)
    asked = read_table(spark, root, "range_requests").where(F.col("kind").isin("hour", "sum"))
    return served.answers_as_served(requests.resolve_time_ranges(asked),
                                    stored.drop("day").withColumnRenamed("ts_s", "hour_s"))


def answer_percentile_requests(spark: SparkSession, root: str, ps: tuple[float, ...] = percentiles.DEFAULT_PS) -> DataFrame:
    """Spend percentiles for the user and range of every request, from sketches stored per user and hour."""
    path = os.path.join(new_run_folder(spark, "hourly-sketches"), "sketches")
    sketches = percentiles.hourly_sketches(_tx(spark, root))
    store.write_day_partitioned(sketches.withColumnRenamed("hour_s", "ts_s"), path, cluster=True)
    stored = spark.read.schema("user_id string, ts_s long, sketch binary, day date").parquet(path)
    return percentiles.range_percentiles(requests.resolve_time_ranges(read_table(spark, root, "range_requests")),
                                         stored.drop("day").withColumnRenamed("ts_s", "hour_s"), ps)


# ----------------------------------------------------------- percentiles

def spend_percentiles_exact(spark: SparkSession, root: str) -> DataFrame:
    """Exact 50th, 90th and 99th spend percentiles per user."""
    return percentiles.exact_percentiles(_tx(spark, root))


def spend_percentiles_sketch(spark: SparkSession, root: str) -> DataFrame:
    """Sketched spend percentiles per user, within 1% rank error."""
    return percentiles.approx_percentiles(_tx(spark, root))


def spend_percentiles_batch_weighted(spark: SparkSession, root: str) -> DataFrame:
    """Median estimate per user from per-batch medians weighted by batch counts."""
    return percentiles.batch_weighted_median(_tx(spark, root), read_table(spark, root, "batch_runs"))


# ------------------------------------------------------------------ audits

def same_second_versions(spark: SparkSession, root: str) -> DataFrame:
    """User-second keys holding more than one purchase."""
    return audits.same_second_versions(_tx(spark, root))


def batch_boundary_losses(spark: SparkSession, root: str) -> DataFrame:
    """Purchases on scheduled window bounds, which open windows never ingest."""
    return audits.batch_boundary_losses(_tx(spark, root), read_table(spark, root, "batch_runs"))


def late_arrivals_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Per scheduled batch: purchases that arrived after it ran."""
    return audits.late_arrivals_by_batch(_tx(spark, root), read_table(spark, root, "batch_runs"))


def late_hour_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Hours whose sum changes once late purchases count."""
    return audits.late_hour_corrections(_tx(spark, root), read_table(spark, root, "batch_runs"))


def unusual_spend_hours(spark: SparkSession, root: str, factor: float = 5) -> DataFrame:
    """Hours in which a user spent more than ``factor`` times the mean of the active hours of the week before."""
    return audits.unusual_hours(rollup.hourly_spend(_tx(spark, root)), factor)


# -------------------------------------------------------------- monitoring

def compare_run_schedules(spark: SparkSession, root: str, lengths: tuple[int, ...] = monitoring.SCHEDULE_HOURS,
                          wait_s: int = monitoring.WAIT_S) -> DataFrame:
    """How late purchases would show, and how many would be missed, with batches of each of ``lengths`` hours."""
    return monitoring.compare_schedules(_tx(spark, root), lengths, wait_s)


def store_read_load(spark: SparkSession, root: str) -> DataFrame:
    """Store cells that the logged requests of each hour read."""
    asked = requests.resolve_time_ranges(read_table(spark, root, "range_requests"))
    return monitoring.read_load(asked, read_table(spark, root, "kv_cells"))


# -------------------------------------------------------------- profiles

def user_profiles_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Profiles flattened to (user_id, scale, usable)."""
    return profiles.flatten_profiles(read_table(spark, root, "user_profiles"))


def estimate_user_scale(spark: SparkSession, root: str) -> DataFrame:
    """Observed mean gap between purchases per user."""
    return profiles.estimate_scale(_tx(spark, root))


def profile_vs_observed_rate(spark: SparkSession, root: str) -> DataFrame:
    """Configured against observed mean purchase gap per profiled user."""
    return profiles.compare_rates(read_table(spark, root, "user_profiles"), _tx(spark, root))


def generate_load_test_spend(spark: SparkSession, root: str, from_s: int = LOAD_FROM_S,
                             to_s: int = LOAD_TO_S, seed: int = LOAD_SEED) -> DataFrame:
    """Seeded synthetic purchases for every usable profile."""
    flat = profiles.flatten_profiles(read_table(spark, root, "user_profiles"))
    return synth.generate_spend(flat, from_s, to_s, seed)


def generate_spend_like_observed(spark: SparkSession, root: str, from_s: int = LOAD_FROM_S,
                                 to_s: int = LOAD_TO_S, seed: int = LOAD_SEED) -> DataFrame:
    """Seeded synthetic purchases at each user's observed rate."""
    observed = (profiles.estimate_scale(_tx(spark, root)).where(F.col("observed_scale") > 0)
                .select("user_id", F.col("observed_scale").alias("scale")))
    return synth.generate_spend(observed, from_s, to_s, seed)


# --------------------------------------------------------------- messages

def _messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "spend_messages")


def json_decode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Valid purchases of every message, decoded by field name."""
    return messages.decode_messages(_messages(spark, root))


def message_quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Every invalid message with the reason it was set aside."""
    return messages.quarantine(_messages(spark, root))


def json_encode_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Purchases as JSON messages, written as text lines and read back."""
    folder = new_run_folder(spark, "json-encode")
    messages.write_messages(messages.encode_transactions(_tx(spark, root)), folder)
    return spark.read.text(folder).select(F.col("value").alias("message"))


def stage_messages_to_csv(spark: SparkSession, root: str, topic: str = messages.MAIN_TOPIC) -> DataFrame:
    """One topic's valid messages staged as a CSV file in message order, read back numbered."""
    folder = new_run_folder(spark, "stage-messages")
    decoded = messages.decode_messages(_messages(spark, root).where(F.col("topic") == topic))
    staging.write_staging_file(decoded, folder, order_by=("message_id",))
    return staging.read_staging_lines(spark, folder)


def ingest_message_batch(spark: SparkSession, root: str, batch_id: int = 1,
                         topic: str = messages.MAIN_TOPIC) -> DataFrame:
    """One batch run over queued messages; the stored rows tagged by dataset."""
    return batch.ingest_messages(spark, _messages(spark, root), read_table(spark, root, "batch_runs"),
                                 new_run_folder(spark, "ingest-messages"), batch_id, topic)


def incremental_batch_runs(spark: SparkSession, root: str) -> DataFrame:
    """The run log replayed over the main feed; each purchase counts once."""
    folder = new_run_folder(spark, "replay")
    decoded = batch.decoded_table(_messages(spark, root).where(F.col("topic") == messages.MAIN_TOPIC), folder)
    purchases = decoded.where("valid").select("user_id", "ts_s", "spend")
    return batch.replay_runs(purchases, read_table(spark, root, "batch_runs"), folder)


def queue_overflow_report(spark: SparkSession, root: str, limit: int = 20) -> DataFrame:
    """What queues of ``limit`` messages drop between the scheduled runs, per topic and run."""
    decoded = messages.with_decoded(_messages(spark, root)).select("topic", "publish_ts", "message_id", F.col("_d.spend").alias("spend"))
    return queues.overflow(decoded, scheduled(read_table(spark, root, "batch_runs")), limit)


def recover_from_replay(spark: SparkSession, root: str) -> DataFrame:
    """All live purchases of the feeds, and those that only a replay delivered."""
    return queues.with_replayed(messages.decode_messages(_messages(spark, root)))


# ------------------------------------------------------------ CSV staging

def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "staged_lines")


def csv_scan_staged(spark: SparkSession, root: str) -> DataFrame:
    """Staged lines read by header name, unconvertible fields null."""
    return staging.scan_staged(_lines(spark, root))


def csv_drop_malformed(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed staged rows only."""
    return staging.accepted_rows(_lines(spark, root))


def csv_reject_report(spark: SparkSession, root: str) -> DataFrame:
    """Malformed staged lines with file, batch, line number and reason."""
    return staging.rejected_lines(_lines(spark, root))


def csv_write_staging(spark: SparkSession, root: str, from_s: int = WINDOW_FROM_S,
                      to_s: int = WINDOW_TO_S) -> DataFrame:
    """One window's purchases staged as a CSV file, read back as lines."""
    folder = new_run_folder(spark, "csv-staging")
    rows = rollup.usable(rollup.batch_rows(_tx(spark, root), from_s, to_s))
    staging.write_staging_file(rows, folder)
    return staging.read_staging_lines(spark, folder).select("line")


def ingest_staged_csv_batch(spark: SparkSession, root: str, batch_id: int = 1) -> DataFrame:
    """One batch run over staged CSV files; the stored rows tagged by dataset."""
    return batch.ingest_staged_csv(spark, _lines(spark, root), read_table(spark, root, "batch_runs"),
                                   new_run_folder(spark, "ingest-csv"), batch_id)


def reaggregate_recent_window(spark: SparkSession, root: str) -> DataFrame:
    """Every 'reaggregate' run redone over its scheduled run's staging files."""
    return batch.reaggregate_recent(spark, _lines(spark, root), read_table(spark, root, "batch_runs"),
                                    new_run_folder(spark, "reaggregate"))


# ------------------------------------------------------------------ store

def full_refresh_store(spark: SparkSession, root: str, as_of_s: int = AS_OF_S) -> DataFrame:
    """The three stored datasets rebuilt from all purchases, replacing any earlier contents."""
    store_root = new_run_folder(spark, "store")
    return batch.full_refresh(_tx(spark, root), store_root, as_of_s)


def day_partitioned_append(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    """All purchases appended ``k`` times to a day-partitioned table, read back."""
    path = new_run_folder(spark, "append")
    tx = _tx(spark, root)
    for _ in range(k):
        store.write_day_partitioned(tx, path, "append")
    schema = T.StructType(TRANSACTIONS.fields + [T.StructField("day", T.DateType())])
    return spark.read.schema(schema).parquet(path)


def load_test_run(spark: SparkSession, root: str, from_s: int = LOAD_FROM_S, to_s: int = LOAD_TO_S,
                  seed: int = LOAD_SEED) -> DataFrame:
    """End-to-end load test over the profiles: reset, generate, publish, stage, aggregate.

    Ten hours of purchases are generated, published as JSON message lines,
    decoded, staged as one CSV file, read back and aggregated into a fresh
    store, whose rows are returned tagged by dataset.
    """
    folder = new_run_folder(spark, "load-test")
    generated = generate_load_test_spend(spark, root, from_s, to_s, seed)
    feed = os.path.join(folder, "feed")
    messages.write_messages(messages.encode_transactions(generated), feed)
    published = (spark.read.text(feed)
                 .select(F.monotonically_increasing_id().alias("message_id"), F.lit(messages.MAIN_TOPIC).alias("topic"),
                         F.current_timestamp().alias("publish_ts"), F.col("value").alias("payload")))
    staged = os.path.join(folder, "staging")
    staging.write_staging_file(messages.decode_messages(published), staged)
    purchases = staging.accepted_rows(staging.as_staged_lines(staging.read_staging_lines(spark, staged)))
    store_root = os.path.join(folder, "store")
    batch.run_batch(purchases, store_root, from_s, to_s)
    return store.read_datasets(spark, store_root)


# -------------------------------------------------------------- streaming

def drain_message_stream(spark: SparkSession, root: str) -> DataFrame:
    """Drain the main feed as a stream into purchases and quarantine tables; purchases read back."""
    folder = new_run_folder(spark, "drain")
    feeds.drain_once(spark, feeds.message_table_stream(spark, root, [messages.MAIN_TOPIC]), folder)
    return feeds.read_epochs(spark, os.path.join(folder, "purchases"), feeds.PURCHASES_SCHEMA).drop("epoch")


# Consumers of the feed and the topics each one reads.
CONSUMERS = {"main": [messages.MAIN_TOPIC], "all-feeds": list(messages.ALL_TOPICS)}


def fanout_consumers(spark: SparkSession, root: str) -> DataFrame:
    """Each consumer drains its own topics with its own checkpoint; rows tagged by consumer."""
    folder = new_run_folder(spark, "fanout")
    out = None
    for name, topics in CONSUMERS.items():
        sub = os.path.join(folder, name)
        feeds.drain_once(spark, feeds.message_table_stream(spark, root, topics), sub)
        rows = feeds.read_epochs(spark, os.path.join(sub, "purchases"), feeds.PURCHASES_SCHEMA).select(
            F.lit(name).alias("consumer"), "message_id", "user_id", "ts_s", "spend")
        out = rows if out is None else out.unionByName(rows)
    return out


def stream_hourly_spend(spark: SparkSession, root: str, delay: str = "1 hour") -> DataFrame:
    """Hourly spend on event time, final once the watermark passes the hour."""
    folder = new_run_folder(spark, "stream-hourly")
    stream = aggregates.decoded_stream(feeds.message_table_stream(feeds.stream_session(spark), root, [messages.MAIN_TOPIC]))
    q = aggregates.start_append(aggregates.hourly_with_delay(stream, delay), os.path.join(folder, "hourly"),
                                os.path.join(folder, "checkpoint"))
    q.awaitTermination()
    return spark.read.schema("user_id string, hour_s bigint, spend decimal(28,2)").parquet(
        os.path.join(folder, "hourly"))


def stream_hourly_spend_complete(spark: SparkSession, root: str) -> DataFrame:
    """Hourly spend that never drops late messages; each changed hour is restated."""
    folder = new_run_folder(spark, "stream-hourly-all")
    stream = aggregates.decoded_stream(feeds.message_table_stream(feeds.stream_session(spark), root, [messages.MAIN_TOPIC]))
    stream = stream.withColumn("hour_s", F.col("ts_s") - F.pmod(F.col("ts_s"), F.lit(HOUR)))
    path = os.path.join(folder, "hourly")
    aggregates.restating_aggregate(stream, ["user_id", "hour_s"], [F.sum("spend").cast(TOTAL).alias("spend")],
                                   path, os.path.join(folder, "checkpoint")).awaitTermination()
    published = feeds.read_epochs(spark, path, "user_id string, hour_s bigint, spend decimal(28,2)")
    return aggregates.latest_rows(published, ["user_id", "hour_s"])


def stream_user_totals(spark: SparkSession, root: str) -> DataFrame:
    """Running purchases and spend per user over the main feed."""
    folder = new_run_folder(spark, "stream-totals")
    stream = aggregates.decoded_stream(feeds.message_table_stream(feeds.stream_session(spark), root, [messages.MAIN_TOPIC]))
    path = os.path.join(folder, "totals")
    aggregates.restating_aggregate(stream, ["user_id"], [F.count("*").alias("purchases"),
                                                         F.sum("spend").cast(TOTAL).alias("spend")],
                                   path, os.path.join(folder, "checkpoint")).awaitTermination()
    published = feeds.read_epochs(spark, path, "user_id string, purchases bigint, spend decimal(28,2)")
    return aggregates.latest_rows(published, ["user_id"])


def stream_spend_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Per-user spend percentiles merged from sketches stored per stream trigger."""
    folder = new_run_folder(spark, "stream-sketches")
    stream = aggregates.decoded_stream(feeds.message_table_stream(spark, root, [messages.MAIN_TOPIC]))
    path = os.path.join(folder, "sketches")
    aggregates.sketch_stream(stream, path, os.path.join(folder, "checkpoint")).awaitTermination()
    stored = feeds.read_epochs(spark, path, "user_id string, sketch binary")
    return percentiles.sketch_percentiles(percentiles.merge_sketches(stored))


def stream_late_drop_audit(spark: SparkSession, root: str, delay: str = "1 hour", triggers: int = 6) -> DataFrame:
    """Main-feed messages that the hourly stream dropped as late, per user and hour.

    The feed arrives again in order of publish time, in ``triggers`` parts of
    equal length, whatever files hold it.  The hours that the stream closed are
    then compared with all messages of the feed.
    """
    folder = new_run_folder(spark, "stream-late")
    path, checkpoint = os.path.join(folder, "hourly"), os.path.join(folder, "checkpoint")
    session = feeds.stream_session(spark)
    feed = _messages(spark, root).where(F.col("topic") == messages.MAIN_TOPIC)
    query = None
    for landing in feeds.arrivals(feed, os.path.join(folder, "landing"), triggers):
        stream = aggregates.decoded_stream(feeds.message_stream(session, landing, glob=None))
        query = aggregates.start_append(aggregates.hourly_with_delay(stream, delay), path, checkpoint)
        query.awaitTermination()
    emitted = spark.read.schema("user_id string, hour_s bigint, spend decimal(28,2), messages bigint").parquet(path)
    return aggregates.late_drops(emitted, messages.decode_messages(feed), aggregates.final_before(query))


def stream_staged_csv_files(spark: SparkSession, root: str) -> DataFrame:
    """Every staging file landed as a file of its own and ingested as a stream, a few files at a time."""
    folder = new_run_folder(spark, "landed-csv")
    landing = os.path.join(folder, "landing")
    staged_files.land(_lines(spark, root), landing)
    return staged_files.ingest_landed(spark, landing, os.path.join(folder, "ingest"), max_files_per_trigger=25)


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what job ``name`` returns, kept beside the job code as ``name.sql``.

    The SQL reads the input tables as views named after them; tests compare
    each job with it.
    """
    with open(os.path.join(os.path.dirname(__file__), f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
