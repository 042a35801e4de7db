"""Declared schemas of the tables the package reads and writes."""

from pyspark.sql import types as T

AMOUNT = T.DecimalType(18, 2)
# Sums of DECIMAL(18,2) widen by ten digits, as Spark's sum() does.
TOTAL = T.DecimalType(28, 2)

TRANSACTIONS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("ts_s", T.LongType()),
    T.StructField("spend", AMOUNT),
    T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("source", T.StringType()),
])

SPEND_MESSAGES = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("publish_ts", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

STAGED_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

KV_CELLS = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("cell_ts", T.TimestampType()),
])

RANGE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_ts", T.TimestampType()),
    T.StructField("kind", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("from_expr", T.StringType()),
    T.StructField("to_expr", T.StringType()),
])

USER_PROFILES = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("user_info", T.StructType([T.StructField("scale", T.DoubleType())])),
])

BATCH_RUNS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("from_s", T.LongType()),
    T.StructField("to_s", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("started_ts", T.TimestampType()),
])

# Rows the batch job stores: purchases, hourly sums and per-user totals share
# one shape, (user_id, ts_s, spend); ts_s is the purchase second, the hour
# start or the batch end.
STORED = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("ts_s", T.LongType()),
    T.StructField("spend", TOTAL),
])

PURCHASE = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("ts_s", T.LongType()),
    T.StructField("spend", AMOUNT),
])

TABLE_SCHEMAS = {
    "transactions": TRANSACTIONS,
    "spend_messages": SPEND_MESSAGES,
    "staged_lines": STAGED_LINES,
    "kv_cells": KV_CELLS,
    "range_requests": RANGE_REQUESTS,
    "user_profiles": USER_PROFILES,
    "batch_runs": BATCH_RUNS,
}
