"""Queued JSON purchase messages: decoding, quarantine and encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourtally.functions.payloads import decode_payloads, encode_payload

MAIN_TOPIC = "spend-events"
ALL_TOPICS = ("spend-events", "spend-events-eu", "spend-events-replay")


def with_decoded(messages: DataFrame) -> DataFrame:
    """Add a ``_d`` struct (reason, user_id, ts_s, spend); reason is null for valid messages."""
    return decode_payloads(messages, "payload")


def keep_rows(df: DataFrame, condition) -> DataFrame:
    """Rows meeting ``condition``, dropped by a generator rather than a filter.

    A filter on a decoded column would be pushed below the decoding
    projections and inline the decode into the predicate; a generator keeps
    the decode computed once per row.
    """
    return df.withColumn("_keep", F.explode(F.when(condition, F.array(F.lit(True))).otherwise(
        F.array().cast("array<boolean>")))).drop("_keep")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Valid purchases by field name: (message_id, topic, user_id, ts_s, spend).

    The decoded fields come out of a generator, so a caller's filter on them
    stays above the decoding instead of repeating it for each field it names.
    """
    valid = F.explode(F.when(F.col("_d.reason").isNull(), F.array("_d"))).alias("_d")
    return with_decoded(messages).select("message_id", "topic", valid).select(
        "message_id", "topic", F.col("_d.user_id").alias("user_id"), F.col("_d.ts_s").alias("ts_s"),
        F.col("_d.spend").alias("spend"))


def quarantine(messages: DataFrame) -> DataFrame:
    """Every message that is not a valid purchase, with the first problem found."""
    d = with_decoded(messages)
    return keep_rows(d, F.col("_d.reason").isNotNull()).select(
        "message_id", "topic", "publish_ts", F.col("_d.reason").alias("reason"))


def encode_transactions(tx: DataFrame) -> DataFrame:
    """One JSON message per purchase with time and amount: fields timestamp, user_id, spend."""
    return (tx.where(F.col("ts_s").isNotNull() & F.col("spend").isNotNull())
            .select(encode_payload(F.col("ts_s"), F.col("user_id"), F.col("spend")).alias("message")))


def write_messages(messages: DataFrame, folder: str) -> None:
    """Write messages as text lines, one message per line."""
    messages.select("message").write.mode("errorifexists").text(folder)
