"""Decoding JSON purchase messages by field name, with a reason for each rejection.

A valid payload, trimmed of white space, is one JSON object holding
``timestamp`` (a JSON integer within 64 bits), ``user_id`` (a JSON string)
and ``spend`` (a JSON number); other fields and the order are free.  The
payload is parsed once into a VARIANT and the JSON type of each field is
read from it, so a quoted or fractional timestamp cannot slip through.

Spark's parser stops at the end of the first value and ignores what follows.
So the text is parsed as the first item of a list whose second item is the
text's own hash: if that item is read back, the whole text was one value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourtally.functions.timecols import trim_ws

_INTEGER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT)$"
_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _field_type(v: Column, field: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, f"$[0].{field}", "variant"))


def decode_payloads(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add a ``_d`` struct (reason, user_id, ts_s, spend) decoding column ``payload``.

    reason is null exactly for valid payloads.  The work is staged in three
    projections -- parse once, read the three fields' JSON types once, then
    cheap tests on those -- so that no step repeats the parse.  A parsed text
    that starts with '{' is an object, so the (possibly large) document
    never has its whole schema computed.
    """
    text = F.col("_text")
    own_hash = F.xxhash64(text)
    parsed = (df.withColumn("_text", trim_ws(F.col(payload)))
              .withColumn("_v", F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), own_hash.cast("string"), F.lit("]")))))
    v = F.col("_v")
    typed = parsed.select(
        "*",
        _field_type(v, "timestamp").alias("_ts_t"),
        _field_type(v, "user_id").alias("_user_t"),
        _field_type(v, "spend").alias("_spend_t"),
        F.to_json(F.variant_get(v, "$[0].spend", "variant")).try_cast("decimal(18,2)").alias("_spend"),
        F.try_variant_get(v, "$[0].timestamp", "bigint").alias("_ts"),
        F.try_variant_get(v, "$[0].user_id", "string").alias("_user"),
        F.coalesce(F.try_variant_get(v, "$[1]", "bigint") == own_hash, F.lit(False)).alias("_whole"))
    ts_t, user_t, spend_t = F.col("_ts_t"), F.col("_user_t"), F.col("_spend_t")
    reason = (
        F.when(F.col(payload).isNull(), "null payload")
        .when(text == "", "empty payload")
        .when(v.isNull(), "not json")
        .when(~text.startswith("{"), "not an object")
        .when(~F.col("_whole"), "text after object")
        .when(ts_t.isNull() | (ts_t == "VOID"), "missing timestamp")
        .when(~ts_t.rlike(_INTEGER_TYPES), "timestamp not an integer")
        .when(user_t.isNull() | (user_t == "VOID"), "missing user_id")
        .when(user_t != "STRING", "user_id not a string")
        .when(spend_t.isNull() | (spend_t == "VOID"), "missing spend")
        .when(~spend_t.rlike(_NUMBER_TYPES), "spend not a number")
        .when(F.col("_spend").isNull(), "spend out of range"))
    decided = typed.withColumn("_reason", reason)
    ok = F.col("_reason").isNull()
    out = decided.withColumn("_d", F.struct(
        F.col("_reason").alias("reason"), F.when(ok, F.col("_user")).alias("user_id"),
        F.when(ok, F.col("_ts")).alias("ts_s"), F.when(ok, F.col("_spend")).alias("spend")))
    return out.drop("_text", "_v", "_ts_t", "_user_t", "_spend_t", "_spend", "_ts", "_user", "_whole", "_reason")


def encode_payload(ts_s: Column, user_id: Column, spend: Column) -> Column:
    """JSON object text with fields timestamp, user_id, spend in that order.

    spend is written as a JSON number with two decimals.
    """
    return F.to_json(F.struct(ts_s.alias("timestamp"), user_id.alias("user_id"),
                              spend.cast("decimal(38,2)").alias("spend")))
