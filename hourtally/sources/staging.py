"""CSV staging files: parsing staged lines by header, validation, rejects and writing.

A staging file arrives as rows of ``staged_lines`` (file_id, line_no, line).
Line 1 of each file is its header and names the columns in any order.  Each
line is matched with its file's header through a join on file_id -- the
header table has one row per file and is broadcast when a count shows it
small -- so a file of any size is parsed in parallel rather than inside one
group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourtally.functions.amounts import AMOUNT_RE, INTEGER_RE, amount_text
from hourtally.functions.csvtext import quote_field, split_fields, strip_cr
from hourtally.functions.timecols import trim_ws
from hourtally.session import broadcast_if_small
from hourtally.sources.messages import keep_rows

HEADER = "timestamp,user_id,spend"


def _field(fields, names, name: str):
    return F.get(fields, F.array_position(names, F.lit(name)).cast("int") - 1)


def parse_staged(lines: DataFrame) -> DataFrame:
    """Every staged line with its parse: typed fields, a kind and a rejection reason.

    kind is 'header' (line 1, or a line equal to it), 'blank', 'kept' or
    'rejected'.  user_id, ts_s and spend are the typed fields (null when
    missing or unconvertible); reason is set for rejected lines only.
    """
    text = lines.withColumn("_text", strip_cr(F.col("line")))
    headers = (text.where(F.col("line_no") == 1)
               .select("file_id", F.col("_text").alias("_header"))
               .withColumn("_names", split_fields(F.col("_header"))))
    parsed = (text.join(broadcast_if_small(headers), "file_id", "left")
              .withColumn("_fields", split_fields(F.col("_text"))))
    fields, names = F.col("_fields"), F.col("_names")
    parsed = (parsed
              .withColumn("_ts_text", trim_ws(_field(fields, names, "timestamp")))
              .withColumn("_spend_text", trim_ws(_field(fields, names, "spend"))))
    ts_s = F.when(F.col("_ts_text").rlike(INTEGER_RE), F.col("_ts_text").try_cast("long"))
    spend = F.when(F.col("_spend_text").rlike(AMOUNT_RE), F.col("_spend_text").try_cast("decimal(18,2)"))
    parsed = parsed.select(
        "line_id", "file_id", "batch_id", "line_no", "line", "_text", "_header",
        F.size(fields).alias("_n"), F.size(names).alias("_width"),
        F.nullif(_field(fields, names, "user_id"), F.lit("")).alias("user_id"), ts_s.alias("ts_s"),
        spend.alias("spend"))
    is_header = (F.col("line_no") == 1) | (F.col("_text") == F.col("_header"))
    is_blank = trim_ws(F.col("_text")) == ""
    reason = (F.when(F.col("_header").isNull(), "file has no header")
              .when(F.col("_n") != F.col("_width"), "wrong field count")
              .when(F.col("ts_s").isNull(), "bad timestamp")
              .when(F.col("spend").isNull(), "bad spend")
              .when(F.col("user_id").isNull(), "empty user_id"))
    kind = (F.when(is_header, "header").when(is_blank, "blank")
            .when(reason.isNull(), "kept").otherwise("rejected"))
    return parsed.select("line_id", "file_id", "batch_id", "line_no", "user_id", "ts_s", "spend",
                         kind.alias("kind"), F.when(kind == "rejected", reason).alias("reason"))


def data_lines(lines: DataFrame) -> DataFrame:
    """The parse of every line that is neither blank nor a header."""
    return keep_rows(parse_staged(lines), F.col("kind").isin("kept", "rejected"))


def scan_staged(lines: DataFrame) -> DataFrame:
    """Permissive read: one row per non-blank, non-header line, unconvertible fields null."""
    return data_lines(lines).select("line_id", "file_id", "batch_id", "user_id", "ts_s", "spend")


def accepted_rows(lines: DataFrame) -> DataFrame:
    """Well-formed rows only: right field count, integer time, decimal amount, non-empty user."""
    return (keep_rows(parse_staged(lines), F.col("kind") == "kept")
            .select("line_id", "file_id", "batch_id", "user_id", "ts_s", "spend"))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Malformed lines set aside with their file, batch, line number and reason."""
    return (keep_rows(parse_staged(lines), F.col("kind") == "rejected")
            .select("line_id", "file_id", "batch_id", "line_no", "reason"))


def line_text(rows: DataFrame):
    """Staging line ``ts_s,user_id,spend`` with minimal quoting, as a column."""
    return F.concat_ws(",", F.col("ts_s").cast("string"), quote_field(F.col("user_id")),
                       amount_text(F.col("spend")))


def write_staging_file(rows: DataFrame, folder: str, order_by: tuple[str, ...] = ()) -> None:
    """Write purchases as one CSV staging file with a header, replacing the previous one.

    The file is a folder of parts that follow each other by number, each
    written by its own task: the first holds the header alone, the others the
    lines, in ``order_by`` order (any order when empty).  Lines keep spaces in
    user ids and quote minimally.
    """
    lines = rows.select(line_text(rows).alias("line"), *order_by)
    if order_by:
        lines = lines.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    header = rows.sparkSession.createDataFrame([(HEADER,)], "line string").coalesce(1)
    header.union(lines.select("line")).write.mode("overwrite").text(folder)


def read_staging_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(line_no, line) of a staging file, numbered from 1 through all its parts.

    Spark reads the parts in any order, but the lines of one block of a part
    together and in order.  A running count over the blocks therefore numbers
    the lines where they are.
    """
    name = F.col("_metadata.file_name")
    block = F.struct(F.regexp_extract(name, r"part-(\d+)", 1).cast("long").alias("part"), name.alias("name"),
                     F.col("_metadata.file_block_start").alias("at"))
    lines = spark.read.text(folder).select(block.alias("_block"), F.col("value").alias("line"),
                                           F.monotonically_increasing_id().alias("_id"))
    blocks = lines.groupBy("_block").agg(F.count("*").alias("n"), F.min("_id").alias("first"))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = blocks.select("_block", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("_shift"))
    return lines.join(broadcast_if_small(shifts), "_block").select(
        (F.col("_id") + F.col("_shift")).cast("int").alias("line_no"), "line")


def as_staged_lines(lines: DataFrame, file_id: int = 1, batch_id: int = 1) -> DataFrame:
    """Lines of one staging file (line_no, line) in the layout that :func:`parse_staged` reads."""
    return lines.select(F.col("line_no").cast("long").alias("line_id"), F.lit(file_id).cast("long").alias("file_id"),
                        F.lit(batch_id).cast("long").alias("batch_id"), "line_no", "line")
