"""From raw documents to packed training sequences, in five stages.

Every stage takes (spark, docs, root) and returns a DataFrame that is written
to Parquet and read back as the next one's ``docs``.  All but the last return
the columns they were given, whatever their names.  An empty table stays empty,
and a null text counts as an empty one, which the quality rules reject.  Each of
several equal rows is kept or rejected like the others, until the near duplicates
leave one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourtally.llm import language, line_runs, near_duplicates, packing, quality
from hourtally.llm.tables import share_package, stored

# Share of a text's n-grams that its language must know; random strings have next to none.
LEAST_FIT = 0.2


def _rows(docs: DataFrame) -> DataFrame:
    """``docs`` as text and ``_rest``, so that no column clashes with those an operator adds."""
    return docs.select("text", F.struct(*(c for c in docs.columns if c != "text")).alias("_rest"))


def _columns(docs: DataFrame) -> list:
    return [F.col("text") if c == "text" else F.col("_rest")[c].alias(c) for c in docs.columns]


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    share_package(spark)
    return quality.measured(_rows(docs)).where("kept").select(*_columns(docs))


def drop_unknown_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents written in one of the labelled languages."""
    share_package(spark)
    model = language.train(docs)
    found = language.identified(_rows(docs), model)
    known = (F.col("lang_pred") != language.UNKNOWN) & (F.col("fit") >= LEAST_FIT)
    return found.where(known | F.lit(not model.languages)).select(*_columns(docs))


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without the line runs that an earlier one holds; ``n_chars`` follows the text."""
    share_package(spark)
    edited = line_runs.without_repeated_runs(docs)
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        edited = edited.withColumn("n_chars", F.when(F.col("n_deleted_lines") > 0, length).otherwise(F.col("n_chars")))
    return edited.select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies; rows that repeat id and text count once."""
    share_package(spark)
    kept = near_duplicates.grouped(docs).where("kept").select(
        F.struct(F.col("doc_id").alias("id"), F.col("text_key").alias("text")).alias("key")).distinct()
    keyed = docs.select(F.struct(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("text")).alias("key"),
                        F.struct(*docs.columns).alias("row"))
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def pack_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The tokens of all documents, packed into training sequences."""
    share_package(spark)
    return packing.packed(packing.document_pieces(docs))


STAGES = [
    ("quality rules", drop_low_quality),
    ("language", drop_unknown_language),
    ("repeated lines", delete_repeated_lines),
    ("near duplicates", keep_one_of_near_copies),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
