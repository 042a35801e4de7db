"""The corpus operators applied to a folder's ``documents`` table, whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourtally.llm import (filter_audit, fingerprints, interpolated_lm, language, licenses, line_runs, near_duplicates,
                           packing, piece_encoding, quality, simhash, token_store)
from hourtally.llm.tables import fold, share_package
from hourtally.session import new_run_folder


def documents(spark: SparkSession, root: str) -> DataFrame:
    share_package(spark)
    return spark.read.parquet(f"{root}/documents.parquet")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """How much each document repeats itself, and whether it passes the quality rules."""
    return quality.measured(documents(spark, root), keep=["doc_id"])


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    docs = documents(spark, root)
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    model = language.train(docs.where(~held_out))
    found = language.identified(docs.select("doc_id", "text", held_out.alias("held_out")), model,
                                keep=["doc_id", "held_out"])
    return found


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents' tokens packed into sequences of at most 1,024."""
    return packing.packed(packing.document_pieces(documents(spark, root)))


def stored_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token ids, written to a token store and read back."""
    path = new_run_folder(spark, "token-store")
    token_store.write_documents(documents(spark, root), path)
    return token_store.read_documents(spark, path, digests=True)


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    return piece_encoding.encoded(documents(spark, root), digests=True, keep=["doc_id"])


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to, and whether it stands for the group."""
    return near_duplicates.grouped(documents(spark, root)).drop("text_key")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is under an n-gram model of six sevenths of all documents."""
    part = fold("doc_id", 7)
    role = F.when(part == 2, interpolated_lm.UNSEEN).when(part == 3, interpolated_lm.TUNING).otherwise(interpolated_lm.COUNTED)
    found = interpolated_lm.scored(documents(spark, root).select("doc_id", "text", role.alias("role")), "role")
    return found.select("doc_id", (F.col("role") == interpolated_lm.UNSEEN).alias("held_out"), "n_tokens", "n_known",
                        "train_tokens", "base_score", "score")


def line_run_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Each document's text without the line runs that an earlier document, or the text itself, already holds."""
    docs = documents(spark, root).select("doc_id", "text", F.length("text").alias("n_chars_before"))
    return line_runs.without_repeated_runs(docs).select(
        "doc_id", "n_deleted_lines", "n_chars_before", F.length("text").cast("long").alias("n_chars"), "text")


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices of each document."""
    return licenses.scanned(documents(spark, root))


def fingerprint_stability(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint, and how far an edit or another document changes it."""
    return fingerprints.edit_sensitivity(documents(spark, root))


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash of each document and the group of documents that differ from it in few bits."""
    found = simhash.grouped(documents(spark, root))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five filters remove from the documents of each language, in every order of the filters."""
    share_package(spark)
    return filter_audit.audited(spark, f"{root}/documents.parquet", spark.read.parquet(f"{root}/labels.parquet"))
