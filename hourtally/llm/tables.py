"""Intermediate tables in the session's shared work folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourtally.session import new_run_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder on shared storage and read it back.

    Later steps then start from files that survive a lost executor.
    """
    path = new_run_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(doc_id: str, folds: int):
    """Stable fold number of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def share_package(spark: SparkSession) -> None:
    """Let Python workers look for this package where the driver found it.

    Executors on other machines need it installed or sent with --py-files.
    """
    here = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    environment = spark.sparkContext.environment
    known = environment.get("PYTHONPATH", "").split(os.pathsep)
    if here not in known:
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [*known, here]))
