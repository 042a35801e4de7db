"""Session helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest size, as JSON text, that a side may have to be broadcast by explicit
# choice.  Above it the join falls back to a shuffle join (and AQE may still
# convert it at run time when the shuffled side turns out small).
BROADCAST_MAX_BYTES = 64 << 20


def work_root(spark: SparkSession) -> str:
    """Shared folder for stored tables, checkpoints and staging files.

    It is the session's checkpoint folder (``spark.checkpoint.dir``), which a
    cluster points at shared storage.  Only a local session without one gets
    a fresh temporary folder, set as its checkpoint folder.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            sc.setCheckpointDir(folder)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        folder = tempfile.mkdtemp(prefix="hourtally-")
        sc.setCheckpointDir(folder)
        folder = sc.getCheckpointDir() or folder
    return folder


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A folder no earlier run has used, under the shared work folder."""
    return os.path.join(work_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only after measuring it; bigger sides stay shuffled."""
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct(*(F.col(f"`{c}`") for c in df.columns)))))).first()[0]
    return F.broadcast(df) if (size or 0) <= max_bytes else df
