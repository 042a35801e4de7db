"""The three stored datasets as Parquet tables partitioned by UTC day.

Every file is sorted by (day, user_id, ts_s), so a range read prunes to its
days by partition and to its users and seconds by Parquet min/max
statistics.  Purchase rows are written without a shuffle: each task sorts
its own rows, and since input arrives roughly in time order a task touches
few days -- a day holding a third of all rows is written by many tasks, in
parallel.  Aggregated tables, far smaller, are first range-partitioned on
(day, user_id) so that each day gets a few well-filled files rather than
one small file per shuffle partition.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourtally.functions.timecols import DAY, utc_day
from hourtally.schema import TOTAL

DATASETS = ("list", "hour", "sum")


def with_day(rows: DataFrame) -> DataFrame:
    """Add ``day``: the UTC date of ts_s (null when ts_s is null)."""
    return rows.withColumn("day", utc_day(F.col("ts_s")))


def write_day_partitioned(rows: DataFrame, path: str, mode: str = "append",
                          extra_partitions: tuple[str, ...] = (), cluster: bool = False, run: str | None = None) -> None:
    """Write rows partitioned by ``extra_partitions`` then UTC ``day``, and below it by ``run`` if one is named.

    ``append`` never replaces stored rows; ``overwrite`` replaces the table.
    With extra partition columns (such as batch_id) ``overwrite`` replaces
    only the partitions present in ``rows`` (dynamic overwrite), so a retry
    or rerun replaces its own output.  ``cluster`` range-partitions the rows
    by (day, user_id) first; use it for aggregated tables.
    """
    dated = with_day(rows)
    below = []
    if run is not None:
        dated, below = dated.withColumn("run", F.lit(run)), ["run"]
    if cluster:
        dated = dated.repartitionByRange(*extra_partitions, "day", "user_id")
    ordered = dated.sortWithinPartitions(*extra_partitions, "day", "user_id", "ts_s")
    writer = ordered.write.mode(mode).partitionBy(*extra_partitions, "day", *below)
    if mode == "overwrite":  # said outright, so that a session's own default does not matter
        writer = writer.option("partitionOverwriteMode", "dynamic" if extra_partitions else "static")
    writer.parquet(path)


def replace_run(rows: DataFrame, path: str, run: str, from_s: int, to_s: int, cluster: bool = False) -> None:
    """Store the rows of one batch run under (day, run), replacing whatever that run stored before.

    Only partitions that get a row are replaced.  So every day from ``from_s`` to
    ``to_s`` also gets a row without an amount, which :func:`read_stored` skips.
    """
    days = rows.sparkSession.range(from_s // DAY, to_s // DAY + 1)
    marks = days.select(F.lit(None).cast("string").alias("user_id"), (F.col("id") * DAY).alias("ts_s"),
                        F.lit(None).cast(rows.schema["spend"].dataType).alias("spend"))
    dated = with_day(rows.select("user_id", "ts_s", "spend").unionByName(marks)).withColumn("run", F.lit(run))
    if cluster:
        dated = dated.repartitionByRange("day", "user_id")
    (dated.sortWithinPartitions("day", "user_id", "ts_s").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day", "run").parquet(path))


def day_marks(windows: DataFrame) -> DataFrame:
    """(batch_id, ts_s): the start of every UTC day that a window (batch_id, from_s, to_s) touches."""
    days = F.sequence(F.floor(F.col("from_s") / DAY), F.floor(F.col("to_s") / DAY))
    return windows.where("from_s <= to_s").select("batch_id", F.explode(days).alias("day")).select(
        "batch_id", (F.col("day") * DAY).alias("ts_s"))


def stored_schema(value_type: T.DataType = TOTAL, extra: tuple[tuple[str, T.DataType], ...] = ()) -> T.StructType:
    fields = [T.StructField("user_id", T.StringType()), T.StructField("ts_s", T.LongType()),
              T.StructField("spend", value_type)]
    fields += [T.StructField(n, t) for n, t in extra]
    fields.append(T.StructField("day", T.DateType()))
    return T.StructType(fields)


def read_stored(spark: SparkSession, path: str, value_type: T.DataType = TOTAL,
                extra: tuple[tuple[str, T.DataType], ...] = ()) -> DataFrame:
    """Rows with an amount of a stored table, read with its declared schema; an empty table reads as no rows."""
    return spark.read.schema(stored_schema(value_type, extra)).parquet(path).where(F.col("spend").isNotNull())


def read_range(spark: SparkSession, store_root: str, dataset: str, user_id: str, from_s: int, to_s: int) -> DataFrame:
    """One user's stored rows with from_s <= ts_s < to_s; only the days of the range are opened.

    For ``hour`` the time is the start of the hour, so this answers hourly
    reads from the stored rollup.
    """
    rows = read_stored(spark, dataset_path(store_root, dataset), T.DecimalType(18, 2) if dataset == "list" else TOTAL)
    day = lambda s: utc_day(F.lit(s).cast("long"))
    return (rows.where(F.col("day").between(day(from_s), day(to_s)) & (F.col("user_id") == user_id)
                       & (F.col("ts_s") >= from_s) & (F.col("ts_s") < to_s)).select("user_id", "ts_s", "spend"))


def dataset_path(store_root: str, dataset: str) -> str:
    return os.path.join(store_root, dataset)


def write_datasets(purchases: DataFrame, hourly: DataFrame, totals: DataFrame, store_root: str,
                   mode: str = "append", extra_partitions: tuple[str, ...] = ()) -> None:
    """Write purchases, hourly sums and totals as the store's three tables."""
    keys = list(extra_partitions)
    write_day_partitioned(purchases.select(*keys, "user_id", "ts_s", "spend"),
                          dataset_path(store_root, "list"), mode, extra_partitions)
    write_day_partitioned(hourly.select(*keys, "user_id", F.col("hour_s").alias("ts_s"), "spend"),
                          dataset_path(store_root, "hour"), mode, extra_partitions, cluster=True)
    write_day_partitioned(totals.select(*keys, "user_id", "ts_s", "spend"),
                          dataset_path(store_root, "sum"), mode, extra_partitions, cluster=True)


def read_datasets(spark: SparkSession, store_root: str,
                  extra: tuple[tuple[str, T.DataType], ...] = ()) -> DataFrame:
    """The three stored tables as one (..., dataset, user_id, ts_s, spend) frame."""
    keys = [n for n, _ in extra]
    out = None
    for name in DATASETS:
        value_type = T.DecimalType(18, 2) if name == "list" else TOTAL
        df = read_stored(spark, dataset_path(store_root, name), value_type, extra).select(
            *keys, F.lit(name).alias("dataset"), "user_id", "ts_s", F.col("spend").cast(TOTAL).alias("spend"))
        out = df if out is None else out.unionByName(df)
    return out
