"""Key-ordered files for loading the key-value store in bulk.

A store that splits its keys into ranges takes whole files, one for each range,
instead of one commit for each cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourtally.functions.search import count_before
from hourtally.operators.ranges import materialize

CELLS = "row_key string, family string, qualifier string, value string, file_no int"
# Consecutive cells in compressed form: their range of keys, their place in it, their number, and their first and last key.
BLOCKS = "range int, place long, n long, first_key string, last_key string, cells binary"
# Cells in one block at most.
BLOCK_CELLS = 10_000


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted cells of one range as compressed blocks."""
    place = 0
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_CELLS):
            part = batch.slice(start, BLOCK_CELLS)
            cells, keys = part.drop_columns(["range"]), part.column("row_key")
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, cells.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_batch(cells)
            yield pa.RecordBatch.from_pydict({
                "range": part.column("range")[:1], "place": pa.array([place], pa.int64()), "n": pa.array([part.num_rows], pa.int64()),
                "first_key": keys[:1], "last_key": keys[-1:], "cells": pa.array([sink.getvalue().to_pybytes()], pa.binary())})
            place += 1


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cells of the blocks, in the order in which these come, that belong to the block's ``file_no``.

    Those are the cells with keys after ``after`` and not after ``upto``; null sets no bound.
    """
    for batch in batches:
        columns = (batch.column(c) for c in ("cells", "file_no", "after", "upto"))
        for block, file_no, after, upto in zip(*columns):
            for part in pa.ipc.open_stream(block.as_buffer()):
                if after.is_valid:
                    part = part.filter(pc.greater(part.column("row_key"), after))
                if upto.is_valid:
                    part = part.filter(pc.less_equal(part.column("row_key"), upto))
                yield part.append_column("file_no", pa.repeat(file_no, part.num_rows))


def last_keys(blocks: DataFrame, files: int) -> list[str]:
    """The last key of every file but the last, so that files hold about equally many cells.

    A key belongs to the file in which its first cell falls, so a file exceeds
    the mean by the cells of its last key at most.  Only blocks in which a file
    ends are unpacked, and only these few keys, fewer than ``files``, come to the caller.
    """
    earlier = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = blocks.groupBy("range").agg(F.sum("n").alias("n"))  # few rows: one for each range
    shifts = sizes.select("range", earlier(Window.orderBy("range")).alias("shift"), F.sum("n").over(Window.partitionBy()).alias("total"))
    # A file ends before the cell at ceil(i * total / files), counted from 0.
    ends = F.explode(F.transform(F.sequence(F.lit(1), F.lit(files)), lambda i: F.ceil(i * F.col("total") / F.lit(files)) - 1))
    ending = (blocks.select("range", "place", "n").withColumn("inner", earlier(Window.partitionBy("range").orderBy("place")))
              .join(F.broadcast(shifts), "range").withColumn("end", ends)
              .withColumn("at", F.col("end") - F.col("shift") - F.col("inner")).where("at >= 0 and at < n and end < total - 1"))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, at in zip(batch.column("cells"), batch.column("at").to_pylist()):
                cells = pa.ipc.open_stream(block.as_buffer()).read_next_batch()
                yield pa.RecordBatch.from_pydict({"row_key": cells.column("row_key")[at:at + 1]})

    found = blocks.select("range", "place", "cells").join(F.broadcast(ending.select("range", "place", "at")), ["range", "place"])
    return sorted({r["row_key"] for r in found.mapInArrow(keys, "row_key string").collect()}, key=lambda k: k.encode())


def write_load_files(cells: DataFrame, path: str, files: int = 16) -> None:
    """Write ``cells`` to at most ``files`` files at ``path``, replacing those of an earlier run.

    Each file is sorted by the bytes of row_key and lies before the next one;
    all cells of one key share a file.  A file is written by one task, so choose
    ``files`` to suit the data.  That task does not sort cells: many tasks sort
    a range of keys each and pack it into compressed blocks, and a file's task
    only puts the blocks in order and unpacks them one at a time.
    """
    ranges = (cells.select("row_key", "family", "qualifier", "value").repartitionByRange("row_key").sortWithinPartitions("row_key")
              .withColumn("range", F.spark_partition_id()))
    blocks = materialize(ranges.mapInArrow(_pack, BLOCKS), "sorted-cells")
    lasts = F.lit(last_keys(blocks, files)).cast("array<string>")
    file_of = lambda key: count_before(lasts, lambda k: k < F.col(key)) + 1
    dealt = blocks.withColumn("file_no", F.explode(F.sequence(file_of("first_key"), file_of("last_key")))).select(
        "range", "place", "cells", "file_no", F.get(lasts, F.col("file_no") - 2).alias("after"), F.get(lasts, F.col("file_no") - 1).alias("upto"))
    (dealt.repartitionById(files, F.col("file_no") - 1).sortWithinPartitions("file_no", "range", "place")
     .mapInArrow(_unpack, CELLS).write.mode("overwrite").parquet(path))


def read_load_files(spark: SparkSession, path: str) -> DataFrame:
    """(file_no, position, row_key, family, qualifier, value): every cell and its place in its file, from 1."""
    return spark.read.schema(CELLS).parquet(path).select(
        "file_no", (F.col("_metadata.row_index") + 1).alias("position"), "row_key", "family", "qualifier", "value")
