"""Token-id files for quick access to single documents.

A store is a folder with two Parquet tables.  ``blocks`` holds, in ascending
order of document, blocks of documents: their ids and token counts, one
zstandard frame per document, the offset of each frame, and the hash of the
dictionary the frames need.  ``dictionary`` holds that dictionary, trained on
serialised id arrays, so that even a short document compresses well alone.
Reading one document touches one block and decompresses one frame.
"""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourtally.llm.byte_tokens import batch_encoder, default_file

DICTIONARY_BYTES = 1 << 16
# Documents that train the dictionary, on average, and the longest text among them.
SAMPLE_DOCUMENTS = 1000
SAMPLE_CHARS = 8000
BLOCK_BYTES = 1 << 20
BLOCKS = ("part long, block long, dictionary string, doc_ids array<long>, n_tokens array<int>, "
          "offsets array<int>, frames binary")


def _serialised(ids: bytes) -> bytes:
    """Ids as one byte plane after another, low bytes first; high planes are mostly equal."""
    return np.frombuffer(ids, np.uint8).reshape(-1, 4).T.tobytes()


def _restored(planes: bytes) -> bytes:
    return np.frombuffer(planes, np.uint8).reshape(4, -1).T.tobytes()


def train_dictionary(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text") -> bytes:
    """A dictionary from about SAMPLE_DOCUMENTS random texts of at most SAMPLE_CHARS characters."""
    short = docs.where(F.length(text) <= SAMPLE_CHARS)
    rows = short.sample(min(1.0, SAMPLE_DOCUMENTS / max(1, docs.count())), seed=7).select(text).limit(
        2 * SAMPLE_DOCUMENTS).collect()
    samples = [_serialised(ids) for ids in batch_encoder(tokenizer_file)(r[0] for r in rows)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples to choose from: use them as they are
        return b"".join(samples)[:DICTIONARY_BYTES]


def write_documents(docs: DataFrame, path: str, tokenizer_file: str | None = None, doc_id: str = "doc_id",
                    text: str = "text") -> None:
    """Tokenise whole texts and store them at ``path`` in ascending order of ``doc_id``.

    Null ids come first and null texts are empty.  Rows that share an id
    are all stored, ordered by a hash of their text.
    """
    source = tokenizer_file or default_file()
    dictionary = train_dictionary(docs, source, doc_id, text)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark = docs.sparkSession
    spark.createDataFrame([(digest, bytearray(dictionary))], "hash string, content binary").write.parquet(
        f"{path}/dictionary")

    def blocks(batches):
        encode = batch_encoder(source)
        compress = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary), level=3).compress
        rows, size, number, part = [], 0, 0, None

        def block():
            frames = [r[2] for r in rows]
            offsets = np.cumsum([0, *map(len, frames)])
            return pa.RecordBatch.from_pylist([{
                "part": part, "block": number, "dictionary": digest, "doc_ids": [r[0] for r in rows],
                "n_tokens": [r[1] for r in rows], "offsets": offsets, "frames": b"".join(frames)}], arrow)

        for batch in batches:
            texts = (t.as_py() for t in batch.column("text"))
            for key, part, ids in zip(batch.column("doc_id").to_pylist(), batch.column("part").to_pylist(), encode(texts)):
                rows.append((key, len(ids) // 4, compress(_serialised(ids))))
                size += len(rows[-1][2])
                if size >= BLOCK_BYTES:
                    yield block()
                    rows, size, number = [], 0, number + 1
        if rows:
            yield block()

    arrow = pa.schema([("part", pa.int64()), ("block", pa.int64()), ("dictionary", pa.string()),
                       ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int32())),
                       ("offsets", pa.list_(pa.int32())), ("frames", pa.binary())])
    keyed = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                        F.xxhash64(text).alias("tie"))
    ordered = keyed.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    (ordered.select("doc_id", "text", F.spark_partition_id().cast("long").alias("part"))
     .mapInArrow(blocks, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks"))


def read_documents(spark: SparkSession, path: str, digests: bool = False) -> DataFrame:
    """Every stored document: doc_id, ``start`` (ids of all before it), ``n_tokens``, and its ids.

    Ids come as little-endian uint32 bytes in ``ids``, or with ``digests``
    as their unsigned CRC-32 in ``ids_crc32``.
    """
    stored = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    known = {r["hash"]: bytes(r["content"]) for r in spark.read.parquet(f"{path}/dictionary").collect()}
    sizes = stored.select("part", "block", F.expr("aggregate(n_tokens, 0L, (a, n) -> a + n)").alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sizes.select("part", "block", F.coalesce(F.sum("n").over(within), F.lit(0)).alias("inner"))
              .join(parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("outer")), "part")
              .select("part", "block", (F.col("inner") + F.col("outer")).alias("start")))
    last = "ids_crc32" if digests else "ids"

    def frames(batches):
        readers = {k: zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(v)) for k, v in known.items()}
        for batch in batches:
            for row in range(batch.num_rows):
                get = lambda c: batch.column(c)[row].as_py()
                reader, data, offsets, n = readers[get("dictionary")], get("frames"), get("offsets"), get("n_tokens")
                ids = [_restored(reader.decompress(data[a:b])) for a, b in zip(offsets, offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_ids")[row].values, pa.array(get("start") + np.cumsum([0, *n[:-1]])),
                     pa.array([len(x) // 4 for x in ids], pa.int64()),
                     pa.array(map(zlib.crc32, ids), pa.int64()) if digests else pa.array(ids, pa.binary())],
                    ["doc_id", "start", "n_tokens", last])

    return stored.join(starts, ["part", "block"]).mapInArrow(
        frames, f"doc_id long, start long, n_tokens long, {last} {'long' if digests else 'binary'}")


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[np.ndarray]:
    """The ids of one document, or of all that share its id, from their own frames alone."""
    rows = (spark.read.schema(BLOCKS).parquet(f"{path}/blocks").where(F.array_contains("doc_ids", doc_id))
            .select("dictionary", F.posexplode("doc_ids").alias("i", "id"), "offsets", "frames").where(F.col("id") == doc_id)
            .select("dictionary", F.expr("substring(frames, offsets[i] + 1, offsets[i + 1] - offsets[i])").alias("frame"))
            .collect())
    known = {r["hash"]: bytes(r["content"]) for r in spark.read.parquet(f"{path}/dictionary").collect()}
    return [np.frombuffer(_restored(zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(known[r["dictionary"]])).decompress(bytes(r["frame"]))), "<u4") for r in rows]
