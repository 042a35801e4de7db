"""Packing token sequences into fixed windows with little padding.

Documents are cut into whole windows and one shorter rest.  How to combine
the rests depends only on how many there are of each length, so the plan is
made from that histogram: every way to fill a window with up to three rests
is enumerated, non-negative least squares finds how often to repeat each so
that together they use up the histogram, the solution is rounded, and what is
left is packed greedily, longest first.  The plan says which of the n-th rests
of each length go where; Spark numbers the rests and looks them up.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourtally.llm.byte_tokens import batch_encoder, default_file
from hourtally.llm.tables import stored

WINDOW = 1024
ROUNDS = 150


def document_pieces(docs: DataFrame, tokenizer_file: str | None = None, window: int = WINDOW, doc_id: str = "doc_id",
                    text: str = "text", with_ids: bool = False) -> DataFrame:
    """Tokenise whole texts and cut them into pieces of at most ``window`` ids.

    Returns doc_id, start, length, ids_crc32, doc_tokens, the piece's task
    ``part`` and its number ``nth`` among the task's pieces of that length,
    and with ``with_ids`` the ids as little-endian uint32 bytes.  A null text
    is empty and holds only the end id.  Each input row is a document of its
    own, repeated ids included.
    """
    path = tokenizer_file or default_file()

    def cut(batches):
        encode, seen = batch_encoder(path), np.zeros(window + 1, np.int64)
        for batch in batches:
            rows, blobs = [], []
            texts = (t.as_py() for t in batch.column("text"))
            for key, part, ids in zip(batch.column("doc_id").to_pylist(), batch.column("part").to_pylist(), encode(texts)):
                total = len(ids) // 4
                for start in range(0, total, window):
                    piece = ids[4 * start:4 * (start + window)]
                    length = len(piece) // 4
                    rows.append((key, start, length, zlib.crc32(piece), total, part, seen[length]))
                    seen[length] += 1
                    if with_ids:
                        blobs.append(piece)
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
            if columns:
                yield pa.RecordBatch.from_arrays(columns + [pa.array(blobs, pa.binary())] * with_ids, names)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "nth"] + ["ids"] * with_ids
    schema = ", ".join(f"{n} {'binary' if n == 'ids' else 'long'}" for n in names)
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                       F.spark_partition_id().cast("long").alias("part")).mapInArrow(cut, schema)


def fills(window: int) -> np.ndarray:
    """Every ascending triple of lengths (0: none) that fills a window exactly."""
    a = np.arange(window // 3 + 1)
    b = np.arange(window // 2 + 1)
    a, b = (x.ravel() for x in np.meshgrid(a, b, indexing="ij"))
    c = window - a - b
    triples = np.stack([a, b, c], axis=1)[(a <= b) & (b <= c) & ((b > 0) | (a == 0)) & (c < window)]
    return triples


def repeats(counts: np.ndarray, ways: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Non-negative least squares by multiplicative updates: how often to use each way.

    ``counts[n]`` is the number of pieces of length n; lengths that do not
    occur rule out the ways that need them.
    """
    want = counts.astype(float)
    want[0] = 0
    x = np.where((ways > 0) & (counts[ways] == 0), 0, np.where(ways > 0, want[ways], np.inf)).min(axis=1) / 16
    gather = lambda per_length: per_length[ways].sum(axis=1)
    top = gather(want)
    for _ in range(rounds):
        used = np.bincount(ways.ravel(), np.repeat(x, 3), len(counts))
        used[0] = 0
        x *= top / np.maximum(gather(used), 1e-12)
    return x


def plan(counts: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Where the pieces go: rows of (length, first number, how many, first sequence, offset).

    Piece number ``first number + i`` of a length lies at ``offset`` of
    sequence ``first sequence + i``.  The table's size depends on the window
    alone, not on the number of pieces.
    """
    left, used, runs, sequence = counts.astype(np.int64).copy(), np.zeros(window + 1, np.int64), [], 0
    left[0] = 0

    def place(lengths: list[int], times: int) -> None:
        nonlocal sequence
        offset = 0
        for n in lengths:
            runs.append((n, used[n], times, sequence, offset))
            used[n] += times
            left[n] -= times
            offset += n
        sequence += times

    def room(lengths: list[int]) -> int:
        return min(int(left[n]) // lengths.count(n) for n in set(lengths))

    if left[window]:
        place([window], int(left[window]))
    ways = fills(window)
    solution = repeats(left, ways)
    for k in np.argsort(-solution, kind="stable"):
        if solution[k] < 0.5:
            break
        lengths = [int(n) for n in ways[k] if n]
        if times := min(round(solution[k]), room(lengths)):
            place(lengths, times)
    while (rest := np.flatnonzero(left)).size:
        lengths, free, spare = [int(rest[-1])], window - int(rest[-1]), left.copy()
        spare[lengths[0]] -= 1
        while (fit := np.flatnonzero(spare[:free + 1])).size:
            lengths.append(int(fit[-1]))
            spare[lengths[-1]] -= 1
            free -= lengths[-1]
        place(lengths, room(lengths))
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def packed(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """``pieces`` (see :func:`document_pieces`) with their ``sequence_id`` and ``offset``.

    Pieces are written once and numbered by length: a task's own numbers
    are moved on by the counts of the tasks before it, so no length's pieces
    ever meet in one task, however many share it.
    """
    pieces = stored(pieces, "pieces")
    by_task = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = by_task.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    counts = np.zeros(window + 1, np.int64)
    for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    runs = plan(counts, window)
    start_of = (runs[:, 0] << 48) | runs[:, 1]
    kept = [c for c in pieces.columns if c not in ("part", "nth")]

    def look_up(batches):
        for batch in batches:
            length, nth, shift = (batch.column(c).to_numpy() for c in ("length", "nth", "shift"))
            number = nth + shift
            run = runs[np.searchsorted(start_of, (length << 48) | number, "right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(run[:, 3] + number - run[:, 1]), pa.array(run[:, 4])],
                [*kept, "sequence_id", "offset"])

    schema = pieces.select(*kept, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return pieces.join(shifts, ["length", "part"]).mapInArrow(look_up, schema)


def sequences(packed_pieces: DataFrame) -> DataFrame:
    """The packed ids of each sequence (little-endian uint32 bytes), for pieces made ``with_ids``."""
    ordered = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed_pieces.groupBy("sequence_id").agg(ordered.alias("p")).select(
        "sequence_id", F.expr("aggregate(p, cast('' as binary), (a, x) -> concat(a, x.ids))").alias("ids"))
