"""Near-duplicate documents by HyperMinHash, confirmed on full shingle sets.

1.  Every document becomes a set of word shingles and a signature of
    registers.  A register keeps the minimum of one hash over one part of the
    set as its number of leading zeros and a few mantissa bits.
2.  Documents with equal sets form one class; only classes go on.
3.  Classes that agree on a whole band of registers are candidates.  Each is
    tied to the first of its bucket, never to all, and the connected
    components of these ties are families: every candidate pair lies within one.
4.  Inside a family, pairs are compared on their full sets unless their sizes
    or their rarest shingles rule a link out.  A document that joins a group is
    only compared with those still outside.

Families larger than a task should hold are split into blocks and every pair
of blocks is searched, so no family is truncated.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourtally.llm.components import components
from hourtally.llm.tables import stored
from hourtally.llm.wordarrays import SpanHasher, mix, ngrams, split_words, text_slices

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
# 48 bands of 5 registers find a pair of similarity 0.75 with probability 1 - 2e-6.
PARTS, HASHES, BAND = 16, 15, 5
BANDS = PARTS * HASHES // BAND
MANTISSA_BITS = 10
# Shingles of one family that a task holds at once.
BLOCK_SHINGLES = 6_000_000
_EMPTY = np.uint16(0xFFFF)
_MULTIPLIERS = np.random.default_rng(3).integers(1, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text of a slice, end to end, and their bounds."""
    rows = len(offsets) - 1
    words = split_words(data, offsets)
    hashes = SpanHasher(data, fold_case=True)(words.start, words.end)
    n_words = np.bincount(words.row, minlength=rows)
    first, keys = ngrams(hashes, words.row, SHINGLE_WORDS)
    row = words.row[first]
    for n in range(1, SHINGLE_WORDS):  # fewer words: the whole text is one shingle
        first, short = ngrams(hashes, words.row, n)
        own = n_words[words.row[first]] == n
        row, keys = np.append(row, words.row[first][own]), np.append(keys, short[own])
    order = np.argsort(row, kind="stable")
    row, keys = row[order], keys[order]
    bounds = np.searchsorted(row, np.arange(rows + 1))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        keys[a:b].sort()
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (row[1:] != row[:-1])
    return keys[new], np.searchsorted(row[new], np.arange(rows + 1))


def signatures(keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of PARTS * HASHES registers for each set.

    The top bits of a hash choose a shingle's part, so each hash splits the set
    anew.  With one split for all, a few differing shingles would spoil the same
    bands of every hash.
    """
    rows = len(bounds) - 1
    registers = np.full((rows, HASHES, PARTS), _EMPTY)
    if not len(keys):
        return registers.reshape(rows, -1)
    first = np.repeat(np.arange(rows) * PARTS, np.diff(bounds))
    spans = list(zip(bounds[:-1].tolist(), bounds[1:].tolist()))
    for k, multiplier in enumerate(_MULTIPLIERS):
        hashes = keys * multiplier
        for a, b in spans:
            hashes[a:b].sort()
        cell = first + (hashes >> np.uint64(60)).astype(np.int64)
        starts = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
        at, least = cell[starts], hashes[starts] << np.uint64(4)
        bits = (least | np.uint64(1)).astype(np.float64).view(np.int64)
        zeros = 63 + 1023 - (bits >> 52)
        registers[at // PARTS, k, at % PARTS] = (np.maximum(zeros, 0) << MANTISSA_BITS) | (
            (bits >> (52 - MANTISSA_BITS)) & ((1 << MANTISSA_BITS) - 1))
    return registers.reshape(rows, -1)


def _band_keys(registers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A key for each band, and whether any of its registers is filled."""
    bands = registers.reshape(len(registers), BANDS, BAND)
    h = np.arange(BANDS, dtype=np.uint64) + np.zeros((len(registers), 1), np.uint64)
    for k in range(BAND):
        h = mix(h ^ bands[:, :, k])
    return h, (bands != _EMPTY).any(axis=2)


def _sketches(docs: DataFrame) -> DataFrame:
    """doc_id, text_key, n_shingles, a 128-bit digest of the set, and its band keys."""
    def sketch(batches):
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column("text")):
                keys, bounds = shingle_sets(data, offsets)
                sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(keys + np.uint64(k)))]) for k in (1, 2)]
                bands, filled = _band_keys(signatures(keys, bounds))
                ends = np.concatenate([[0], np.cumsum(filled.sum(axis=1))]).astype(np.int32)
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_key"), pa.array(np.diff(bounds)),
                     *(pa.array((s[bounds[1:]] - s[bounds[:-1]]).view(np.int64)) for s in sums),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(bands[filled].view(np.int64)))], names)

    names = ["doc_id", "text_key", "n_shingles", "set_a", "set_b", "bands"]
    return docs.mapInArrow(sketch, ", ".join(f"{n} {'array<long>' if n == 'bands' else 'long'}" for n in names))


def _link(keys: list[np.ndarray]) -> np.ndarray:
    """For sets of one family, the position of the first set that each is linked with, directly or not."""
    size = np.array([len(k) for k in keys])
    _, codes, times = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
    rank = np.empty(len(times), np.int64)
    rank[np.argsort(times, kind="stable")] = np.arange(len(times))
    sets = np.split(rank[codes], np.cumsum(size)[:-1])
    for own in sets:
        own.sort()
    # Linked sets have a shingle in common among these, the rarest of each: the others are too few for a link.
    n_rare = size - -(-SIMILARITY_PERCENT * size // 100) + 1
    group, marked = np.full(len(keys), -1), np.zeros(len(times), bool)
    # They lie end to end by size of set, so those of all sets of a fitting size are one slice.
    rest = np.argsort(size, kind="stable")
    rare, ends = np.concatenate([sets[i][:n_rare[i]] for i in rest]), np.cumsum(n_rare[rest])
    for seed in range(len(keys)):
        if group[seed] >= 0:
            continue
        group[seed], joined = seed, [seed]
        while joined:
            outside = group[rest] < 0
            if 2 * np.count_nonzero(outside) < len(rest):
                rare, rest = rare[np.repeat(outside, n_rare[rest])], rest[outside]
                ends = np.cumsum(n_rare[rest])
            if not len(rest):
                break
            one = joined.pop()
            a = np.searchsorted(100 * size[rest], SIMILARITY_PERCENT * size[one])
            b = np.searchsorted(SIMILARITY_PERCENT * size[rest], 100 * size[one], side="right")
            if a == b:
                continue
            starts = ends[a:b] - n_rare[rest[a:b]]
            marked[sets[one][:n_rare[one]]] = True
            near = rest[a:b][np.logical_or.reduceat(marked[rare[starts[0]:ends[b - 1]]], starts - starts[0])]
            near = near[group[near] < 0]
            if len(near):
                marked[sets[one]] = True
                shared = np.add.reduceat(marked[np.concatenate([sets[i] for i in near])],
                                         np.cumsum(size[near]) - size[near], dtype=np.int64)
                new = near[100 * shared >= SIMILARITY_PERCENT * (size[near] + size[one] - shared)]
                group[new] = seed
                joined.extend(new.tolist())
            marked[sets[one]] = False
    return group


def _links(members: DataFrame) -> DataFrame:
    """(family, node, linked) for members (family, x, y, node, text) lying together by (family, x, y)."""
    def search(batches):
        held, nodes, sets = None, [], []

        def result():
            group = _link(sets)
            return pa.RecordBatch.from_arrays(
                [pa.array([held[0]] * len(nodes), pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array([nodes[g] for g in group], pa.int64())], ["family", "node", "linked"])

        for batch in batches:
            group = list(zip(*(batch.column(c).to_pylist() for c in ("family", "x", "y"))))
            node = batch.column("node").to_pylist()
            for first, last, data, offsets in text_slices(batch.column("text")):
                keys, bounds = shingle_sets(data, offsets)
                for i in range(first, last):
                    if group[i] != held:
                        if len(nodes) > 1:
                            yield result()
                        held, nodes, sets = group[i], [], []
                    if not nodes or nodes[-1] != node[i]:
                        nodes.append(node[i])
                        sets.append(keys[bounds[i - first]:bounds[i - first + 1]].copy())
        if len(nodes) > 1:
            yield result()

    return members.mapInArrow(search, "family long, node long, linked long")


def grouped(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_shingles, component_id, kept and text_key, one row for each row of ``docs``.

    ``component_id`` is the smallest id among all documents reachable over
    links, the document's own included, and ``kept`` marks the documents
    that bear it.  Texts without a word are linked with nothing.  Rows with
    a null id take part but never stand for others; a component of null ids
    alone has none, and its rows are all kept.  ``text_key`` is Spark's
    xxhash64 of the text, which tells rows with equal ids apart.
    """
    keyed = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                        F.xxhash64(text).alias("text_key"))
    sketches = stored(_sketches(keyed), "sketches")
    classes = stored(
        sketches.where("n_shingles > 0").groupBy("set_a", "set_b")
        .agg(F.min("doc_id").alias("least"), F.min(F.struct("doc_id", "text_key")).alias("sample"),
             F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
        .withColumn("node", F.monotonically_increasing_id()), "classes")
    entries = classes.select("node", F.explode("bands").alias("bucket"))
    hubs = entries.groupBy("bucket").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1")
    ties = entries.join(hubs, "bucket").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    families = components(ties).select("node", F.col("component").alias("family"))
    members = classes.drop("bands").join(families, "node")
    sizes = members.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    # A member of block x meets every other block y once, as (smaller, larger).
    block = F.expr("pmod(xxhash64(node), blocks)")
    members = (members.join(sizes, "family").withColumn("block", block)
               .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
               .select("family", "node", "blocks", F.col("sample.doc_id").alias("doc_id"), F.col("sample.text_key").alias("text_key"),
                       F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y")))
    texts = keyed.join(members, keyed["doc_id"].eqNullSafe(members["doc_id"]) & (keyed["text_key"] == members["text_key"]))
    together = (texts.select("family", "x", "y", "node", "text").repartition("family", "x", "y")
                .sortWithinPartitions("family", "x", "y", "node"))
    links = stored(_links(together), "links")
    split = sizes.where("blocks > 1").select("family")
    over = components(links.join(split, "family", "left_semi").select(F.col("node").alias("a"), F.col("linked").alias("b")))
    whole = links.join(split, "family", "left_anti").select("node", F.col("linked").alias("component"))
    found = whole.unionByName(over)
    named = classes.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    answers = named.join(least, "component").select("set_a", "set_b", "component_id")
    out = sketches.drop("bands").join(answers, ["set_a", "set_b"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      (component.isNull() | F.coalesce(F.col("doc_id") == component, F.lit(False))).alias("kept"), "text_key")
