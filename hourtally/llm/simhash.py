"""Near-duplicate documents by SimHash and a Gray-order hierarchical index.

Every text gets a 64-bit fingerprint, and fingerprints that differ in few bits
are linked.  The index that finds the links has these levels:

1.  Upper nodes are masked bit patterns.  The 64 bits form six blocks.  Two
    fingerprints that differ in three bits at most agree on three whole blocks,
    so each fingerprint hangs below the 20 patterns that its blocks make, three
    at a time.  Spark deals the patterns out to its tasks.
2.  Patterns with very many fingerprints below them are divided by further
    bits in the same way, which leaves at most 2**24 below any.
3.  Below a pattern, fingerprints are sorted by Gray rank, so neighbours differ
    in few bits.  Consecutive ones form nodes, and nodes form higher nodes, each
    with the bits that all below it share.  Two nodes are compared on the bits
    that both share; a pair that differs there in more than three is pruned with
    all below it, and so is one whose fingerprints are all connected already.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourtally.llm.components import components
from hourtally.llm.tables import stored

SHINGLE_WORDS = 3
HASH_SEED = 42
MOST_DIFFERING = 3
# Shingles whose hashes are held at once while a text is read.
SHINGLES_HELD = 1 << 16
# Fingerprints below one pattern from which on it is divided further.
CROWDED = 1_000_000
# Children of an index node, node pairs compared at once, and fingerprints indexed at once.
FAN, PAIRS_AT_ONCE, INDEXED_AT_ONCE = 8, 1 << 14, 1 << 18

_BLOCKS = [range(0, 11), range(11, 22), range(22, 33), range(33, 44), range(44, 54), range(54, 64)]


def _signed(bits) -> int:
    mask = sum(1 << b for b in bits)
    return mask - (1 << 64) if mask >> 63 else mask


def _masks() -> tuple[list[int], list[list[int]]]:
    """The mask of each pattern, and four masks that divide the bits outside it."""
    upper, lower = [], []
    for chosen in combinations(_BLOCKS, 3):
        inside = [b for block in chosen for b in block]
        free = [b for b in range(64) if b not in inside]
        upper.append(_signed(inside))
        lower.append([_signed(free[k::4]) for k in range(4)])
    return upper, lower


UPPER_MASKS, LOWER_MASKS = _masks()


def fingerprint(text: bytes | None) -> int:
    """The SimHash of a text's word shingles, repeats included, as a signed 64-bit integer.

    Words are lower-cased (A-Z only) and divided by ASCII white space.  A bit
    is set if more than half of the shingle hashes have it.  A text of fewer
    words than a shingle is one shingle; one without words has the value 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    width = min(SHINGLE_WORDS, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(words) - width + 1].tolist()
    ends = ends[width - 1:].tolist()
    hashed, set_in = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), SHINGLES_HELD):
        spans = list(zip(starts[at:at + SHINGLES_HELD], ends[at:at + SHINGLES_HELD]))
        hashes = np.fromiter((hashed(joined[a:b], HASH_SEED) for a, b in spans), "<u8", len(spans))
        set_in += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * set_in > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fingerprint) of every row of ``docs``, the fingerprint as a signed 64-bit integer."""
    def read(batches):
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([fingerprint(t.as_py()) for t in texts], pa.int64())],
                ["doc_id", "fingerprint"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        read, "doc_id long, fingerprint long")


def gray_rank(code: Column) -> Column:
    """The place of a bit string in Gray order, where neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


def _below_patterns(codes: DataFrame, crowded: int) -> DataFrame:
    """(pattern, code) for each pattern that a code hangs below, crowded patterns divided further."""
    pattern = lambda at, mask: F.xxhash64(F.lit(at), F.col("code").bitwiseAND(F.lit(mask)))
    upper = codes.select("code", F.explode(F.array(*(
        F.struct(F.lit(i).alias("mask"), pattern(i, m).alias("pattern")) for i, m in enumerate(UPPER_MASKS)))).alias("p")
        ).select("code", "p.*")
    full = stored(upper.groupBy("pattern").count().where(F.col("count") > crowded).select("pattern"), "crowded")
    if full.isEmpty():
        return upper.select("pattern", "code")
    rest = F.element_at(F.lit(LOWER_MASKS), F.col("mask") + 1)
    divided = upper.join(full, "pattern", "left_semi").select(
        "code", "pattern", F.posexplode(rest).alias("part", "bits")).select(
        F.xxhash64("pattern", "part", F.col("code").bitwiseAND(F.col("bits"))).alias("pattern"), "code")
    return upper.join(full, "pattern", "left_anti").select("pattern", "code").unionByName(divided)


class _Connected:
    """Which of ``n`` items are connected; ``root`` names the first item of each group."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        root = self.root
        while True:
            x, y = root[a], root[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while (root != (up := root[root])).any():
                root[:] = up


def connected(pattern: np.ndarray, code: np.ndarray) -> np.ndarray:
    """For fingerprints in order of (pattern, Gray rank), the position that stands for each one's group.

    Groups are connected by links between fingerprints below one pattern.
    """
    n = len(code)
    found = _Connected(n)
    # Per level, from the fingerprints up: where each node's children begin, and the bits set in all and in any below it.
    starts, all_set, any_set, own = [np.arange(n + 1)], [code], [code], pattern
    while True:
        new = np.append(True, own[1:] != own[:-1])
        place = np.arange(len(own))
        heads = np.flatnonzero((place - np.maximum.accumulate(np.where(new, place, 0))) % FAN == 0)
        if len(heads) == len(own):
            break
        starts.append(np.append(heads, len(own)))
        all_set.append(np.bitwise_and.reduceat(all_set[-1], heads))
        any_set.append(np.bitwise_or.reduceat(any_set[-1], heads))
        own = own[heads]

    def groups() -> list[tuple[np.ndarray, np.ndarray]]:
        """The first and the last group below each node."""
        ends = [(found.root, found.root)]
        for heads in starts[1:]:
            ends.append((np.minimum.reduceat(ends[-1][0], heads[:-1]), np.maximum.reduceat(ends[-1][1], heads[:-1])))
        return ends

    roots = np.arange(len(own))
    ends, waiting = groups(), [(len(starts) - 1, roots, roots)]
    while waiting:
        level, a, b = waiting.pop()
        if len(a) > PAIRS_AT_ONCE:
            waiting.append((level, a[PAIRS_AT_ONCE:], b[PAIRS_AT_ONCE:]))
            a, b = a[:PAIRS_AT_ONCE], b[:PAIRS_AT_ONCE]
        least, most = ends[level]
        apart = ~((least[a] == most[a]) & (least[b] == most[b]) & (least[a] == least[b]))
        a, b = a[apart], b[apart]
        if level == 0:
            if len(a):
                found.link(a, b)
                ends = groups()
            continue
        first_a, first_b = starts[level][a], starts[level][b]
        n_b = starts[level][b + 1] - first_b
        times = (starts[level][a + 1] - first_a) * n_b
        pair = np.repeat(np.arange(len(a)), times)
        nth = np.arange(len(pair)) - np.repeat(np.cumsum(times) - times, times)
        a, b = first_a[pair] + nth // n_b[pair], first_b[pair] + nth % n_b[pair]
        level -= 1
        shared = ~(all_set[level][a] ^ any_set[level][a]) & ~(all_set[level][b] ^ any_set[level][b])
        differing = np.bitwise_count((all_set[level][a] ^ all_set[level][b]) & shared)
        near = (a < b) & (differing <= MOST_DIFFERING)
        waiting.append((level, a[near], b[near]))
        if level:  # neighbours in Gray order come first: what they connect need not be compared again
            same = a == b
            waiting.append((level, a[same], b[same]))
    return found.root


def links(codes: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """(a, b): fingerprints of ``codes`` (distinct, in column ``code``) that a chain of links connects.

    A few pairs for each pattern, not all linked pairs, but connected as those are.
    """
    def search(batches):
        held = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def result(pattern, code):
            again = np.append(pattern[1:] == pattern[:-1], False)
            again[1:] |= again[:-1].copy()
            pattern, code = pattern[again], code[again]
            root = connected(pattern, code) if len(code) else np.zeros(0, np.int64)
            tied = np.flatnonzero(root != np.arange(len(root)))
            return pa.RecordBatch.from_arrays([pa.array(code[x].view(np.int64)) for x in (tied, root[tied])], ["a", "b"])

        for batch in batches:
            held = (np.concatenate([held[0], batch.column("pattern").to_numpy()]),
                    np.concatenate([held[1], batch.column("code").to_numpy().view(np.uint64)]))
            whole = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
            if whole >= INDEXED_AT_ONCE:
                yield result(*(h[:whole] for h in held))
                held = tuple(h[whole:] for h in held)
        yield result(*held)

    dealt = _below_patterns(codes, crowded).repartition("pattern").sortWithinPartitions("pattern", gray_rank(F.col("code")))
    return dealt.mapInArrow(search, "a long, b long")


def grouped(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, fingerprint and component_id, one row for each row of ``docs``.

    ``component_id`` is the smallest id among all documents reachable over
    links, the document's own included; null ids never stand for others, and a
    component of null ids alone has none.  Null and empty texts have the
    fingerprint zero, which is linked like any other.
    """
    found = stored(fingerprints(docs, doc_id, text), "fingerprints")
    codes = stored(found.groupBy(F.col("fingerprint").alias("code")).agg(F.min("doc_id").alias("least")), "codes")
    named = codes.join(components(links(codes.select("code"))).withColumnRenamed("node", "code"), "code", "left").select(
        "code", "least", F.coalesce("component", "code").alias("component"))
    ids = named.groupBy("component").agg(F.min("least").alias("component_id"))
    answers = named.join(ids, "component").select(F.col("code").alias("fingerprint"), "component_id")
    return found.join(answers, "fingerprint").select("doc_id", "fingerprint", "component_id")
