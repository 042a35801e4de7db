"""A word n-gram language model smoothed by deleted interpolation.

The probability of a word mixes the maximum-likelihood estimates of all
orders and a uniform share.  The mixture weights depend on how often the
longest context was seen, and expectation-maximisation learns them on a part
of the training documents whose counts are deleted from the estimates.  The
final model counts that part too.

No n-gram travels on its own.  Documents are stored as blocks of numbered
words; each block asks for the counts of its distinct n-grams, in hash order,
from the tasks that add up all blocks' counts for a range of hashes, and the
answers come back as plain arrays in the order of the question.  Words are
compared by 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourtally.llm.tables import stored
from hourtally.llm.wordarrays import SpanHasher, mix, per_row, split_words, text_slices

ORDER = 2
BLOCK_BYTES = 4 << 20
# Tokens whose n-grams one task adds up, on average.
RANGE_TOKENS = 1_000_000
COUNTED, TUNING, UNSEEN = 0, 1, 2
START, END = np.uint64(1), np.uint64(2)
EM_ROUNDS = 60
# Probabilities enter the tuning histogram in steps of half a power of two.
STEPS, LOWEST = 2, 80
_BLOCKS = "block long, doc_ids array<long>, roles array<int>, sizes array<int>, codes binary, words binary"


def _packed(values: np.ndarray) -> bytes:
    """Integers as compressed byte planes; the high bytes of counts and of gaps between sorted hashes are mostly zero."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _unpacked(data: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _packed_hashes(hashes: np.ndarray) -> bytes:
    return _packed(np.diff(hashes, prepend=np.uint64(0)))


def _unpacked_hashes(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data, "<u8"), dtype=np.uint64)


def _blocks(docs: DataFrame) -> DataFrame:
    """Blocks of whole texts as numbers into the block's sorted word hashes."""
    def number(batches):
        count = 0
        for batch in batches:
            part = batch.column("part")
            for first, last, data, offsets in text_slices(batch.column("text"), BLOCK_BYTES):
                words = split_words(data, offsets)
                sizes = np.bincount(words.row, minlength=last - first) + 2
                stream = np.full(len(words.row) + 2 * (last - first), END)
                stream[np.cumsum(sizes) - sizes] = START
                stream[np.arange(len(words.row)) + 2 * words.row + 1] = SpanHasher(data, True)(words.start, words.end)
                known, codes = np.unique(stream, return_inverse=True)
                whole = batch.slice(first, last - first)
                yield pa.RecordBatch.from_pylist([{
                    "block": (part[0].as_py() << 32) | count, "doc_ids": whole.column("doc_id").to_pylist(),
                    "roles": whole.column("role").to_numpy(), "sizes": sizes, "codes": _packed(codes.astype("<u4")),
                    "words": _packed_hashes(known)}], arrow)
                count += 1

    arrow = pa.schema([("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("roles", pa.list_(pa.int32())),
                       ("sizes", pa.list_(pa.int32())), ("codes", pa.binary()), ("words", pa.binary())])
    return docs.withColumn("part", F.spark_partition_id().cast("long")).mapInArrow(number, _BLOCKS)


class _Grams:
    """The n-grams of one block; ``at[k]`` numbers each token's (k+1)-gram within ``keys[k]``, or is -1."""

    def __init__(self, row, order: int):
        sizes = row["sizes"].values.to_numpy()
        self.bounds = np.concatenate([[0], np.cumsum(sizes)])
        self.role = np.repeat(row["roles"].values.to_numpy(), sizes)
        stream = _unpacked_hashes(row["words"].as_py())[_unpacked(row["codes"].as_py(), "<u4")]
        place = np.arange(len(stream)) - np.repeat(self.bounds[:-1], sizes)
        self.scored = place > 0
        self.keys, self.at, gram = [], [], stream
        for k in range(order):
            if k:
                gram = np.append(np.uint64(0), mix(gram[:-1] * np.uint64(0x9E3779B97F4A7C15) + stream[1:]))
            inside = place >= k
            keys, found = np.unique(gram[inside], return_inverse=True)
            at = np.full(len(stream), -1)
            at[inside] = found
            self.keys.append(keys)
            self.at.append(at)


def _questions(blocks: DataFrame, order: int, ranges: int) -> DataFrame:
    """One row for each block, order and range of hashes: the n-grams and their counts in the block."""
    def ask(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i] for c in batch.schema.names}
                grams = _Grams(row, order)
                for k, keys in enumerate(grams.keys):
                    inside = grams.at[k] >= 0
                    counts = [np.bincount(grams.at[k][inside & (grams.role == role)], minlength=len(keys)).astype("<u4")
                              for role in (COUNTED, TUNING)]
                    part = ((keys >> np.uint64(40)) * np.uint64(ranges)) >> np.uint64(24)
                    cuts = np.searchsorted(part, np.arange(ranges + 1, dtype=np.uint64))
                    rows = [{"n": k, "part": p, "block": row["block"].as_py(), "keys": _packed_hashes(keys[a:b]),
                             "counted": _packed(counts[0][a:b]), "tuning": _packed(counts[1][a:b])}
                            for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
                    yield pa.RecordBatch.from_pylist(rows, arrow)

    arrow = pa.schema([("n", pa.int32()), ("part", pa.int32()), ("block", pa.int64()), ("keys", pa.binary()),
                       ("counted", pa.binary()), ("tuning", pa.binary())])
    return blocks.mapInArrow(ask, "n int, part int, block long, keys binary, counted binary, tuning binary")


def _answer(questions: pa.Table) -> pa.Table:
    """Total counts for one range, as asked by each block; block -1 holds the numbers of distinct words."""
    get = lambda c, unpack: [unpack(x.as_py()) for x in questions.column(c)]
    keys = get("keys", _unpacked_hashes)
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    totals = [np.bincount(at, np.concatenate(get(c, lambda x: _unpacked(x, "<u4"))), len(distinct)).astype("<u8") for c in ("counted", "tuning")]
    cuts = np.cumsum([0, *map(len, keys)])
    n, part = questions.column("n")[0].as_py(), questions.column("part")[0].as_py()
    rows = [{"n": n, "part": part, "block": block.as_py(), "counted": _packed(totals[0][at[a:b]]),
             "tuning": _packed(totals[1][at[a:b]]), "words": 0, "counted_words": 0}
            for block, a, b in zip(questions.column("block"), cuts, cuts[1:])]
    if n == 0:
        real = distinct != START
        rows.append({"n": 0, "part": part, "block": -1, "counted": b"", "tuning": b"",
                     "words": int(((totals[0] + totals[1])[real] > 0).sum()),
                     "counted_words": int((totals[0][real] > 0).sum())})
    return pa.Table.from_pylist(rows, pa.schema(
        [("n", pa.int32()), ("part", pa.int32()), ("block", pa.int64()), ("counted", pa.binary()),
         ("tuning", pa.binary()), ("words", pa.int64()), ("counted_words", pa.int64())]))


_ANSWERS = "n int, part int, block long, counted binary, tuning binary, words long, counted_words long"


def _estimates(grams: _Grams, answers: pa.Table, order: int, tuning: bool, tokens: int, words: int):
    """Each token's count, its bucket, and its estimates by order (first the uniform one)."""
    rows = sorted(answers.select(["n", "part", "counted", "tuning"]).to_pylist(), key=lambda r: (r["n"], r["part"]))
    estimates, context = [np.full(len(grams.role), 1 / (words + 1))], np.full(len(grams.role), tokens)
    for k in range(order):
        total = np.concatenate([_unpacked(r["counted"], "<u8") + (0 if tuning else _unpacked(r["tuning"], "<u8"))
                                for r in rows if r["n"] == k]).astype(np.int64)
        count = np.where(grams.at[k] >= 0, total[grams.at[k]], 0)
        if k == 0:
            known = count
        estimates.append(count / np.maximum(context, 1))
        bucket = np.where(context > 0, np.log2(np.maximum(context, 1)).astype(np.int64) + 1, 0)
        context = np.append(0, count[:-1])
    return known, bucket, np.stack(estimates)


def learn_weights(bucket: np.ndarray, estimates: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Mixture weights of each bucket by expectation-maximisation over weighted observations.

    ``estimates`` has a row per order.  A bucket starts from, and a rare one
    stays near, equal weights; no weight reaches zero.
    """
    orders, size = len(estimates), 66
    weights = np.full((size, orders), 1 / orders)
    for _ in range(EM_ROUNDS):
        shares = weights[bucket].T * estimates
        shares *= times / np.maximum(shares.sum(axis=0), 1e-300)
        totals = np.stack([np.bincount(bucket, s, size) for s in shares], axis=1) + 0.1
        weights = totals / totals.sum(axis=1, keepdims=True)
    return weights


def scored(docs: DataFrame, role: str, doc_id: str = "doc_id", text: str = "text", order: int = ORDER) -> DataFrame:
    """Scores of whole texts under a model learned from the same table.

    ``role`` names an integer column: COUNTED and TUNING rows train the
    model, the latter also its mixture weights, and UNSEEN rows are only
    scored.  Returns, for each row, doc_id, role, n_tokens (words and one
    end), n_known (tokens seen in training), train_tokens, base_score (log10
    probability under add-one unigrams) and score (that of the model).  A
    null text is empty: it scores its end alone.  Rows that repeat count as
    often as they occur.
    """
    blocks = stored(_blocks(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                                        F.col(role).cast("int").alias("role"))), "blocks")
    sizes = {r["role"]: r["n"] for r in blocks.select(F.explode(F.arrays_zip("roles", "sizes")).alias("d")).groupBy(
        F.col("d.roles").alias("role")).agg(F.sum(F.col("d.sizes") - 1).alias("n")).collect()}
    counted, tokens = sizes.get(COUNTED, 0), sizes.get(COUNTED, 0) + sizes.get(TUNING, 0)
    ranges = max(1, -(-sum(sizes.values()) // RANGE_TOKENS))
    answers = stored(_questions(blocks, order, ranges).groupBy("n", "part").applyInArrow(_answer, _ANSWERS), "counts")
    words, counted_words = answers.where("block = -1").agg(
        F.coalesce(F.sum("words"), F.lit(0)), F.coalesce(F.sum("counted_words"), F.lit(0))).first()

    def histogram(block: pa.Table, answer: pa.Table) -> pa.Table:
        grams = _Grams({c: block.column(c)[0] for c in block.column_names}, order)
        _, bucket, estimates = _estimates(grams, answer, order, True, counted, counted_words)
        use = grams.scored & (grams.role == TUNING)
        steps = np.where(estimates[1:, use] > 0, np.round(-STEPS * np.log2(np.maximum(estimates[1:, use], 1e-300))), LOWEST)
        cells, times = np.unique(np.vstack([bucket[use], np.minimum(steps, LOWEST)]).astype(np.int32), axis=1, return_counts=True)
        return pa.table({"cell": pa.array(cells.T.tolist(), pa.list_(pa.int32())), "times": pa.array(times, pa.int64())})

    def score(block: pa.Table, answer: pa.Table) -> pa.Table:
        row = {c: block.column(c)[0] for c in block.column_names}
        grams = _Grams(row, order)
        known, bucket, estimates = _estimates(grams, answer, order, False, tokens, words)
        chance = np.einsum("ik,ki->i", weights[bucket], estimates)
        sums = lambda v: np.add.reduceat(np.where(grams.scored, v, 0), grams.bounds[:-1])
        return pa.table({
            "doc_id": row["doc_ids"].values, "role": row["roles"].values, "n_tokens": pa.array(np.diff(grams.bounds) - 1),
            "n_known": pa.array(per_row(grams.scored & (known > 0), grams.bounds)),
            "train_tokens": pa.array(np.full(len(grams.bounds) - 1, tokens)),
            "base_score": pa.array(sums(np.log10((known + 1) / (tokens + words + 1)))),
            "score": pa.array(sums(np.log10(chance)))})

    pairs = blocks.groupBy("block").cogroup(answers.where("block >= 0").groupBy("block"))
    cells = pairs.applyInArrow(histogram, "cell array<int>, times long").groupBy("cell").agg(F.sum("times").alias("times")).toPandas()
    found = np.array(cells["cell"].tolist(), np.int64).reshape(-1, order + 1)
    estimates = np.where(found[:, 1:] < LOWEST, 2.0 ** (-found[:, 1:] / STEPS), 0).T
    weights = learn_weights(found[:, 0], np.vstack([np.full(len(found), 1 / (counted_words + 1)), estimates]),
                            cells["times"].to_numpy(float))
    return pairs.applyInArrow(score, "doc_id long, role int, n_tokens long, n_known long, train_tokens long, "
                                     "base_score double, score double")
