"""Language identification by Bloom filters that answer for all languages at once.

Training counts byte n-grams per language and keeps, for each language,
those that it uses at least half as often as the language that uses them
most.  All filters share one bit-sliced table: a slot holds one bit per
language, so reading an n-gram's slots and AND-ing them returns the set of
languages that contain it.  A text's language is the one found most often
after the expected false positives of its filter are taken off.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourtally.llm.wordarrays import mix, per_row, text_slices

NGRAM = 5
# Documents of each language that training reads, on average.
SAMPLE_PER_LANGUAGE = 4000
# An n-gram must make up this share of its language's n-grams, so a language
# holds at most 1 / MIN_RATE of them.
MIN_RATE = 2e-5
UNKNOWN = "und"
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


@dataclass(frozen=True)
class Model:
    """``languages`` by falling share of the training rows, and their filters.

    Bit b of word w of ``table[slot]`` belongs to language 64 * w + b;
    ``noise`` is each filter's chance of a false positive.
    """

    languages: list[str]
    table: np.ndarray
    noise: np.ndarray


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """n-gram starting at each byte, and whether it lies within one text."""
    count = max(0, len(data) - NGRAM + 1)
    codes, packed = _LOWER[data], np.zeros(count, np.uint64)
    for k in range(NGRAM):
        packed = (packed << np.uint64(8)) | codes[k:k + count]
    inside = np.ones(len(data), bool)
    for k in range(1, NGRAM):
        ends = offsets[1:] - k
        inside[ends[ends >= offsets[:-1]]] = False
    return packed, inside[:count]


def _slots(grams: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    h = mix(grams)
    mask = np.uint64(size - 1)
    return (h & mask).astype(np.int64), ((h >> np.uint64(32)) & mask).astype(np.int64)


def train(docs: DataFrame, text: str = "text", lang: str = "lang",
          sample_per_language: int = SAMPLE_PER_LANGUAGE) -> Model:
    """Learn from about ``sample_per_language`` random documents of each language.

    Rows with a null text or language are ignored.  The n-grams that reach
    the driver number at most 1 / MIN_RATE for each language.
    """
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"))
    rows = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(rows, key=lambda x: (-rows[x], x))
    if not languages:
        return Model([], np.zeros((1, 1), np.uint64), np.zeros(0))
    rank = F.create_map(*(F.lit(x) for i, name in enumerate(languages) for x in (name, i)))
    share = F.create_map(*(F.lit(x) for name in languages
                           for x in (name, min(1.0, sample_per_language / rows[name]))))
    sample = labelled.where(F.rand(seed=11) < share[F.col("lang")]).select(rank[F.col("lang")].alias("l"), "text")

    def count(batches):
        for batch in batches:
            label = batch.column("l").to_numpy()
            for first, last, data, offsets in text_slices(batch.column("text")):
                grams, inside = _grams(data, offsets)
                of = np.repeat(label[first:last], np.diff(offsets))[:len(grams)]
                for code in np.unique(of):
                    found, n = np.unique(grams[inside & (of == code)], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(found), code, np.int32)), pa.array(found.view(np.int64)), pa.array(n)],
                        ["l", "gram", "n"])

    counts = sample.mapInArrow(count, "l int, gram long, n long").groupBy("l", "gram").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("l").agg(F.sum("n").alias("total"))
    rates = counts.join(F.broadcast(totals), "l").select("l", "gram", (F.col("n") / F.col("total")).alias("rate"))
    own = (rates.where(F.col("rate") >= MIN_RATE).groupBy("gram")
           .agg(F.max("rate").alias("most"), F.collect_list(F.struct("l", "rate")).alias("uses"))
           .select("gram", F.explode("uses").alias("use"), "most")
           .where(F.col("use.rate") * 2 >= F.col("most")).select("gram", "use.l")).toPandas()
    size = 1 << max(10, int(np.ceil(np.log2(16 * max(1, own.groupby("l").size().max() if len(own) else 1)))))
    table = np.zeros((size, (len(languages) + 63) // 64), np.uint64)
    code = own["l"].to_numpy(np.int64)
    for slots in _slots(own["gram"].to_numpy(np.int64).view(np.uint64), size):
        np.bitwise_or.at(table, (slots, code // 64), np.uint64(1) << (code % 64).astype(np.uint64))
    fill = np.array([((table[:, k // 64] >> np.uint64(k % 64)) & np.uint64(1)).mean() for k in range(len(languages))])
    return Model(languages, table, fill ** 2)


def _has_letter(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    found = per_row(_LETTER[data], offsets) > 0
    for row in np.flatnonzero(~found & (per_row(data > 127, offsets) > 0)):
        found[row] = any(c.isalpha() for c in data[offsets[row]:offsets[row + 1]].tobytes().decode())
    return found


def _decide(model: Model, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: language number (-1: unknown), score, and share of n-grams that fit it."""
    rows = len(offsets) - 1
    letter = _has_letter(data, offsets)
    if not model.languages:
        return np.full(rows, -1), np.zeros(rows), np.zeros(rows)
    grams, inside = _grams(data, offsets)
    bounds = np.minimum(offsets, len(grams))
    a, b = _slots(grams, len(model.table))
    total = per_row(inside, bounds)
    hits = np.zeros((rows, len(model.languages)))
    for word in range(model.table.shape[1]):
        found = model.table[a, word] & model.table[b, word]
        found[~inside] = 0
        for bit in range(min(64, len(model.languages) - 64 * word)):
            hits[:, 64 * word + bit] = per_row((found >> np.uint64(bit)) & np.uint64(1), bounds)
    real = np.maximum(0, (hits - total[:, None] * model.noise) / (1 - model.noise))
    best = real.argmax(axis=1)
    most = real[np.arange(rows), best]
    score = most / np.maximum(real.sum(axis=1), 1e-9)
    return np.where(letter, best, -1), np.where(letter, score, 0.0), np.where(letter, most / np.maximum(total, 1), 0)


def identified(docs: DataFrame, model: Model, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (default: all), ``lang_pred``, ``score`` and ``fit``.

    ``score`` is the winner's share of all languages' corrected hits and
    ``fit`` the share of the text's n-grams that its filter holds.  A null
    text, or one without a letter, is ``und`` with score 0.  Texts too short
    for an n-gram, and ties, go to the language with more training rows.
    Input columns whose names clash with the new ones are replaced.
    """
    new = ["lang_pred", "score", "fit"]
    others = [c for c in (docs.columns if keep is None else keep) if c not in new]
    names = np.array([*model.languages, UNKNOWN], dtype=object)

    def predict(batches):
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(text)):
                best, score, fit = _decide(model, data, offsets)
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in others), pa.array(names[best], pa.string()), pa.array(score),
                     pa.array(fit)], [*others, *new])

    schema = docs.select(*others, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0.0).alias("fit")).schema
    return docs.select(*dict.fromkeys([*others, text])).mapInArrow(predict, schema)
