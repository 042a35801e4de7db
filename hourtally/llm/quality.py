"""Quality rules: how much of a text repeats itself.

Every text is read whole.  Rolling hashes of several n-gram lengths find
the n-grams that occur more than once in a text; the characters of the words
they cover, and those of repeated lines, are measured against all characters
in words.  A text that is short, repeats more than the limits, or consists
largely of symbols is rejected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourtally.llm.wordarrays import SpanHasher, mix, ngrams, per_row, split_words, text_slices

# Largest share of characters inside n-grams that occur more than once, by n.
# First occurrences count too, so one repeated sentence in a short text passes.
NGRAM_LIMITS = {5: 0.40, 7: 0.35, 10: 0.30}
# Largest share of characters inside copies of earlier lines of the text.
LINE_LIMIT = 0.20
# Most symbols (#*$%&|<>) per word.
SYMBOL_LIMIT = 0.25
MIN_WORDS = 50
# Largest share of words inside repeated 3-word windows.
WINDOW_LIMIT = 0.50

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(b"#*$%&|<>")] = True

FIELDS = ["n_words long", "word_chars long", "n_symbols long", "n_dup_lines long", "n_repeat_words long",
          *(f"share_repeated_{n} double" for n in NGRAM_LIMITS), "share_repeated_lines double",
          "base_failed boolean", "kept boolean"]


def _copies(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Masks: keys that occur more than once, and all but one of each."""
    order = np.argsort(keys)
    ordered = keys[order]
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = ordered[1:] == ordered[:-1]
    repeated, extra = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    repeated[order] = same[1:] | same[:-1]
    extra[order] = same[:-1]
    return repeated, extra


def _measure(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    rows = len(offsets) - 1
    words, hasher = split_words(data, offsets), SpanHasher(data, fold_case=False)
    chars = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=chars[1:])
    length = chars[words.end] - chars[words.start]
    n_words = np.bincount(words.row, minlength=rows)
    word_chars = np.bincount(words.row, length, rows).astype(np.int64)

    breaks = np.union1d(np.flatnonzero(data == 10) + 1, offsets[:-1])
    breaks = breaks[breaks <= len(data)]
    ends = np.append(breaks[1:], len(data))
    line_of_word = np.searchsorted(breaks, words.start, "right") - 1
    line_chars = np.bincount(line_of_word, length, len(breaks))
    full = np.flatnonzero(line_chars)
    starts, ends = breaks[full], ends[full]
    ends = ends - (data[ends - 1] == 10)
    line_row = np.searchsorted(offsets, starts, "right") - 1
    _, again = _copies(mix(hasher(starts, ends) + line_row.astype(np.uint64)))
    n_dup_lines = np.bincount(line_row[again], minlength=rows)
    dup_line_chars = np.bincount(line_row[again], line_chars[full][again], rows)

    hashes = hasher(words.start, words.end)
    salted = words.row.astype(np.uint64)

    def covered(n: int) -> np.ndarray:
        first, keys = ngrams(hashes, words.row, n)
        repeated, _ = _copies(mix(keys + salted[first]))
        marks = np.zeros(len(hashes) + 1, np.int32)
        hits = first[repeated]
        marks[hits] += 1
        marks[hits + n] -= 1
        return np.cumsum(marks[:-1]) > 0

    whole = np.maximum(word_chars, 1)
    n_repeat_words = np.bincount(words.row[covered(3)], minlength=rows)
    shares = []
    for n in NGRAM_LIMITS:
        inside = covered(n)
        shares.append(np.bincount(words.row[inside], length[inside], rows) / whole)
    shares.append(dup_line_chars / whole)
    failed = (n_words < MIN_WORDS) | (n_repeat_words > WINDOW_LIMIT * n_words)
    n_symbols = per_row(_IS_SYMBOL[data], offsets)
    kept = ~failed & (n_symbols <= SYMBOL_LIMIT * n_words)
    for share, limit in zip(shares, [*NGRAM_LIMITS.values(), LINE_LIMIT]):
        kept &= share <= limit
    return [n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, *shares,
            failed, kept]


def measured(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (default: all) of ``docs``, the measures and the verdict ``kept``.

    An input column whose name clashes with a measure is replaced.  A null
    or empty text has no words and is rejected.  Each row is judged alone,
    so repeated rows get equal verdicts.
    """
    names = [f.split()[0] for f in FIELDS]
    others = [c for c in (docs.columns if keep is None else keep) if c not in names]

    def measure(batches):
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(text)):
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in others), *(pa.array(v) for v in _measure(data, offsets))],
                    [*others, *names])

    schema = docs.select(*others, *(F.lit(None).cast(f.split()[1]).alias(f.split()[0]) for f in FIELDS)).schema
    return docs.select(*dict.fromkeys([*others, text])).mapInArrow(measure, schema)
