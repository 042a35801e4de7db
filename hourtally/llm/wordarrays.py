"""Words, lines and n-grams of many texts at once, as numpy arrays.

Texts arrive as Arrow columns, whose UTF-8 bytes already lie end to end.
White space is ASCII (space, tab to carriage return), so no multi-byte
character is ever split.  Hashes are 64-bit polynomials over random byte
values: equal bytes always hash alike, and two different strings collide
with a chance of about their length in 2**63.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A slice's arrays take about 60 times its bytes.
SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE_BASE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_VALUES = np.random.default_rng(20250605).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = _VALUES.copy()
_FOLDED[65:91] = _VALUES[97:123]
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, last row, bytes, offsets) for runs of whole texts.

    A run holds at most ``max_bytes``, or one longer text alone.  A null
    reads as an empty text.
    """
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else []
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        _powers = tuple(np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n - 1, b, np.uint64))])
                        for b in (_BASE, _INVERSE_BASE))
    return _powers


class SpanHasher:
    """Hashes of any byte spans of one slice, from one running sum."""

    def __init__(self, data: np.ndarray, fold_case: bool):
        powers, self._inverse = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        values = (_FOLDED if fold_case else _VALUES)[data]
        values *= powers[:len(data)]
        np.cumsum(values, out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])


@dataclass
class Words:
    """Words of a slice: their byte spans and the row (from 0) of their text."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Maximal runs of bytes that are not ASCII white space, per text."""
    space = IS_SPACE[data]
    begins, ends = ~space, ~space
    begins[1:] &= space[:-1]
    ends[:-1] &= space[1:]
    filled = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    begins[heads] = ~space[heads]
    ends[tails] = ~space[tails]
    start = np.flatnonzero(begins)
    return Words(start, np.flatnonzero(ends) + 1, np.searchsorted(offsets, start, "right") - 1)


def ngrams(hashes: np.ndarray, row: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(first item, hash) of every run of ``n`` items within one row."""
    count = max(0, len(hashes) - n + 1)
    first = np.flatnonzero(row[:count] == row[n - 1:]) if count else np.zeros(0, np.int64)
    h = np.zeros(len(first), np.uint64)
    for k in range(n):
        h = h * _BASE + hashes[first + k]
    return first, mix(h)


def per_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over each row's slots."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]
