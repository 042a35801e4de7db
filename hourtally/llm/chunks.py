"""Tokenise each distinct chunk of text once.

Neither tokenizer used here ever joins a space to what stands before it, so a
text can be cut in front of every space that follows a visible character and
its parts encoded alone.  Corpora repeat most of their words: a table from
part to encoding then replaces nearly all calls of the tokenizer, and a
text's encoding is the values of its parts in order.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

# Distinct parts held in a worker's table before it starts anew, and the longest part held.
TABLE_SIZE = 400_000
LONGEST_HELD = 100


class PartTable(dict):
    """Encodings of parts, made on first use.

    A text is cut at every space.  A part that is empty or ends in white
    space (as ``is_open`` tells) belongs together with what follows it: it
    has the value None and is encoded with its successors.  The text's first
    part has no space before it and is looked up as a 1-tuple.
    """

    def __init__(self, encode: Callable[[str, bool], Any], is_open: Callable[[str], bool]):
        super().__init__()
        self._encode, self._is_open = encode, is_open

    def __missing__(self, key):
        head = type(key) is tuple
        part = key[0] if head else key
        value = None if self._is_open(part) else self._encode(part, head)
        return self._held(key, part, value)

    def _held(self, key, part: str, value):
        if len(part) <= LONGEST_HELD:
            self[key] = value
        return value

    def _joined(self, parts: list):
        """The value of open parts and the one that closes them."""
        head = type(parts[0]) is tuple
        text = " ".join([parts[0][0], *parts[1:]] if head else parts)
        if head or len(parts) == 1:
            return self._encode(text, head)
        value = self.get(text)  # with a space inside, it is no single part's key
        return self._held(text, text, self._encode(text, False)) if value is None else value

    def __call__(self, text: str) -> list:
        """The values of a text's parts, in order."""
        if len(self) > TABLE_SIZE:
            self.clear()
        parts = text.split(" ")
        parts[0] = (parts[0],)
        values = [self[p] for p in parts]
        if None not in values:
            return values
        closed, done, last = [], 0, len(parts) - 1
        for start in [i for i, value in enumerate(values) if value is None]:
            if start < done:
                continue
            end = start
            while end < last and values[end] is None:
                end += 1
            closed += values[done:start]
            closed.append(self._joined(parts[start:end + 1]))
            done = end + 1
        return closed + values[done:]
