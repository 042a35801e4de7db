"""Ids of whole texts from a byte-level BPE file of the ``tokenizers`` library.

Byte-level BPE cuts a text into words and merges within each alone.  Corpora
repeat most words, so a table from word to ids replaces nearly all of that work,
and the library only merges the words that the table lacks.
"""

from __future__ import annotations

import os
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

END_ID = 0
# Characters on whose kind all Unicode versions agree: Latin, Greek and Cyrillic letters, kana, Han, dashes, quotes
# and currency signs.  The library itself cuts texts with any others.
_SETTLED = ("\t\n\r", "\x20-\x7E", "\xA1-\u024F", "\u0391-\u03A1", "\u03A3-\u03C9", "\u0410-\u044F", "\u2010-\u2027", "\u20AC",
            "\u3001-\u3003", "\u3041-\u3094", "\u30A1-\u30FA", "\u4E00-\u9FA5", "\uFF0C")


def _settled(kind: str) -> str:
    """The settled characters of a Unicode kind (L: letters, N: numbers), for use in a character class."""
    spans = (range(ord(s[0]), ord(s[-1]) + 1) for s in _SETTLED[1:])
    return "".join(c for span in spans for c in map(chr, span) if unicodedata.category(c)[0] == kind)


_IS_SETTLED = re.compile(f"[{''.join(_SETTLED)}]*")
# The words that byte-level BPE merges within.
_L, _N = _settled("L"), _settled("N")
_WORDS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_L}]+| ?[{_N}]+| ?[^\s{_L}{_N}]+|\s+(?!\S)|\s+")
# Distinct words held by a worker before its table starts anew, the longest word held, and characters encoded at once.
WORDS_HELD, LONGEST_HELD, CHARS_AT_ONCE = 300_000, 100, 1 << 20
# Byte-level BPE writes bytes as characters: visible Latin-1 ones as themselves, the others as those from U+0100 on.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
_AS_CHARACTERS = {b: 256 + n for n, b in enumerate(_HIDDEN)}


def default_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=2)
def batch_encoder(path: str) -> Callable[[Iterable[str | None]], Iterator[bytes]]:
    """A function from texts (null: empty) to the ids of each in turn, then the end id, as little-endian uint32 bytes."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer, known, end = Tokenizer.from_file(path), {}, array("I", [END_ID]).tobytes()
    merge = tokenizer.model.tokenize

    def merged(word: str) -> bytes:
        plain = word.isascii() and word.lstrip(" ").isprintable()  # of its characters, only the space is hidden
        word = word.replace(" ", "\u0120") if plain else word.encode().decode("latin-1").translate(_AS_CHARACTERS)
        return array("I", [t.id for t in merge(word)]).tobytes()

    def encode(texts: list[str]) -> list[bytes]:
        if len(known) > WORDS_HELD:
            known.clear()
        # The library looks for special tokens, such as <|endoftext|>, before it cuts a text into words.
        cut = [_WORDS.findall(t) if "<|" not in t and _IS_SETTLED.fullmatch(t) else None for t in texts]
        new = set().union(*(words for words in cut if words)).difference(known)
        known.update((w, merged(w)) for w in new)
        found = [b"".join(map(known.__getitem__, words)) + end if words is not None else
                 array("I", tokenizer.encode(t, add_special_tokens=False).ids).tobytes() + end for t, words in zip(texts, cut)]
        for w in new:
            if len(w) > LONGEST_HELD:
                del known[w]
        return found

    def encode_all(texts: Iterable[str | None]) -> Iterator[bytes]:
        waiting, size = [], 0
        for text in texts:
            waiting.append(text or "")
            size += len(waiting[-1])
            if size >= CHARS_AT_ONCE:
                yield from encode(waiting)
                waiting, size = [], 0
        yield from encode(waiting)

    return encode_all


def encoder(path: str) -> Callable[[str | None], bytes]:
    """Like :func:`batch_encoder`, for one text at a time."""
    encode = batch_encoder(path)
    return lambda text: next(encode([text]))
