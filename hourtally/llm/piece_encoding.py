"""SentencePiece encoding and decoding through a table of distinct words.

The model writes a space as a marker in front of the next word.  As long as
no piece has a marker after another character, segmentation never crosses
from one marked word into the next, so each distinct marked word is
segmented once and its ids are joined back in the order of the text.
"""

from __future__ import annotations

import hashlib
import os
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourtally.llm.chunks import PartTable

_MARK = "▁"


def default_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@lru_cache(maxsize=2)
def _tables(path: str):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    if any(_MARK in model.id_to_piece(i).lstrip(_MARK) for i in range(model.get_piece_size())):
        raise ValueError(f"{path} has pieces that cross white space; its texts can't be cut into words")

    def encode(part: str, head: bool) -> tuple[str, str]:
        # The library puts a marker in front of what it is given, but not of an empty text.
        ids = model.encode(part) if part or head else [model.piece_to_id(_MARK)]
        return " ".join(map(str, ids)), model.decode(ids)

    return PartTable(encode, lambda part: not part or part.endswith(_MARK)), str(model.eos_id())


def encode_decode(path: str, text: str | None) -> tuple[str, str]:
    """A text's decimal ids with the end id, joined by spaces, and the text they decode to."""
    table, end = _tables(path)
    values = table(text) if text else []
    ids = " ".join([ids for ids, _ in values if ids] + [end])
    return ids, " ".join([decoded for _, decoded in values])


def encoded(docs: DataFrame, model_file: str | None = None, text: str = "text", digests: bool = False,
            keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (default: all), ``n_tokens``, and ids and decoded text.

    The two are ``ids`` (decimal, joined by one space) and ``decoded``, or
    with ``digests`` the lowercase SHA-256 of each, ``ids_sha256`` and
    ``decoded_sha256``.  A null text reads as empty: its only id is the end
    id.  Input columns whose names clash with the new ones are replaced.
    """
    path = model_file or default_file()
    new = ["n_tokens", *(["ids_sha256", "decoded_sha256"] if digests else ["ids", "decoded"])]
    others = [c for c in (docs.columns if keep is None else keep) if c not in new]
    digest = (lambda s: hashlib.sha256(s.encode()).hexdigest()) if digests else (lambda s: s)

    def run(batches):
        for batch in batches:
            n, ids, decoded = [], [], []
            for value in batch.column(text):
                a, b = encode_decode(path, value.as_py())
                n.append(a.count(" ") + 1)
                ids.append(digest(a))
                decoded.append(digest(b))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), pa.array(n, pa.int64()), pa.array(ids, pa.string()),
                 pa.array(decoded, pa.string())], [*others, *new])

    schema = docs.select(*others, F.lit(0).cast("long").alias(new[0]), *(F.lit("").alias(c) for c in new[1:])).schema
    return docs.select(*dict.fromkeys([*others, text])).mapInArrow(run, schema)
