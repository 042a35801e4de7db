"""SimHash groups against every pair compared bit by bit."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from hourtally.llm import simhash
from hourtally.llm.tables import share_package

_rng = random.Random(11)


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(codes):
    """The first of each code's group, by comparing all pairs."""
    root = list(range(len(codes)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(codes):
        for j in range(i):
            if (a ^ codes[j]).bit_count() <= 3:
                x, y = sorted((top(i), top(j)))
                root[y] = x
    return [top(i) for i in range(len(codes))]


def made_up_texts():
    """Odd texts, and families of texts that differ in a few words."""
    vocabulary = [f"{a}{b}" for a in "AbcdEf" for b in ("la", "é", "日x", "ro,")]
    texts = [None, "", " \n", "one", "one two", "ONE\ttwo", "one\x1ftwo three", "a b c", "A  b\nc", "x" * 3000]
    for _ in range(12):
        base = [_rng.choice(vocabulary) + str(_rng.randrange(50)) for _ in range(_rng.choice([8, 60, 900]))]
        for _ in range(6):
            copy = list(base)
            for _ in range(_rng.randrange(3)):
                copy[_rng.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))
    return texts


def test_groups_equal_all_pairs(spark):
    share_package(spark)
    texts = made_up_texts()
    rows = [(1000 - i, t, "x", 1) for i, t in enumerate(texts)] + [(None, texts[-1], None, None), (None, "alone here now", None, None)]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, fingerprint string, component_id int")
    got = simhash.grouped(docs).collect()
    assert len(got) == len(rows) + 1
    codes = [plain_fingerprint(t) for _, t, _, _ in rows]
    assert {(r["doc_id"], r["fingerprint"] % 2**64) for r in got} == {(row[0], c) for row, c in zip(rows, codes)}
    group = plain_groups(codes)
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    want = {(row[0], c, least[g]) for row, c, g in zip(rows, codes, group)}
    assert {(r["doc_id"], r["fingerprint"] % 2**64, r["component_id"]) for r in got} == want
    assert len(set(group)) < len(set(codes))


@pytest.mark.parametrize("crowded", [simhash.CROWDED, 20])
def test_links_connect_what_all_pairs_connect(spark, crowded):
    share_package(spark)
    centres = [_rng.getrandbits(64) for _ in range(4)]
    codes = {0, 2**64 - 1, 7, 8}
    for _ in range(600):  # around each centre, many codes differ in few bits
        code = _rng.choice(centres)
        for _ in range(_rng.randrange(9)):
            code ^= 1 << _rng.randrange(64)
        codes.add(code)
    codes = sorted(codes)
    table = spark.createDataFrame([(c - 2**64 if c >> 63 else c,) for c in codes], "code long")
    place = {c: i for i, c in enumerate(codes)}
    root = list(range(len(codes)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for r in simhash.links(table, crowded).collect():
        a, b = sorted(top(place[r[c] % 2**64]) for c in "ab")
        root[b] = a
    assert [top(i) for i in range(len(codes))] == plain_groups(codes)


def test_no_documents(spark):
    share_package(spark)
    assert simhash.grouped(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_gray_ranks_follow_gray_codes(spark):
    table = spark.range(1000).select("id", simhash.gray_rank(F.col("id").bitwiseXOR(F.shiftright("id", 1))).alias("rank"))
    assert all(r["id"] == r["rank"] for r in table.collect())
