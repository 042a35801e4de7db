"""Periodic runs against a search through every period."""

import random
import re

from fractions import Fraction
from pyspark.sql import functions as F

from hourtally.llm import word_runs
from hourtally.llm.tables import share_package


def plain_runs(words):
    """(start, length, period) of every run, trying all periods from the shortest."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            stop = at + period
            if at > start and stop - start >= max(6, 4 * period):
                found.setdefault((start, stop), period)
            at += at == start
    return sorted((a, b - a, p) for (a, b), p in found.items())


def made_up_texts():
    """Odd texts, and texts of few words in which phrases repeat."""
    rng = random.Random(4)
    texts = [None, "", " \n\t", "a", "a a a a a", "a a a a a a", "A a A a A a A a", "é é é é é é x", "go " * 5000,
             "one two three " * 4, "one two three " * 4 + "one", " ".join(map(str, range(3000)))]
    for _ in range(150):
        words = [rng.choice("abc") for _ in range(rng.randrange(30))]
        at, period = rng.randrange(len(words) + 1), rng.randrange(1, 7)
        words[at:at] = (words[at:at + period] * 12)[:rng.randrange(50)]
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    return texts


def test_runs_equal_a_search_through_every_period(spark):
    share_package(spark)
    texts = made_up_texts()
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[-1:], "doc_id long, text string, runs string, _text string").coalesce(2)
    found = word_runs.collapsed(docs, keep=["doc_id"]).withColumn(
        "best", word_runs.strongest(F.col("runs"))).collect()
    assert len(found) == len(rows) + 1
    for row in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row["doc_id"]] or "")
        want = plain_runs(words)
        assert [tuple(r) for r in row["runs"]] == want
        gone = {i for start, length, period in want for i in range(start + period, start + length)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)
        best = min(want, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        assert (row["best"] and tuple(row["best"])) == best


def test_all_columns_stay_and_no_documents_are_fine(spark):
    share_package(spark)
    docs = spark.createDataFrame([(1, "b b b b b b", "kept")], "doc_id long, text string, _text string")
    assert word_runs.collapsed(docs).first()["_text"] == "kept"
    assert word_runs.collapsed(docs).columns == ["doc_id", "text", "_text", "runs", "collapsed"]
    assert word_runs.collapsed(docs.limit(0)).count() == 0
