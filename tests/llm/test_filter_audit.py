"""The filter audit against a plain count over every order of the filters."""

import os
import re
from itertools import permutations

from hourtally.llm import filter_audit
from hourtally.session import new_run_folder

LONG = " ".join(f"word{i}" for i in range(250))
# Made-up documents: odd texts, copies whose smallest id comes last, a repeated row and a null id.
ROWS = [(90, LONG, "en"), (91, LONG + " #", "en"), (92, "short", "fr"), (93, None, None), (94, "", "en"), (95, "A " * 300, "fr"),
        (50, LONG, "fr"), (51, "short", "fr"), (52, "B" * 40 + " " + LONG, "en"), (None, LONG, "en"), (51, "short", "fr"),
        (10, LONG, "en"), (11, "", None), (12, "a b " * 200, "en"), (9, "short", None), (13, LONG.upper() + "$", "en")]
LABELS = [(10, 1, 0), (50, 1, 1), (90, 0, 1), (9, 1, 0), (92, 1, 1), (None, 1, 1), (13, None, 1), (777, 1, 1)]


def plain_audit(rows):
    quality, toxic = ({i for i, *marks in LABELS if i is not None and marks[k] == 1} for k in (0, 1))
    least = {}
    for i, text, _ in rows:
        least[text or ""] = min(least.get(text or "", 2**63), 2**63 - 1 if i is None else i)
    documents = []
    for i, text, lang in rows:
        text, words = text or "", re.findall(r"[^\x20\x09-\x0D]+", text or "")
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": (2**63 - 1 if i is None else i) > least[text]}
        documents.append((lang or "", {f for f in fails if fails[f]}, i in quality, i in toxic))
    table = {}
    for part in {d[0] for d in documents}:
        own, total = [d[1:] for d in documents if d[0] == part], dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = list(own)
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                total[name] += len(gone)
                failing = sum(name in d[0] for d in own)
                table[part, order, step] = [len(left), len(gone), failing - len(gone), sum(d[0] == {name} for d in own),
                                            sum(d[1] for d in gone), sum(d[2] for d in gone)]
        for order in map("".join, permutations("ABCDE")):
            for step, name in enumerate(order, 1):
                table[part, order, step].append(total[name])
    return table


def as_dict(df):
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    return {(r["part"], r["filter_order"], r["step"]): [r[n] for n in names] for r in df.collect()}


def written(spark, rows, path):
    """One file for every four rows, in their order."""
    for at in range(0, len(rows), 4):
        spark.createDataFrame(rows[at:at + 4], "doc_id long, text string, lang string").coalesce(1).write.mode("append").parquet(path)


def test_smaller_ids_that_arrive_later_retract_earlier_documents(spark):
    path = os.path.join(new_run_folder(spark, "made-up"), "documents.parquet")
    written(spark, ROWS, path)
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    assert as_dict(filter_audit.audited(spark, path, labels, files_per_trigger=1)) == plain_audit(ROWS)


def test_a_restart_goes_on_with_new_files(spark):
    folder = new_run_folder(spark, "made-up")
    path = os.path.join(folder, "documents.parquet")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    for rows in (ROWS[:8], ROWS[8:]):
        written(spark, rows, path)
        docs = spark.readStream.schema("doc_id long, text string, lang string").parquet(path)
        filter_audit.start_counting(docs, labels, folder, slots=4).awaitTermination()
    assert as_dict(filter_audit.interactions(filter_audit.counters(spark, folder))) == plain_audit(ROWS)


def test_no_documents(spark):
    path = os.path.join(new_run_folder(spark, "made-up"), "documents.parquet")
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(path)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audited(spark, path, labels).count() == 0
