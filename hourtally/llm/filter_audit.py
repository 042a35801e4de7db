"""What each quality filter adds to the others, kept up to date as documents arrive.

Documents are read as a stream of files.  Four filters look at a text alone;
the fifth fails every copy of a text but the one with the smallest id, which can
change whenever a document arrives.  Keyed state therefore holds the smallest id
of every text seen.  When a smaller one arrives, the document that had it is
retracted from its part's counters, and counted again as a copy.  The counters
say how many documents fail each combination of filters.  That is all it takes
to tell what any order of the filters would remove, and where.

State is kept for slots of texts, not for single ones, so that Python is called
once for thousands of documents.  Copies are counted within a task before they
are sent, so a text that fills a third of all rows is no burden to its slot.

State takes about 50 bytes for each distinct text and lies where the cluster's
``spark.sql.streaming.stateStore.providerClass`` puts it: by default in the
executors' memory, with RocksDB's provider on their disks.
"""

from __future__ import annotations

import os
from itertools import permutations

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hourtally.session import new_run_folder
from hourtally.streaming.feeds import stream_session, write_epoch

SHORT_WORDS, LEAST_DISTINCT_PERCENT, MOST_CAPITALS_PERCENT = 200, 50, 3
COPY = "E"
FILTERS = "ABCD" + COPY
# Texts that a state slot holds on average.
TEXTS_PER_SLOT = 2000
_KIND = ["part", "fails", "good", "toxic"]
_TEXT = ["text_a", "text_b"]
_SEEN = ("slot long, text_a long, text_b long, part string, fails string, good boolean, toxic boolean, "
         "doc_id long, firsts long, n long")
_CHANGES = "part string, fails string, good boolean, toxic boolean, n long"
_NO_ID = 2**63 - 1


def content_failures(text: Column) -> Column:
    """The letters of the filters that a text fails by its content, in order.

    A: fewer than 200 words.  B: fewer than half of the words are distinct.
    C: more than 3 percent capitals (A-Z).  D: has one of ``#$%&*|``.
    """
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    size, capitals = F.size(words), F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    failed = {"A": size < SHORT_WORDS, "B": 100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT_PERCENT * size,
              "C": 100 * capitals > MOST_CAPITALS_PERCENT * F.length(text), "D": text.rlike(r"[#$%&*|]")}
    return F.concat(*(F.when(c, letter).otherwise("") for letter, c in failed.items()))


def _seen(docs: DataFrame, labels: DataFrame, slots: int) -> DataFrame:
    """What the counters need of each document, copies within a batch of rows counted together."""
    text = F.coalesce("text", F.lit(""))
    facts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"),
                        content_failures(text).alias("fails"), F.xxhash64(text).alias("text_a"),
                        F.xxhash64(F.lit(1), text).alias("text_b"))
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("labelled")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = facts.join(marks, facts["doc_id"] == marks["labelled"], "left").select(
        F.pmod("text_a", F.lit(slots)).alias("slot"), *_TEXT, "part", "fails",
        F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"),
        F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc_id"))

    def combine(frames):
        for rows in frames:
            keys = ["slot", *_TEXT, *_KIND]
            least = rows.groupby(keys)["doc_id"].transform("min")
            rows = rows.assign(firsts=(rows["doc_id"] == least).astype("int64"), n=1)
            yield rows.groupby(keys, as_index=False).agg({"doc_id": "min", "firsts": "sum", "n": "sum"})

    return marked.mapInPandas(combine, _SEEN)


def changes(held: pd.DataFrame | None, new: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """State of a slot after ``new`` documents, and what they change in the counters.

    ``held`` has, for every text, the documents with its smallest id.
    """
    known = new if held is None else pd.concat([held, new], ignore_index=True)
    first = known["doc_id"] == known.groupby(_TEXT)["doc_id"].transform("min")
    before = 0 if held is None else len(held)
    arrived, displaced = known[before:], known[:before][~first[:before]]
    as_copy = lambda rows: rows["fails"] + COPY
    firsts = arrived["firsts"].where(first[before:], 0)
    counted = [arrived.assign(n=firsts), arrived.assign(n=arrived["n"] - firsts, fails=as_copy(arrived)),
               displaced.assign(n=-displaced["firsts"]), displaced.assign(n=displaced["firsts"], fails=as_copy(displaced))]
    delta = pd.concat([c[[*_KIND, "n"]] for c in counted]).groupby(_KIND, as_index=False)["n"].sum()
    kept = known[first].groupby([*_TEXT, *_KIND, "doc_id"], as_index=False)["firsts"].sum()
    return kept.assign(n=kept["firsts"]), delta[delta["n"] != 0]


def _update(key, frames, state):
    new = pd.concat(frames, ignore_index=True).drop(columns="slot")
    columns = [*_TEXT, *_KIND, "doc_id", "firsts"]
    held = None
    if state.exists:
        held = pd.DataFrame(dict(zip(columns, state.get))).assign(n=lambda d: d["firsts"])
    kept, delta = changes(held, new)
    state.update(tuple(kept[c].tolist() for c in columns))
    yield delta


_STATE = ("text_a array<long>, text_b array<long>, part array<string>, fails array<string>, good array<boolean>, "
          "toxic array<boolean>, doc_id array<long>, firsts array<long>")


def start_counting(docs: DataFrame, labels: DataFrame, folder: str, slots: int) -> StreamingQuery:
    """Count all pending files of the stream ``docs`` (doc_id, text, lang), then stop.

    Started again on the same ``folder``, it goes on with new files only;
    ``slots`` must then be the same.  ``labels`` has doc_id, quality and toxic.
    """
    counted = _seen(docs, labels, slots).groupBy("slot").applyInPandasWithState(
        _update, _CHANGES, _STATE, "update", "NoTimeout")

    def publish(batch: DataFrame, epoch: int) -> None:
        write_epoch(batch.groupBy(*_KIND).agg(F.sum("n").alias("n")), epoch, os.path.join(folder, "changes"))

    return (counted.writeStream.outputMode("update").foreachBatch(publish)
            .option("checkpointLocation", os.path.join(folder, "checkpoint")).trigger(availableNow=True).start())


def counters(spark: SparkSession, folder: str) -> DataFrame:
    """(part, fails, good, toxic, n): documents by the filters that they fail, so far."""
    try:
        changed = spark.read.schema(_CHANGES).parquet(os.path.join(folder, "changes"))
    except AnalysisException:  # nothing has arrived yet
        changed = spark.createDataFrame([], _CHANGES)
    return changed.groupBy(*_KIND).agg(F.sum("n").alias("n")).where("n <> 0")


def interactions(counts: DataFrame) -> DataFrame:
    """What every filter removes at every place in every order of the filters, for each part.

    ``counts`` is as :func:`counters` returns it.  ``redundant`` documents fail
    the step's filter but are gone by then, ``unique_fails`` fail no other, and
    ``shapley`` adds up what the filter removes over all orders.
    """
    orders = F.lit(["".join(p) for p in permutations(FILTERS)])
    gone = F.when(F.col("fails") == "", len(FILTERS) + 1).otherwise(
        F.expr("array_min(transform(split(fails, ''), x -> position(x, filter_order)))"))
    steps = (counts.withColumn("filter_order", F.explode(orders)).withColumn("gone", gone)
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
             .withColumn("filter", F.expr("substring(filter_order, step, 1)")))
    removed = F.col("gone") == F.col("step")
    number = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    table = steps.groupBy("part", "filter_order", "step", "filter").agg(
        number(F.col("gone") > F.col("step")).alias("kept"), number(removed).alias("removed"),
        number(F.col("fails").contains(F.col("filter")) & (F.col("gone") < F.col("step"))).alias("redundant"),
        number(F.col("fails") == F.col("filter")).alias("unique_fails"),
        number(removed & F.col("good")).alias("good_lost"), number(removed & F.col("toxic")).alias("toxic_lost"))
    return table.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")


def audited(spark: SparkSession, path: str, labels: DataFrame, files_per_trigger: int | None = None) -> DataFrame:
    """:func:`interactions` over the Parquet documents at ``path``, read as a stream from first to last.

    Null texts are empty, a null ``lang`` is the part '', and a null id is
    greater than all others.  Rows with equal text and id are not copies of each
    other.  Without documents there are no rows.  A trigger reads a file for
    every core unless ``files_per_trigger`` says otherwise.
    """
    table = spark.read.parquet(path)
    session = stream_session(spark)
    slots = max(spark.sparkContext.defaultParallelism, table.count() // TEXTS_PER_SLOT)
    # A stream may start from a single file only if a pattern names it.
    docs = (session.readStream.schema(table.schema)
            .option("maxFilesPerTrigger", files_per_trigger or spark.sparkContext.defaultParallelism)
            .parquet(f"{path[:-1]}[{path[-1]}]"))
    folder = new_run_folder(spark, "filter-audit")
    start_counting(docs, labels, folder, slots).awaitTermination()
    return interactions(counters(spark, folder))
