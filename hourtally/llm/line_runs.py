"""Removing repeated runs of lines from a corpus, by a suffix array over line ids.

Lines become ids, and only stretches of lines that all occur elsewhere too
can hold a repeated run.  Prefix doubling ranks the suffixes of those
stretches by their first 1, 2, 4, ... lines: a rank for twice the length is
the rank of a pair of ranks, made by one distributed sort of the distinct
pairs.

A run counts from ``min_words`` words.  Every suffix is cut where it first holds
as many, and again after each line that no later suffix could reach with as
many.  Suffixes that are equal up to such a cut form an interval of the suffix
array whose longest common prefix is long enough.  The copy that comes first in
the corpus stays, and the lines of all later ones are deleted.  A longer repeated
run is the union of such pieces: each of its lines ends one or begins one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourtally.llm.tables import stored

MIN_WORDS = 50
_WORD = r"[^\x20\x09-\x0D]+"
_DOC = ["doc", "text_key"]
_AT = [*_DOC, "line"]


def _ranked(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The distinct keys that occur more than once, with ``order`` following their sort."""
    repeated = rows.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1").drop("n")
    ordered = repeated.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return stored(ordered.withColumn("order", F.monotonically_increasing_id()), "ranks")


def _suffixes(docs: DataFrame, min_words: int) -> DataFrame:
    """Lines that lie in stretches of repeated lines, ranked, with the ``runs`` that begin there.

    A run is given by the number of lines that it needs and the place of its last.

    Lines without a word are skipped.  ``line`` numbers the others, while
    ``first`` and ``last`` are places in the text, blank lines included.
    """
    split = F.filter(F.transform(F.split("text", "\n", -1), lambda x, i: F.struct(i.alias("place"), x.alias("content"))),
                     lambda x: x["content"].rlike(_WORD))
    lines = docs.select(*_DOC, F.posexplode(split).alias("line", "l")).select(
        *_AT, F.col("l.place").alias("first"), F.xxhash64("l.content").alias("id"),
        F.xxhash64(F.lit(1), "l.content").alias("id2"), F.regexp_count("l.content", F.lit(_WORD)).alias("words"))
    lines = stored(lines, "lines")
    ranked = lines.join(_ranked(lines, ["id", "id2"]), ["id", "id2"]).drop("id", "id2").withColumnRenamed(
        "order", "rank").dropDuplicates(_AT)
    in_doc = Window.partitionBy(*_DOC).orderBy("line")
    ranked = ranked.withColumn("stretch", F.col("line") - F.row_number().over(in_doc))
    stretch = Window.partitionBy(*_DOC, "stretch")
    ranked = ranked.withColumn("all_words", F.sum("words").over(stretch)).where(F.col("all_words") >= min_words)
    # Every line adds a word at least, so a run that must hold min_words words
    # takes the lines before which fewer than that have passed.
    ranked = ranked.withColumn("before", F.sum("words").over(stretch.orderBy("line")) - F.col("words"))
    run = stretch.orderBy("before").rangeBetween(Window.currentRow, min_words - 1)
    complete = F.col("all_words") - F.col("before") >= min_words
    # The lines at which the last suffix with min_words words before their end is this one.
    ranked = ranked.withColumn("upto", F.col("before") + F.col("words"))
    places = F.collect_list("first").over(stretch.orderBy("upto").rangeBetween(Window.currentRow, min_words - 1))
    ranked = ranked.select(*_AT, "rank", F.struct(F.count("*").over(run).cast("int").alias("need"), F.max("first").over(run).alias("last"))
                           .alias("shortest"), "first", places.alias("places"), complete.alias("complete"))
    longer = F.filter(F.transform("places", lambda place, i: F.struct((i + 1).alias("need"), place.alias("last"))),
                      lambda r: r["need"] > F.col("shortest.need"))
    runs = F.when(F.col("complete"), F.concat(F.array("shortest"), longer)).otherwise(F.expr("cast(array() as array<struct<need: int, last: int>>)"))
    return ranked.select(*_AT, "first", runs.alias("runs"), "rank")


def _at_depth(suffixes: DataFrame) -> DataFrame:
    """Each run of the suffixes with the key (need, rank, then) of its ``need`` lines, by prefix doubling."""
    found, size = None, 1
    while True:
        # size to 2 * size - 1 lines are given by their first and their last `size` lines.
        tails = suffixes.select(*_DOC, F.col("line").alias("tail"), F.col("rank").alias("then"))
        cut = (suffixes.select(*_AT, "first", "rank", F.explode(F.filter("runs", lambda r: r["need"] < 2 * size)).alias("r"))
               .select(*_AT, "first", "rank", "r.*")
               .withColumn("tail", F.col("line") + F.col("need") - size).join(tails, [*_DOC, "tail"]).drop("tail"))
        found = cut if found is None else found.unionByName(cut)
        suffixes = suffixes.withColumn("runs", F.filter("runs", lambda r: r["need"] >= 2 * size))
        if suffixes.where(F.size("runs") > 0).isEmpty():
            return found
        following = suffixes.select(*_DOC, (F.col("line") - size).alias("line"), F.col("rank").alias("then"))
        pairs = stored(suffixes.join(following, _AT), "pairs")
        suffixes = stored(pairs.join(_ranked(pairs, ["rank", "then"]), ["rank", "then"]).drop("rank", "then")
                          .withColumnRenamed("order", "rank"), "suffixes")
        size *= 2


def later_copies(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc, text_key, runs): places of the lines of ``docs`` (doc, text_key, text) to delete.

    ``runs`` holds disjoint (first, last) places, both included.
    """
    suffixes = stored(_at_depth(stored(_suffixes(docs, min_words), "suffixes")), "intervals")
    interval = ["need", "rank", "then"]
    place = F.struct(*_AT)
    original = suffixes.groupBy(*interval).agg(F.min(place).alias("original"), F.count("*").alias("n")).where("n > 1")
    later = suffixes.join(original, interval).where(place != F.col("original")).select(*_DOC, "first", "last")
    in_doc = Window.partitionBy(*_DOC).orderBy("first")
    reached = F.max("last").over(in_doc.rowsBetween(Window.unboundedPreceding, -1))
    starts = later.withColumn("starts", F.coalesce((F.col("first") > reached).cast("int"), F.lit(1)))
    return (starts.withColumn("run", F.sum("starts").over(in_doc.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*_DOC, "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .groupBy(*_DOC).agg(F.collect_list(F.struct("first", "last")).alias("runs")))


def without_repeated_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated line runs deleted from ``text``, and ``n_deleted_lines``.

    A run has at least ``min_words`` words.  The copy in the document with
    the smallest id stays (null ids come first).  All rows stay, a full copy
    with an empty text.  Rows that agree in both id and text count as one
    document: they are edited alike.  A null text stays null.  An input
    column named ``n_deleted_lines`` is replaced.
    """
    own = {"doc": F.coalesce(F.col(doc_id).cast("long"), F.lit(-2**63)), "text_key": F.xxhash64(text)}
    runs = later_copies(docs.select(*(c.alias(n) for n, c in own.items()), F.col(text).alias("text")), min_words)
    runs = runs.select(F.struct("doc", "text_key").alias("key"), "runs")
    keyed = docs.select(F.struct(*(c.alias(n) for n, c in own.items())).alias("key"), F.struct(*docs.columns).alias("row"))
    joined = keyed.join(runs, "key", "left")
    inside = lambda i: F.exists("runs", lambda r: (i >= r["first"]) & (i <= r["last"]))
    whole = F.col("row")[text]
    left = F.array_join(F.filter(F.split(whole, "\n", -1), lambda x, i: ~inside(i)), "\n")
    deleted = F.expr("aggregate(runs, 0L, (n, r) -> n + r.last - r.first + 1)")
    columns = [F.when(F.col("runs").isNull(), whole).otherwise(left).alias(c) if c == text else F.col("row")[c].alias(c)
               for c in docs.columns if c != "n_deleted_lines"]
    return joined.select(*columns, F.coalesce(deleted, F.lit(0)).alias("n_deleted_lines"))
