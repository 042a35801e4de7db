"""I-Match fingerprints with randomised lexicons.

Terms that are neither too common nor too rare, by their inverse document
frequency over the whole corpus, make up the lexicon.  A text keeps its
distinct terms of the lexicon; these are sorted and hashed, once for each of
several random subsets of the lexicon.  An edit changes the hashes of the
subsets that hold an edited term and leaves the others alone, so the share of
equal hashes tells how alike two texts are.

The subsets part the lexicon, so together they cover every term of a text.
There are as many as suit the text's number of terms: a long text gets more
hashes, not coarser ones.  Each text is hashed under two such partings, one
twice as fine as the other, so that texts up to about twice as long can be
compared.  Built-in functions do all the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourtally.llm.tables import stored

# Terms that a text has in a subset of the coarser parting, on average: this many up to twice as many.
SUBSET_TERMS = 2
# Shares of all documents that a lexicon term occurs in.  The lower bound
# limits the lexicon to a document's average number of terms / LEAST_SHARE.
LEAST_SHARE, MOST_SHARE = 0.0005, 0.10
_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _terms(text: str) -> Column:
    """Hashes of the distinct lower-case terms of a text; none for a null text."""
    words = F.array_remove(F.array_distinct(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), _BREAK)), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def lexicon(docs: DataFrame, text: str = "text") -> DataFrame:
    """The term hashes (``term``) whose document frequency lies in the band, counted over all of ``docs``."""
    n = docs.count()
    counts = docs.select(F.explode(_terms(text)).alias("term")).groupBy("term").count()
    return stored(counts.where(F.col("count").between(LEAST_SHARE * n, max(1.0, MOST_SHARE * n))).select("term"), "lexicon")


def _subset_hashes(terms: str, bits: str) -> Column:
    """A one-byte hash for each of the 2**``bits`` subsets that part the lexicon, null where the text has no term.

    ``terms`` are sorted, and a subset holds those that begin with the same
    bits.  They lie together; a semicolon is written for each step from one
    subset to the next, and a comma within one.
    """
    subset = lambda term: f"shiftright({term}, 64 - ({bits}))"
    half = f"shiftleft(1L, {bits} - 1)"
    steps = f"{subset('t')} - if(i = 0, -{half}, {subset(f'get({terms}, i - 1)')})"
    listed = F.expr(f"array_join(transform({terms}, (t, i) -> concat(repeat(';', cast({steps} as int)), if(i > 0 and {steps} = 0, ',', ''), hex(t))), '')")
    rest = F.expr(f"repeat(';', cast({half} - 1 - {subset(f'element_at({terms}, -1)')} as int))")
    return F.transform(F.split(F.concat(listed, rest), ";", -1),
                       lambda own: F.when(own != "", (F.pmod(F.xxhash64(own), F.lit(256)) - 128).cast("tinyint")))


def fingerprint(terms: str) -> Column:
    """The fingerprint of a text by its sorted lexicon terms, null if it has none.

    It holds ``bits`` and the hashes ``coarse`` and ``fine``, of 2**bits
    subsets and of twice as many.
    """
    bits = f"greatest(1, cast(floor(log2(size({terms}) / {SUBSET_TERMS})) as int))"
    return F.when(F.size(terms) > 0, F.struct(F.expr(bits).alias("bits"), _subset_hashes(terms, bits).alias("coarse"),
                                              _subset_hashes(terms, f"{bits} + 1").alias("fine")))


def as_text(print_: str, text_hash: str) -> Column:
    """A fingerprint as text; a text without lexicon terms is given by the hash of all of it."""
    part = lambda c: F.array_join(F.transform(f"{print_}.{c}", lambda h: F.lower(F.lpad(F.hex(h + F.lit(128)), 2, "0"))), "", "--")
    return F.when(F.col(print_).isNull(), F.concat(F.lit("text:"), F.lower(F.hex(text_hash)))).otherwise(
        F.concat_ws(":", part("coarse"), part("fine")))


def likeness(a: str, b: str) -> Column:
    """Share of equal hashes among the subsets that either text has terms of, less what chance alone gives.

    The finest parting that both texts have decides; without one they are not alike.
    """
    def share(x: str, y: str) -> Column:
        same = F.filter(F.zip_with(f"{a}.{x}", f"{b}.{y}", lambda p, q: F.when(p.isNotNull() | q.isNotNull(), p.eqNullSafe(q))),
                        lambda equal: equal.isNotNull())
        equal = F.size(F.filter(same, lambda e: e)) / F.size(same)
        return F.greatest(F.lit(0.0), (256 * equal - 1) / 255)

    gap = F.col(f"{a}.bits") - F.col(f"{b}.bits")
    return F.coalesce(F.when(gap == 0, share("fine", "fine")).when(gap == 1, share("coarse", "fine"))
                      .when(gap == -1, share("fine", "coarse")), F.lit(0.0))


def following(ids: DataFrame, order: list[Column], columns: list[str]) -> DataFrame:
    """Rows of ``ids`` with ``next``, the row after each in ``order``; the first follows the last.

    Rows are sorted by ranges; only the first row of each range is looked up
    across ranges.
    """
    row = F.struct(*columns)
    ranged = stored(ids.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "ordered")
    in_range = Window.partitionBy("range").orderBy(*order)
    inner = ranged.withColumn("next", F.lead(row).over(in_range)).withColumn("_nth", F.row_number().over(in_range))
    inner = stored(inner, "inner")
    heads = inner.where("_nth = 1").select("range", row.alias("head"))
    ranges = Window.orderBy("range")
    whole = ranges.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    heads = heads.select("range", F.coalesce(F.lead("head").over(ranges), F.first("head").over(whole)).alias("head"))
    return inner.join(heads, "range").select(*columns, F.coalesce("next", "head").alias("next"))


def edit_sensitivity(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's fingerprint beside those of an edited copy and of the next document.

    The edited copy has its last third replaced by the beginning of the next
    document, by descending id (null ids last; the first follows the last).
    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next, a row for each row of ``docs``.  A null text is
    empty.  Rows that agree in id and text have the same next document.
    Texts without lexicon terms are like equal texts only.
    """
    key = F.struct(F.coalesce(F.col(doc_id).cast("long"), F.lit(-2**63)).alias("id"),
                   F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("hash"))
    keyed = docs.select(key.alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    sizes = (docs.select(key.alias("key"), F.length(F.coalesce(F.col(text), F.lit(""))).alias("n"))
             .groupBy("key.id", "key.hash").agg(F.first("n").alias("n")))
    pairs = stored(following(sizes, [F.desc("id"), F.asc("hash")], ["id", "hash", "n"]).select(
        F.struct("id", "hash").alias("key"), F.struct("next.id", "next.hash").alias("next"),
        F.floor(F.col("n") / 3).cast("int").alias("cut")), "pairs")
    # Only the characters that the edit needs travel to the document before.
    heads = (pairs.join(keyed.select(F.col("key").alias("next"), "text"), "next")
             .select("key", "next", "cut", F.expr("substring(text, 1, cut)").alias("head")).dropDuplicates(["key"]))
    edited = F.expr("concat(substring(text, 1, length(text) - cut), head)")
    # The key of ``heads`` may be null by its type, so it is the one that the join, and all that follows, is partitioned by.
    both = keyed.join(heads, keyed["key"] == heads["key"]).select(heads["key"], "next", "text", edited.alias("edited"))
    facts = both.select("key", "next", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                        F.xxhash64("edited").alias("edited_hash"))
    # Both branches start from the same shuffled texts, and terms stay in the task that has their text.
    terms = F.concat(*(F.transform(_terms(c), lambda t: F.struct(F.lit(c == "edited").alias("changed"), t.alias("term")))
                       for c in ("text", "edited")))
    of = lambda changed: F.sort_array(F.collect_set(F.when(F.col("changed") == changed, F.col("term"))))
    kept = (both.select("key", "next", F.explode(terms).alias("t")).select("key", "next", "t.*")
            .join(F.broadcast(lexicon(docs, text)), "term").groupBy("key", "next").agg(of(False).alias("own"), of(True).alias("new")))
    prints = kept.select("key", fingerprint("own").alias("a"), fingerprint("new").alias("b"))
    found = stored(facts.join(prints, "key", "left"), "fingerprints")
    rows = found.join(found.select(F.col("key").alias("next"), F.col("a").alias("c")).dropDuplicates(["next"]), "next", "left")
    like = lambda other, other_hash: F.when(F.col("key.hash") == F.col(other_hash), 1.0).otherwise(likeness("a", other))
    return rows.select(F.nullif(F.col("key.id"), F.lit(-2**63)).alias("doc_id"), "n_chars", "edited_sha256",
                       as_text("a", "key.hash").alias("fingerprint"), as_text("b", "edited_hash").alias("edited_fingerprint"),
                       like("b", "edited_hash").alias("near_edited"), like("c", "next.hash").alias("near_next"))
