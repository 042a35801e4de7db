"""Finding license notices in texts by an exact set-similarity join.

Notices are a table of labels and texts, which may be whole licenses and any
number of rows.  One counts as found where a block of text contains at least
``CONTAINMENT`` of its distinct words.  Only words of some notice matter; they
are ordered from rare to frequent by the number of documents that hold them.
A block that contains enough of a notice must share one of the notice's
rarest words (prefix filter), must hold enough notice words at all (length
filter), and enough of them must be left after the first shared one
(positional filter).  Every block that passes is compared word by word, so
nothing above the threshold is missed.

Texts are never shuffled: the rarest words find their blocks where the text
lies, and only the notice words of those blocks go on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourtally.llm.tables import stored
from hourtally.session import broadcast_if_small

# Usual notices, by label.
NOTICES = {
    "agpl": ["GNU Affero General Public License"],
    "all-rights-reserved": ["All rights reserved."],
    "apache": ["Licensed under the Apache License, Version 2.0."],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "Creative Commons Attribution-NonCommercial"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", "Creative Commons Attribution-ShareAlike"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "under the terms of the GNU General Public License as published by the Free Software Foundation"],
    "lgpl": ["GNU Lesser General Public License"],
    "mit": ["Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"],
    "mpl": ["subject to the terms of the Mozilla Public License"],
    "unlicense": ["This is free and unencumbered software released into the public domain."],
}
# Phrases that name a license by themselves: their last word, the words before it, and the label.
PHRASES = [("license", ["mit"], "mit"), ("license", ["apache"], "apache"), ("license", ["general", "public"], "gpl")]
CONTAINMENT = 0.9
_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: str) -> Column:
    """Lower-case words of ASCII letters, digits and all other characters; none for a null text."""
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), _BREAK), "")


def usual_notices(spark: SparkSession) -> DataFrame:
    """(label, text) of the notices that :data:`NOTICES` lists."""
    return spark.createDataFrame([(label, text) for label, texts in NOTICES.items() for text in texts], "label string, text string")


def _array(items: list) -> Column:
    return F.array(*map(F.lit, items))


def _ranked(notices: DataFrame, words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The words of all notices by rising document frequency in ``words``, and the notices as sorted word ranks.

    A notice has a block step of its length, rounded up to a power of two.  A
    block is twice as long, so a passage of ``step`` words lies whole in one.
    """
    n_words = F.size("words")
    own = stored(notices.select("label", _words("text").alias("words")).where(n_words > 0).select(
        F.monotonically_increasing_id().alias("notice"), "label", F.array_distinct("words").alias("own"),
        F.greatest(F.lit(4), F.expr("shiftleft(1, length(bin(size(words) - 1)))")).alias("step")), "notices")
    known = own.select(F.explode("own").alias("word")).distinct()
    counts = (words.select(F.explode(F.array_distinct("words")).alias("word")).join(broadcast_if_small(known), "word")
              .groupBy("word").count())
    rarest_first = Window.orderBy(F.coalesce("count", F.lit(0)), "word")  # over the notices' words only
    ranks = stored(known.join(counts, "word", "left").select("word", F.row_number().over(rarest_first).alias("token")), "notice-words")
    ranked = (own.select("notice", "label", "step", F.explode("own").alias("word")).join(ranks, "word")
              .groupBy("notice", "label", "step").agg(F.array_sort(F.collect_list("token")).alias("ranks")))
    return ranks, stored(ranked, "ranked-notices")


def notice_matches(docs: DataFrame, keys: list[str], notices: DataFrame | None = None, text: str = "text",
                   containment: float = CONTAINMENT) -> DataFrame:
    """(keys, labels, score) of the texts that contain a notice; ``score`` is the best containment.

    ``notices`` has label and text, by default the usual ones.  Those without
    a word are never found, and those without a label name none.
    """
    words = docs.select(*keys, _words(text).alias("words"))
    ranks, ranked = _ranked(usual_notices(docs.sparkSession) if notices is None else notices, words)
    ranks = broadcast_if_small(ranks)
    ranked = ranked.withColumn("least", F.ceil(F.size("ranks") * F.lit(containment) - 1e-9).cast("int"))
    prefix = ranked.select("notice", "step", "least", F.size("ranks").alias("n"),
                           F.posexplode(F.expr("slice(ranks, 1, size(ranks) - least + 1)")).alias("place", "token"))
    rare = prefix.groupBy("token", "step").agg(F.min("least").alias("least")).join(ranks, "token").select("word", "step", "least")

    # A rare word lies in the block that starts last before it and in the one before that; a block
    # that ends with the text may lie whole in its predecessor.
    at, start, step = F.col("at"), F.col("start"), F.col("step")
    hits = words.select(*keys, "words", F.posexplode("words").alias("at", "word")).join(broadcast_if_small(rare), "word")
    first = at - at % step
    blocks = (hits.withColumn("start", F.explode(F.array(first - step, first)))
              .where((start == 0) | ((start > 0) & (start + step < F.size("words"))))
              .select(*keys, "step", "start", "at", "word", "least", F.slice("words", start + 1, 2 * step).alias("block"))
              .where((F.size("block") >= F.col("least")) & (F.array_position("block", F.col("word")) == at - start + 1)))
    tokens = (blocks.select(*keys, "step", "start", F.explode(F.array_distinct("block")).alias("word")).join(ranks, "word")
              .groupBy(*keys, "step", "start").agg(F.array_sort(F.collect_set("token")).alias("tokens")))

    shared = tokens.select(*keys, "step", "tokens", F.posexplode("tokens").alias("at", "token")).join(
        broadcast_if_small(prefix), ["step", "token"])
    left = F.least(F.size("tokens") - at, F.col("n") - F.col("place"))
    near = shared.where((F.size("tokens") >= F.col("least")) & (left >= F.col("least") - F.col("place")))
    compared = near.drop("step", "least").join(broadcast_if_small(ranked), "notice").withColumn(
        "overlap", F.size(F.array_intersect("tokens", "ranks")))
    return (compared.where("overlap >= least").groupBy(*keys)
            .agg(F.collect_set("label").alias("labels"), F.max(F.col("overlap") / F.size("ranks")).alias("score")))


def _places() -> Column:
    """(first word, label) of every place in ``words`` where a phrase stands."""
    def at(i: Column) -> Column:
        tests = None
        for last, before, label in PHRASES:
            same = F.get("words", i) == last
            for back, word in enumerate(reversed(before), 1):
                same = same & (F.get("words", i - back) == word)
            hit = F.struct((i - len(before)).cast("long").alias("first"), F.lit(label).alias("label"))
            tests = F.when(same, hit) if tests is None else tests.when(same, hit)
        return tests

    everywhere = F.filter(F.transform(F.sequence(F.lit(0), F.size("words") - 1), at), lambda p: p.isNotNull())
    possible = F.arrays_overlap("words", _array(sorted({last for last, _, _ in PHRASES})))
    return F.when(possible, everywhere)


def scanned(docs: DataFrame, notices: DataFrame | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """License phrases and notices of every row of ``docs``.

    ``notices`` is a table of label and text, by default the usual ones.

    Returns doc_id, n_words, n_base (places of phrases), first_word and
    last_word (the first and last such place, from 0, or null), base_labels,
    labels (those of notices too; both sorted and joined by commas) and score:
    1 where a phrase stands, else the best containment of a notice, else 0.
    Null and empty texts have no words.  Repeated rows get equal results.
    """
    keyed = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                        F.coalesce(F.col(doc_id).cast("long"), F.lit(-2**63)).alias("doc"),
                        F.xxhash64(text).alias("text_key"))
    matches = notice_matches(keyed, ["doc", "text_key"], notices)
    own = keyed.select("doc_id", "doc", "text_key", _words("text").alias("words")).select(
        "doc_id", "doc", "text_key", F.size("words").cast("long").alias("n_words"),
        F.coalesce(_places(), F.expr("cast(array() as array<struct<first: bigint, label: string>>)")).alias("places"))
    base = F.array_distinct(F.col("places.label"))
    both = F.array_union(base, F.coalesce("labels", F.expr("cast(array() as array<string>)")))
    return own.join(matches, ["doc", "text_key"], "left").select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.first").alias("first_word"), F.array_max("places.first").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"), F.array_join(F.array_sort(both), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("score", F.lit(0.0))).alias("score"))
