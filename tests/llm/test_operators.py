"""Corpus operators against brute-force versions, on small rows built here."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from hourtally.llm import (byte_tokens, fingerprints, interpolated_lm, language, licenses, line_runs, near_duplicates,
                           packing, piece_encoding, quality, token_store)
from hourtally.llm.components import components
from hourtally.llm.tables import share_package

WORD = r"[^\x20\x09-\x0D]+"
# Made-up texts: odd white space, markers and control characters, repeats and near copies.
_rng = random.Random(5)
_VOCABULARY = [f"{a}{b}" for a in ("Ab", "ce", "di", "fo", "gué", "日") for b in ("la", "no", "r,", "s.\n", "t ", "\t", "")]
LONG = [" ".join(_rng.choice(_VOCABULARY) + str(_rng.randrange(99)) for _ in range(n)) for n in (60, 80, 120, 700, 1500)]
ODD = [None, "", " ", "\n \n", "a", "one two", "x▁ y", "  lead", "trail  ", "a\x00b \x1f c", "<|endoftext|> </s> <s>",
       "🤷‍♀️ é É", "same line here\nsame line here\n", "\r\n a\r\n"]
TEXTS = ODD + LONG + [LONG[2], LONG[2].replace("la", "LA", 1), LONG[3] + " tail", LONG[3] + " other end", LONG[4] * 8]


@pytest.fixture(scope="module")
def docs(spark):
    """Each text under its place as id, one row repeated, one id null, and columns whose names clash."""
    share_package(spark)
    rows = [(i, t, "en", "made-up", 1, "x") for i, t in enumerate(TEXTS)]
    rows += [rows[-1], (None, LONG[0], None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score int, kept string")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


OPERATORS = {
    "licenses": licenses.scanned,
    "language": lambda d: language.identified(d, language.train(d)),
    "packing": lambda d: packing.packed(packing.document_pieces(d)),
    "quality": quality.measured,
    "line_runs": line_runs.without_repeated_runs,
    "near_duplicates": near_duplicates.grouped,
    "fingerprints": fingerprints.edit_sensitivity,
    "piece_encoding": piece_encoding.encoded,
    "interpolated_lm": lambda d: interpolated_lm.scored(d.withColumn("role", F.lit(0)), "role"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_and_repeated_rows(docs, name):
    assert OPERATORS[name](docs.limit(0)).count() == 0
    if name != "packing":
        assert OPERATORS[name](docs).count() == docs.count()


def test_quality_measures(docs):
    got = by_id(quality.measured(docs))
    for i, text in enumerate(TEXTS):
        words = re.findall(WORD, text or "")
        seen, windows = set(), Counter(zip(words, words[1:], words[2:]))
        copies = 0
        for line in (text or "").split("\n"):
            if re.search(WORD, line):
                copies += line in seen
                seen.add(line)
        inside = {k + j for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
        want = [len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), copies, len(inside)]
        assert [got[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == want
        assert got[i]["base_failed"] == (len(words) < 50 or 2 * len(inside) > len(words))
    assert got[14]["kept"] and not got[len(TEXTS) - 1]["kept"]


def test_language_on_held_out_documents(spark, data_dir):
    share_package(spark)
    table = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    model = language.train(table.where("doc_id % 4 <> 2"))
    found = language.identified(table.where("doc_id % 4 = 2"), model)
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    odd = spark.createDataFrame([(None,), ("12 — …",), ("A",)], "text string")
    assert [r["lang_pred"] for r in language.identified(odd, model).collect()] == ["und", "und", model.languages[0]]


def test_packing_places_every_id_once(docs):
    pieces = packing.packed(packing.document_pieces(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), with_ids=True))
    rows = pieces.collect()
    encode = byte_tokens.encoder(byte_tokens.default_file())
    for i, text in enumerate(TEXTS):
        own = sorted((r["start"], bytes(r["ids"])) for r in rows if r["doc_id"] == i)
        assert b"".join(ids for _, ids in own) == encode(text)
    for r in packing.sequences(pieces).collect():
        own = sorted((p["offset"], bytes(p["ids"])) for p in rows if p["sequence_id"] == r["sequence_id"])
        assert bytes(r["ids"]) == b"".join(ids for _, ids in own) and len(r["ids"]) <= 4096
        assert [o for o, _ in own] == list(np.cumsum([0, *(len(x) // 4 for _, x in own)])[:-1])


@pytest.mark.parametrize("counts", [{}, {1024: 5}, {300: 1000}, {700: 9, 324: 9, 1: 3}, dict.fromkeys(range(1, 1025), 7)])
def test_packing_plan_uses_each_piece_once(counts):
    table = np.zeros(1025, np.int64)
    table[list(counts)] = list(counts.values())
    used = Counter()
    for n, first, times, _, offset in packing.plan(table).tolist():
        assert offset + n <= 1024 and first == used[n]
        used[n] += times
    assert used == Counter(counts)


def test_ids_match_the_tokenizer_library(docs):
    from tokenizers import Tokenizer
    library, encode = Tokenizer.from_file(byte_tokens.default_file()), byte_tokens.encoder(byte_tokens.default_file())
    for text in TEXTS:
        assert np.frombuffer(encode(text), "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids + [0]


def test_token_store_round_trip(spark, docs, tmp_path):
    plain = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    token_store.write_documents(plain, str(tmp_path / "store"))
    encode, start = byte_tokens.encoder(byte_tokens.default_file()), 0
    rows = by_id(token_store.read_documents(spark, str(tmp_path / "store")))
    for i, text in enumerate(TEXTS):
        assert (rows[i]["start"], bytes(rows[i]["ids"])) == (start, encode(text))
        start += rows[i]["n_tokens"]
    one, = token_store.read_document(spark, str(tmp_path / "store"), 16)
    assert one.tobytes() == encode(TEXTS[16])


def test_line_runs(spark):
    share_package(spark)
    rng = random.Random(1)
    lines = [" ".join(f"w{k}x{j}" for j in range(rng.choice((1, 4, 9)))) for k in range(12)] + ["", " "]
    texts = ["\n".join(rng.choice(lines) for _ in range(rng.randrange(1, 40))) for _ in range(40)]
    texts += ["\n".join(lines * 2), texts[0], "\n".join(lines)]
    rows = by_id(line_runs.without_repeated_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), min_words=15))
    seen = set()
    for i, text in enumerate(texts):
        full = [(k, line, len(line.split())) for k, line in enumerate(text.split("\n")) if line.split()]
        gone = set()
        for a in range(len(full)):
            words = 0
            for b in range(a, len(full)):
                words += full[b][2]
                if words >= 15:
                    run = tuple(line for _, line, _ in full[a:b + 1])
                    if run in seen:
                        gone.update(range(full[a][0], full[b][0] + 1))
                    seen.add(run)
        assert rows[i]["text"] == "\n".join(line for k, line in enumerate(text.split("\n")) if k not in gone)


def test_later_copies_go_to_their_last_line(spark):
    share_package(spark)
    long, short, other = (" ".join(f"{c}{i}" for i in range(n)) for c, n in (("a", 60), ("b", 10), ("c", 60)))
    texts = [long, f"{long}\n{short}", f"{short}\n{long}\n\n{short}", f"{long}\n{short}", f"{other}\n{short}\n{short}", f"{short}\n{other}"]
    rows = by_id(line_runs.without_repeated_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [rows[i]["text"] for i in range(6)] == [long, short, short, "", texts[4], short]


@pytest.mark.parametrize("block", [near_duplicates.BLOCK_SHINGLES, 300])
def test_near_duplicates(spark, monkeypatch, block):
    """Also with families split into blocks."""
    share_package(spark)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    rng = random.Random(2)
    texts = [None, "", "a b", "A b", "a b c"]
    for n in (8, 40, 200):
        for _ in range(4):
            base = [f"W{rng.randrange(5000)}" for _ in range(n)]
            for edits in (0, 0, 1, 1, 2, 3, 5, 8):
                copy = list(base)
                for _ in range(edits):
                    copy[rng.randrange(n)] = f"e{rng.randrange(9999)}"
                texts.append(" ".join(copy))
    sets = []
    for text in texts:
        w = lower(text).split()
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 75 * len(sets[i] | sets[j]) and root[i] != root[j]:
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    rows = by_id(near_duplicates.grouped(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [(rows[i]["n_shingles"], rows[i]["component_id"], rows[i]["kept"]) for i in range(len(texts))] == [
        (len(sets[i]), root[i], root[i] == i) for i in range(len(texts))]


@pytest.mark.parametrize("union", [16, 28, 40])
def test_short_texts_of_least_similarity_share_a_band(union):
    n, apart = 20_000, union // 4
    keys = np.random.default_rng(union).integers(0, 1 << 64, (n, union), dtype=np.uint64)
    bands = []
    for own in (keys[:, apart // 2:], keys[:, :union - apart + apart // 2]):
        own = np.sort(own, axis=1)
        bands.append(near_duplicates._band_keys(near_duplicates.signatures(own.ravel(), np.arange(n + 1) * own.shape[1])))
    (a, filled), (b, _) = bands
    assert ((a == b) & filled).any(axis=1).all()


def test_links_depend_on_full_sets_alone():
    """A pair of similarity 0.75 that differs in the very shingles that fill most registers."""
    keys = np.sort(np.random.default_rng(4).integers(0, 1 << 64, 256, dtype=np.uint64))
    whole = near_duplicates.signatures(keys, np.array([0, 256]))
    order = np.argsort((near_duplicates.signatures(keys, np.arange(257)) == whole).sum(axis=1))
    pair = [np.sort(keys[np.append(order[:192], own)]) for own in (order[192:224], order[224:])]
    other = np.sort(keys[np.append(order[:191], order[192:224])])
    assert near_duplicates._link(pair).tolist() == [0, 0]
    assert near_duplicates._link([pair[1], other]).tolist() == [0, 1]


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(200, 200)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert len({found[i] for i in range(61)}) == 1 and len({found[i] for i in range(100, 160)}) == 1
    assert found[0] != found[100]


def test_fingerprints(spark, docs, data_dir):
    plain = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    rows, n = by_id(fingerprints.edit_sensitivity(plain)), len(TEXTS)
    for i, text in enumerate(TEXTS):
        text, following = text or "", TEXTS[(i - 1) % n] or ""
        cut = len(text) // 3
        edited = text[:len(text) - cut] + following[:cut]
        assert (rows[i]["n_chars"], rows[i]["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= rows[i]["near_edited"] <= 1 and 0 <= rows[i]["near_next"] <= 1
    assert rows[16]["fingerprint"] == rows[19]["fingerprint"] != rows[15]["fingerprint"]
    table = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    edited, following = fingerprints.edit_sensitivity(table).agg(F.avg("near_edited"), F.avg("near_next")).first()
    assert edited > 0.25 and following < 0.05


def subset_hashes(terms, bits):
    """Brute force: the terms of each of 2**bits subsets, sorted and hashed to a byte."""
    groups = [[] for _ in range(1 << bits)]
    for t in sorted(terms):
        groups[(t >> (64 - bits)) ^ (1 << (bits - 1))].append(f"{t:X}")  # terms sort as signed numbers
    return [f"{xxhash.xxh64_intdigest(','.join(g).encode(), 42) % 256:02x}" if g else "--" for g in groups]


def test_fingerprints_cover_all_lexicon_terms(docs):
    plain = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    rows, n = by_id(fingerprints.edit_sensitivity(plain)), len(TEXTS)
    terms = [{xxhash.xxh64_intdigest(w.encode(), 42) for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower()) if w}
             for t in TEXTS]
    frequency = Counter(t for own in terms for t in own)
    band = {t for t, k in frequency.items() if fingerprints.LEAST_SHARE * n <= k <= max(1, fingerprints.MOST_SHARE * n)}
    fine = {}
    for i, own in enumerate(terms):
        if own & band:
            bits = max(1, math.floor(math.log2(len(own & band) / fingerprints.SUBSET_TERMS)))
            coarse, fine[i] = subset_hashes(own & band, bits), (bits, subset_hashes(own & band, bits + 1))
            assert rows[i]["fingerprint"] == f"{''.join(coarse)}:{''.join(fine[i][1])}"
        else:
            assert rows[i]["fingerprint"].startswith("text:")
    alike = [i for i in fine if i - 1 in fine and fine[i][0] == fine[i - 1][0] and TEXTS[i] != TEXTS[i - 1]]
    assert alike
    for i in alike:
        used = [(a, b) for a, b in zip(fine[i][1], fine[i - 1][1]) if (a, b) != ("--", "--")]
        equal = sum(a == b for a, b in used) / len(used)
        assert math.isclose(rows[i]["near_next"], max(0, (256 * equal - 1) / 255), abs_tol=1e-12)


def test_piece_encoding_matches_the_library(docs):
    from sentencepiece import SentencePieceProcessor
    library = SentencePieceProcessor(model_file=piece_encoding.default_file())
    rows = by_id(piece_encoding.encoded(docs))
    for i, text in enumerate(TEXTS):
        ids = [*library.encode(text or ""), library.eos_id()]
        assert (rows[i]["ids"], rows[i]["decoded"], rows[i]["n_tokens"]) == (" ".join(map(str, ids)), library.decode(ids), len(ids))


def test_language_model(spark, data_dir):
    share_package(spark)
    table = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet")).select("doc_id", "text")
    role = F.when(F.col("doc_id") % 7 == 2, 2).when(F.col("doc_id") % 7 == 3, 1).otherwise(0)
    rows = by_id(interpolated_lm.scored(table.withColumn("role", role), "role"))
    tokens = {r["doc_id"]: [*re.findall(WORD, lower(r["text"])), None] for r in table.collect()}
    counts = Counter(t for i, own in tokens.items() if i % 7 != 2 for t in own)
    n, v = sum(counts.values()), len(counts)
    for i, own in tokens.items():
        assert (rows[i]["n_tokens"], rows[i]["n_known"], rows[i]["train_tokens"]) == (len(own), sum(t in counts for t in own), n)
        assert math.isclose(rows[i]["base_score"], sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in own), rel_tol=1e-9)
    unseen = [rows[i] for i in tokens if i % 7 == 2]
    assert sum(r["score"] for r in unseen) > sum(r["base_score"] for r in unseen)


def test_license_notices(spark):
    texts = ["Released under the\n// MIT  License, or the Apache-License.", "GENERAL public license; mit license", None, "license mit",
             "a " * 500 + "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
             "that these following conditions are met" + " b" * 500, "Licensed under CC BY-NC 4.0.", "all of the many moral rights that we and others have reserved"]
    rows = by_id(licenses.scanned(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    get = lambda i: tuple(rows[i][c] for c in ("n_base", "first_word", "last_word", "base_labels", "labels"))
    assert get(0) == (2, 3, 7, "apache,mit", "apache,mit")
    assert get(1) == (2, 0, 3, "gpl,mit", "gpl,mit")
    assert get(2) == get(3) == (0, None, None, "", "")
    assert get(4)[4] == "bsd" and 0.9 <= rows[4]["score"] < 1 and get(5)[4] == "cc-by-nc" and get(6)[4] == ""


def test_notices_of_any_length_are_found_in_every_block(spark):
    """Made-up notices of 1 to 300 words, whole and edited, among noise of the same words; each block is compared by hand."""
    rng = random.Random(5)
    word = lambda: f"w{int(rng.paretovariate(0.6)) % 900}"
    notices = [(f"n{i}", " ".join(word() for _ in range(n))) for i, n in enumerate([1, 2, 4, 5, 8, 9, 30, 31, 32, 33, 100, 128, 300] * 3)]
    notices += [notices[20], ("empty", ""), ("none", None), (None, notices[9][1])]
    texts = [None, "", "w1"]
    for _, notice in notices[:39] * 2:
        words = [w if rng.random() < 0.93 else "edited" for w in notice.split()]
        texts.append(" ".join([word() for _ in range(rng.randrange(400))] + words + [word() for _ in range(rng.randrange(400))]))
    texts.append(" ".join([notices[12][1]] * 20))

    want = {}
    for i, text in enumerate(texts):
        words = (text or "").split()
        for label, notice in notices:
            own, step = set((notice or "").split()), 4
            while step < len((notice or "").split()):
                step *= 2
            for start in range(0, len(words) if own else 0, step):
                share = len(own & set(words[start:start + 2 * step])) / len(own)
                if share >= 0.9 - 1e-9:
                    labels, score = want.get(i, (set(), 0))
                    want[i] = (labels | ({label} - {None}), max(score, share))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licenses.notice_matches(docs, ["doc_id"], spark.createDataFrame(notices, "label string, text string")).collect()
    assert {r.doc_id: (set(r.labels), pytest.approx(r.score)) for r in found} == want and len(want) > 40
    assert licenses.notice_matches(docs, ["doc_id"], spark.createDataFrame([], "label string, text string")).count() == 0


def test_pipeline_keeps_columns(spark, docs, tmp_path):
    current = docs
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, current, None)
        if stage is not corpus_pipeline.pack_tokens:
            assert out.columns == docs.columns
        out.write.parquet(f"{tmp_path}/{k}")
        current = spark.read.parquet(f"{tmp_path}/{k}")
    assert current.count() > 0
