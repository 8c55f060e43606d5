"""Corpus operators against plain versions on small, made-up texts with NULLs, repeats and empty tables."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from math import log

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martguard.llm import (
    chat_format,
    license_scan,
    line_templates,
    near_duplicates,
    quality_classifier,
    quality_rules,
    repeated_text,
    source_mix,
    vector_search,
    word_bpe,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = "doc_id long, text string"


def prose(seed: int, words: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("aeioknrstéß", k=draw.randint(2, 8))) for _ in range(words)]


@pytest.fixture(scope="module")
def corpus(spark):
    """Copies, near copies, a shared passage, a very long text, and rows that are empty, blank or NULL."""
    base, passage = prose(1, 120), prose(2, 60)
    texts = [" ".join(base), " ".join(base).upper().replace("É", "é"), " ".join([*base[:-9], "x"]), None, "", " \n\t", "one two", "One  two"]
    texts += [" ".join(prose(10 + i, 30) + passage + prose(50 + i, 40)) for i in range(6)]
    texts += [" ".join(prose(3, 20_000)), "a b " * 400, "日本 " + "é" * 150, "<|endoftext|> it's 42!"]
    return spark.createDataFrame(list(enumerate(texts)), TEXTS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, source string")


def test_near_duplicates_equal_all_pairs(spark, corpus, empty):
    rows = {r.doc_id: r.text for r in corpus.collect()}
    sets = {}
    for i, text in rows.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, min(len(words), 1)))}
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    found = near_duplicates.near_duplicates(spark, corpus).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), label[i], label[i] == i) for i in sets
    }
    assert near_duplicates.near_duplicates(spark, empty).count() == 0


def test_repeated_strings_equal_a_scan_in_order(corpus, empty):
    seen = set()
    expected = {}
    for row in corpus.orderBy("doc_id").collect():
        data = (row.text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(data[at : at + 100])
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        expected[row.doc_id] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest())
    found = repeated_text.remove_repeats(corpus).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found} == expected
    assert repeated_text.remove_repeats(empty).count() == 0


def test_repeated_rows_and_copies_keep_one_text(spark):
    text = " ".join(prose(4, 80))
    rows = [(3, text), (3, text), (5, text), (6, "short"), (7, "short"), (None, text)]
    found = repeated_text.remove_repeats(spark.createDataFrame(rows, TEXTS)).collect()
    size = len(text.encode())
    assert sorted((r.doc_id or 0, r.n_removed, r.n_spans) for r in found) == [
        (0, 0, 0), (3, 0, 0), (3, 0, 0), (5, size, 1), (6, 0, 0), (7, 0, 0)
    ]


@pytest.mark.parametrize("limit", [word_bpe.TABLE_WORDS, 5, 0])
def test_word_ids_equal_the_library(corpus, limit):
    definition = word_bpe.tokenizer_definition(os.environ["TOKENIZER_DIR"])
    plain = Tokenizer.from_str(definition)
    texts = {r.doc_id: r.text or "" for r in corpus.collect()}
    ids = {i: plain.encode(text, add_special_tokens=False).ids for i, text in texts.items()}
    encoded = word_bpe.encode(corpus, definition, limit)
    assert {r.doc_id: r.ids for r in encoded.collect()} == ids
    decoded = {r.doc_id: r.text for r in word_bpe.decode(encoded, definition).collect()}
    assert decoded == {i: plain.decode(own, skip_special_tokens=False) for i, own in ids.items()}


def test_classifier_tells_shouting_from_prose(spark):
    good = [(i, " ".join(prose(i, 40))) for i in range(0, 160)]
    bad = [(i, " ".join(w.upper() + "!!" for w in prose(i, 40))) for i in range(160, 320)]
    documents = spark.createDataFrame([*good, *bad, (900, None), (None, "x")], TEXTS)
    labels = spark.createDataFrame([(i, int(i < 160)) for i in range(320)], "doc_id long, quality int")
    rows = quality_classifier.classify(documents, labels).withColumn("out", quality_classifier.held_out()).collect()
    out = [r for r in rows if r.out and r.doc_id < 320]
    assert len(out) > 40 and all(r.predicted == int(r.doc_id < 160) for r in out)
    assert len(rows) == 322 and all(0 <= r.score <= 1 for r in rows)
    unlabelled = quality_classifier.classify(documents, labels.limit(0))
    assert {r.score for r in unlabelled.collect()} == {0.5}


def test_rule_counts_equal_a_plain_count(corpus):
    found = quality_rules.apply_rules(corpus, quality_rules.log_ratios(corpus, corpus.where("doc_id < 2").select("doc_id")))
    for row in found.join(corpus.select("doc_id", "text"), "doc_id").collect():
        words = WORD.findall(row.text or "")
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        counts = {w: 0 for w in windows}
        for window in windows:
            counts[window] += 1
        covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
        assert (row.n_words, row.n_repeat_words) == (len(words), len(covered))
        assert row.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (row.base_failed and row.kept)


def plain_buckets(text: str | None) -> list[int]:
    """Hash buckets of all words and word pairs; a pair's second word is hashed with the first one's hash as seed."""
    words = [w.encode() for w in WORD.findall(text or "")]
    firsts = [xxhash.xxh64_intdigest(w, 42) for w in words]
    return [h % quality_rules.BUCKETS for h in [*firsts, *map(xxhash.xxh64_intdigest, words[1:], firsts)]]


def test_rule_scores_equal_plain_likelihood_ratios(spark):
    # Made-up texts with symbols and repeated lines.
    texts = [" ".join(prose(i % 7, 20 + i)) for i in range(20)]
    texts += ["# a | b\n\n# a | b\n \n$5 & <b>\n# a | b", "x\ty\nx\ty\nx y", None, "", "日本 é\n日本 é"]
    documents = spark.createDataFrame(list(enumerate(texts)), TEXTS)
    trusted = spark.createDataFrame([(i,) for i in [0, 1, 2, 2, 20, 99, None]], "doc_id long")
    raw, target = Counter(), Counter()
    for i, text in enumerate(texts):
        raw.update(plain_buckets(text))
        target.update(plain_buckets(text) if i in (0, 1, 2, 20) else [])
    smooth, spread = quality_rules.SMOOTHING, quality_rules.SMOOTHING * quality_rules.BUCKETS

    def ratio(b: int) -> float:
        return log((target[b] + smooth) / (target.total() + spread)) - log((raw[b] + smooth) / (raw.total() + spread))

    found = quality_rules.apply_rules(documents, quality_rules.log_ratios(documents, trusted)).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row.doc_id] or ""
        lines = [line for line in text.split("\n") if WORD.search(line)]
        buckets = plain_buckets(text)
        assert row.word_chars == sum(map(len, WORD.findall(text)))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.score == pytest.approx(sum(map(ratio, buckets)) / max(len(buckets), 1), abs=1e-4)
        assert row.kept == (not row.base_failed and row.score >= quality_rules.THRESHOLD)


def plain_targets(sizes: list[int]) -> list[float]:
    """Words each source gives: shares by weight; a source above twice its size stops there, and the rest is shared again."""
    weights = [(3, 1, 2)[i % 3] for i in range(len(sizes))]
    full: set[int] = set()
    while True:
        left = 1.5 * sum(sizes) - sum(2 * sizes[i] for i in full)
        open_weight = sum(w for i, w in enumerate(weights) if i not in full)
        shares = [2 * n if i in full else left * weights[i] / open_weight for i, n in enumerate(sizes)]
        above = {i for i, n in enumerate(sizes) if i not in full and shares[i] > 2 * n}
        if not above:
            return shares
        full |= above


@pytest.mark.parametrize("seed", range(3))
def test_source_targets_equal_repeated_sharing(spark, seed):
    draw = random.Random(seed)
    names = sorted({"".join(draw.choices("aZé_日", k=3)) for _ in range(12)})
    sizes = [int(10 ** draw.uniform(0, 5)) for _ in names] + [draw.randint(0, 900)]
    table = spark.createDataFrame(list(zip([*names, None], sizes, strict=True)), "source string, source_size long")
    found = source_mix.source_targets(table).orderBy("number").collect()
    assert [r.source for r in found] == [*names, None]
    assert [r.target for r in found] == pytest.approx(plain_targets(sizes))


def test_mix_reaches_its_targets(spark, empty):
    rows = [(i, f"s{i % 4}" if i % 5 else None, " ".join(prose(i, 1 + i % 90))) for i in range(400)]
    rows += [rows[7], (500, "s0", None), (None, "s1", "a b")]
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = source_mix.mixed_documents(spark, documents).collect()
    assert len(found) == len(rows) and all(0 <= r.taken <= 2 * r["size"] for r in found)
    by_source: dict = {}
    for r in found:
        by_source.setdefault(r.source, []).append(r)
    for own in by_source.values():
        assert own[0].source_size == sum(r["size"] for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
    assert abs(sum(own[0].target for own in by_source.values()) - 1.5 * sum(r["size"] for r in found)) < 1e-6
    assert source_mix.mixed_documents(spark, empty).count() == 0


def test_templates_with_variable_numbers_are_dropped(spark, empty):
    footer = "Page {} of the yearly report on trade"
    texts = [(i, "\n".join([" ".join(prose(i, 9)), footer.format(i * 17), " ".join(prose(i + 500, 9))])) for i in range(30)]
    copied = "\n".join(" ".join(prose(900 + k, 9)) for k in range(3))
    documents = spark.createDataFrame([*texts, *((100 + i, copied) for i in range(30)), (200, None), (201, "")], TEXTS)
    found = {r.doc_id: r for r in line_templates.drop_templates(spark, documents).collect()}
    assert all(found[i].dropped == [1] and "report" not in found[i].text for i in range(30))
    assert all(found[100 + i].text == copied for i in range(30))
    assert found[200].text is None and found[201].text == ""
    assert line_templates.drop_templates(spark, empty).count() == 0


def lines_dropped(spark, texts: list[str]) -> list[list[int]]:
    frame = spark.createDataFrame(list(enumerate(texts)), TEXTS)
    return [r.dropped for r in line_templates.drop_templates(spark, frame).orderBy("doc_id").collect()]


def test_whole_footers_are_dropped_between_blank_lines(spark):
    footer = ["All rights to this text are reserved", "Write to the office for a copy"]
    texts = ["\n\n".join([" ".join(prose(i, 20)), *footer, ""]) for i in range(30)]
    assert lines_dropped(spark, texts) == [[2, 4]] * 30


def test_copies_do_not_protect_a_footer(spark):
    footer = "All rights to this text are reserved"
    texts = [f"{' '.join(prose(i, 20))}\n{footer}" for i in range(30)]
    assert lines_dropped(spark, texts + texts[:1] * 100) == [[1]] * 130


def test_near_copies_keep_their_text(spark):
    shared = [" ".join(prose(700 + i, 12)) for i in range(12)]
    texts = ["\n".join([*shared[: i % 12], " ".join(prose(i, 11)), *shared[i % 12 + 1 :]]) for i in range(36)]
    assert lines_dropped(spark, texts) == [[]] * 36


def test_templates_that_share_a_leaf_are_told_apart(spark):
    start = "This is the"
    footers = [f"{start} end of our daily letter to {{}} readers", f"{start} place where all the news from {{}} stops"]
    texts = [f"{' '.join(prose(i, 20))}\n{footers[i % 2].format(prose(i + 300, 1)[0])}" for i in range(40)]
    others = [f"{' '.join(prose(i + 50, 20))}\n{start} {' '.join(prose(i + 400, 8))}" for i in range(40)]
    assert lines_dropped(spark, texts + others) == [[1]] * 40 + [[]] * 40


def test_long_passages_stay_once(spark):
    passage, short = " ".join(prose(800, 50)), " ".join(prose(801, 9))
    texts = ["\n".join([" ".join(prose(i, 40)), passage, short, " ".join(prose(i + 60, 40))]) for i in range(3)]
    assert lines_dropped(spark, texts) == [[], [1], [1]]


def test_dropped_lines_equal_a_plain_count_of_documents(spark):
    draw = random.Random(9)
    pool = [" ".join(prose(2000 + i, draw.choice([3, 5, 8, 20, 35, 50, 60]))) for i in range(40)]
    often = [1 / (1 + i % 10) for i in range(40)]
    # A line of its own makes up enough of each document that none counts as a near copy.
    texts = [[" ".join(prose(3000 + i, 120)), *draw.choices(pool, often, k=draw.randint(0, 5))] for i in range(90)]
    for lines in texts:
        draw.shuffle(lines)
    places: dict[str, list] = {}
    for i, lines in enumerate(texts):
        for k, line in enumerate(lines):
            places.setdefault(line, []).append((i, k))
    expected: list[list[int]] = [[] for _ in texts]
    for line, own in places.items():
        length, documents = len(line.split()), len({i for i, _ in own})
        if length >= 5 and documents >= max(2, 10 - length * 8 // 50):
            for i, k in own if documents >= 10 else own[1:]:
                expected[i].append(k)
    assert lines_dropped(spark, ["\n".join(lines) for lines in texts]) == [sorted(own) for own in expected]
    assert sum(map(len, expected)) > 50


def held_licenses(text: str | None) -> dict[str, float]:
    """Licenses by a plain comparison with every statement."""

    def cut(words: str | None) -> set:
        own = re.findall("[a-z0-9]+", (words or "").lower())
        return {tuple(own[i : i + 5]) for i in range(len(own) - 4)}

    statements = [(name, cut(template)) for name, texts in license_scan.TEMPLATES.items() for template in texts]
    found = [(name, len(own & cut(text)) / len(own), own & cut(text)) for name, own in statements]
    found = [m for m in found if m[1] >= 0.75]
    best = [m for m in found if not any(m[2] <= o[2] and o[1] >= m[1] and (o[1], len(o[2])) != (m[1], len(m[2])) for o in found)]
    return {name: max(share for other, share, _ in best if other == name) for name, _, _ in best}


def test_licenses_equal_a_plain_comparison(spark):
    statements = [(name, text) for name, texts in license_scan.TEMPLATES.items() for text in texts]
    texts = [f"{' '.join(prose(i, i))} {text} {' '.join(prose(i + 99, 30))}" for i, (_, text) in enumerate(statements)]
    for i, (name, _) in enumerate(statements):
        assert held_licenses(texts[i]) == {name: 1.0}
    both = " ".join(license_scan.TEMPLATES["GPL-2.0"] + license_scan.TEMPLATES["GPL-3.0"])
    cut_short = statements[3][1].rsplit(" ", 8)[0]
    texts += [None, "", "mit license", " ".join(prose(5, 300)), both, cut_short, " ".join(texts), texts[0] + " " + texts[9]]
    documents = spark.createDataFrame([*enumerate(texts), (0, texts[0])], TEXTS)
    found = license_scan.scan(spark, documents, license_scan.TEMPLATES).collect()
    expected = {(i, name): share for i, text in enumerate(texts) for name, share in held_licenses(text).items()}
    assert len(found) == len(expected) and {(r.doc_id, r.license): r.containment for r in found} == expected
    assert license_scan.scan(spark, documents.limit(0), license_scan.TEMPLATES).count() == 0


def test_nearest_vectors_and_ties(spark):
    draw = np.random.default_rng(5)
    table = draw.normal(size=(600, 8)).astype(np.float32)
    table[40:60] = table[0]
    rows = [(i, row.tolist()) for i, row in enumerate(table)]
    odd = [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [None] * 8)]
    vectors = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>")
    found = vector_search.nearest(spark, vectors, F.col("vec_id") % 50 == 0).collect()
    unit = table.astype(float) / np.linalg.norm(table.astype(float), axis=1)[:, None]
    hits = 0
    for query in range(0, 600, 50):
        score = np.round(unit @ unit[query], 12)
        score[query] = -2
        best = np.lexsort((np.arange(600), -score))[:5].tolist()
        hits += len(set(best) & {r.vec_id for r in found if r.query_id == query})
    assert hits >= 0.9 * 60 and len(found) == 60
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == 0] == [40, 41, 42, 43, 44]
    assert vector_search.nearest(spark, vectors.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("table", [[[1.0, 0.0], [-1.0, 0.0]], [[1.0, 0.0], [0.0, 1.0], [-1.0, 0.0], [0.0, -1.0]]])
def test_opposite_vectors_find_each_other(spark, table):
    vectors = spark.createDataFrame(list(enumerate(table)), "vec_id long, embedding array<double>")
    found = vector_search.nearest(spark, vectors, F.col("vec_id") == 0).collect()
    assert {r.vec_id for r in found} == set(range(1, len(table)))


def test_a_full_word_table_when_all_words_are_frequent(spark):
    text = " ".join(f"w{k}" for k in range(400)) + " " + "rare " * 9
    documents = spark.createDataFrame([(k, text) for k in range(40)], TEXTS)
    assert 50 <= word_bpe.frequent_words(documents, 100).count() <= 150
    assert word_bpe.frequent_words(documents, 401).count() == 401


def test_recall_holds_on_a_large_table(spark):
    table = np.random.default_rng(6).normal(size=(150_000, 64)).astype(np.float32)
    embedding = pa.FixedSizeListArray.from_arrays(table.ravel(), 64).cast(pa.list_(pa.float32()))
    vectors = spark.createDataFrame(pa.table({"vec_id": np.arange(len(table)), "embedding": embedding}))
    found = {(r.query_id, r.vec_id) for r in vector_search.nearest(spark, vectors, F.col("vec_id") % 1000 == 0).collect()}
    unit = table / np.linalg.norm(table, axis=1)[:, None]
    score = unit[::1000] @ unit.T
    score[np.arange(150), np.arange(150) * 1000] = -2
    best = np.argpartition(-score, 5, axis=1)[:, :5]
    assert np.mean([(1000 * i, j) in found for i, row in enumerate(best.tolist()) for j in row]) >= 0.9


def test_chat_turns_and_loss_can_be_read_back(spark):
    # Made-up turns, some of them made of the template's own control strings.
    turns = [
        (1, 1, "assistant", "<s>\\</s> sure [INST]"), (1, 0, "user", "[/INST] hi\n"), (1, 2, "assistant", " é日本 "),
        (2, 0, "system", "[TEXT]"), (2, 1, None, None), (2, 2, "assistant", ""), (3, None, "tool[ROLE]", "<\\s>"),
    ]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat_format.conversation_digests(frame, os.environ["TOKENIZER_DIR"]).collect()}
    for conv_id, row in found.items():
        own = sorted((t for t in turns if t[0] == conv_id), key=lambda t: t[1] or 0)
        loss = "".join(t[3] or "" for t in own if t[2] == "assistant")
        whole = "".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own)
        assert (row.n_turns, row.loss_chars) == (len(own), len(loss))
        assert row.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
        assert row.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
