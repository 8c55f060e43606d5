"""Benchmark passages in documents against a plain scan of every window, on made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from martguard.llm.decontamination import contamination, without_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text: str | None, items: list[tuple]) -> tuple:
    own, hit, ids = words(text), set(), set()
    for item, passage in items:
        w = words(passage)
        for k in range(max(len(w) - 9, min(len(w), 1))):
            window = w[k : k + 10]
            for at in range(len(own) - len(window) + 1):
                if item is not None and own[at : at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    ids.add(item)
    return len(own), frozenset(hit), frozenset(ids)


@pytest.fixture(scope="module")
def tables(spark):
    draw = random.Random(3)

    def prose(n: int) -> str:
        return " ".join(draw.choices(["the", "Of", "ünd", "x1", "日本", "a-b", "END."], k=n))

    items = [(k, prose(30)) for k in range(12)] + [(12, "Word"), (13, "x1, the!"), (14, None), (15, " .. "), (3, prose(15)), (None, prose(12))]
    items.append((20, items[0][1]))
    texts = [prose(draw.randint(0, 60)) + " " + " ".join(items[k % 12][1].split(" ")[k % 9 : 12 + k]) + " " + prose(5) for k in range(40)]
    texts += [None, "", "...", "word", "WORD", "the of", items[1][1].upper(), " ".join(items[1][1].split(" ")[:8]), prose(9000)]
    rows = [(k, t, "extra") for k, t in enumerate(texts)] + [(1, texts[1], "extra"), (None, texts[2], None), (2, texts[3], "other text")]
    return rows, items, spark.createDataFrame(rows, "doc_id long, text string, n_words string"), spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("block_text", [8 << 20, 300])
def test_passages_equal_a_scan_of_all_windows(tables, block_text):
    rows, items, documents, benchmark = tables
    found = [
        (r.doc_id, r.n_words, frozenset(w for p in r.passages for w in range(p["first"], p["last"] + 1)), frozenset(r.item_ids))
        for r in contamination(documents, benchmark, block_text=block_text).collect()
    ]
    assert sorted(found, key=repr) == sorted(((i, *plain(t, items)) for i, t, _ in rows), key=repr)


def test_documents_with_passages_go(spark, tables):
    rows, items, documents, benchmark = tables
    left = without_contaminated(documents, benchmark)
    assert left.columns == documents.columns
    assert sorted((tuple(r) for r in left.collect()), key=repr) == sorted((r for r in rows if not plain(r[1], items)[1]), key=repr)


def test_empty_tables(tables):
    _, _, documents, benchmark = tables
    assert contamination(documents.limit(0), benchmark).count() == 0
    assert contamination(documents, benchmark.limit(0)).where("size(passages) > 0").count() == 0
    assert without_contaminated(documents, benchmark.limit(0)).count() == documents.count()
