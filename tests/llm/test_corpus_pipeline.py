"""Every stage of the corpus pipeline on made-up documents with repeated rows, NULLs and column names the stages use themselves."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_text_operators import prose

#: Names that the stages give to columns of their own.
TAKEN = ["times", "text_hash", "taken_id", "marked_text", "dropped", "n_lines", "score", "predicted", "row_key", "slot", "kept", "others"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in TAKEN)
FOOTER = "All rights to this text are reserved"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = [" ".join(prose(i, 40)) + "\n" + FOOTER for i in range(60)] + [" ".join(w.upper() + "!!" for w in prose(i, 40)) for i in range(60, 120)]
    texts += [texts[3], None, ""]
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), *(f"{c}{i}" for c in TAKEN)) for i, t in enumerate(texts)]
    rows += [rows[5], rows[5], (None, texts[7] + " x", None, None, 7, *[None] * len(TAKEN))]
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(120)], "doc_id long, quality int")
    labels.write.parquet(f"{folder}/labels.parquet")
    return folder, spark.createDataFrame(rows, SCHEMA), rows


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1])
def test_stages_return_documents_with_their_own_columns(spark, tables, name, stage):
    folder, docs, rows = tables
    left = stage(spark, docs, folder)
    assert [(f.name, f.dataType) for f in left.schema] == [(f.name, f.dataType) for f in docs.schema]
    others = {r[0]: (*r[2:4], *r[5:]) for r in rows}
    assert all((*r[2:4], *r[5:]) == others[r[0]] for r in map(tuple, left.collect()))
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_each_stage_does_its_work(spark, tables):
    folder, docs, rows = tables
    good = Counter(r.doc_id for r in corpus_pipeline.keep_good_text(spark, docs, folder).collect())
    assert set(range(60)) <= set(good) and not set(range(60, 120)) & set(good) and good[5] == 3
    clean = corpus_pipeline.drop_boilerplate(spark, docs, folder).collect()
    assert len(clean) == len(rows) and not any(FOOTER in (r.text or "") and r.doc_id is not None for r in clean)
    assert all(r.n_chars == len(r.text or "") for r in clean if r.doc_id is not None)
    once = Counter(r.doc_id for r in corpus_pipeline.keep_one_of_each(spark, docs, folder).collect())
    assert once[5] == once[3] == 1 and 120 not in once
    mixed = corpus_pipeline.mix(spark, docs, folder)
    words = mixed.groupBy("source").agg(F.sum(F.size(F.split("text", r"\s+")))).collect()
    size = sum(len((r[1] or "").split()) for r in rows)
    assert abs(sum(r[1] for r in words) - 1.5 * size) < 0.1 * size


def test_pipeline_ends_in_token_ids(spark, tables):
    folder, docs, _ = tables
    docs.write.parquet(os.path.join(folder, "documents.parquet"))
    tokens = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in tokens.collect() if len(r.ids) > 20} <= {None, *range(60)} and tokens.count() > 60
