"""Boilerplate lines: templates that recur across documents are found and dropped.

Lines go down a tree of fixed depth: first by their number of words, then by their leading
words, where runs of digits count as one variable. A leaf can hold several templates. Identical lines
are one; others are told apart by the words that are frequent at their position, or that nearly all lines of
the leaf share there, while the remaining words are variable fields. A template is dropped if it recurs in
many documents. Longer lines need fewer documents, but of those the first occurrence stays.

Copies of a document count once. So do near copies, which consist of recurring lines
almost wholly: both are left to deduplication by document.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martguard.llm.quality_rules import let
from martguard.llm.scratch import Scratch
from martguard.llm.words import words_of
from martguard.session import read_table

#: Shorter lines recur by chance.
LEAST_WORDS = 5
LEADING_WORDS = 3
LEAST_DOCUMENTS = 10
#: From this length on, two documents are enough.
PASSAGE_WORDS = 50
#: Share of a leaf's lines that have the same word at a constant position.
CONSTANT_SHARE = 0.9
#: Share of a template's positions that are constant.
TEMPLATE_SHARE = 0.6
#: Share of its words in recurring lines from which a document counts as a near copy.
COPIED_SHARE = 0.85


def generalised(text: Column | str) -> Column:
    """``text`` with every run of digits as one variable."""
    return F.regexp_replace(text, "[0-9]+", "0")


def lines_of(documents: DataFrame) -> DataFrame:
    """``doc_id, text_hash, text_words, line_no, n_words, leaf, form, passage, general`` for every line.

    ``general`` is the line with digits generalised and ``form`` stands for its words, ``passage`` for the
    exact characters without blanks.
    """

    def described(bare: Column, general: Column) -> Column:
        return let(
            words_of(general),
            lambda words: F.struct(
                F.size(words).alias("n_words"),
                F.xxhash64(F.size(words), *(F.get(words, F.lit(k)) for k in range(LEADING_WORDS))).alias("leaf"),
                F.xxhash64(words).alias("form"),
                F.xxhash64(bare).alias("passage"),
                general.alias("general"),
            ),
        )

    # Replacing in the whole text is much faster than translating characters line by line.
    bare = reduce(lambda text, blank: F.replace(text, F.lit(blank), F.lit("")), " \t\v\f\r", F.col("text"))
    lines = F.zip_with(F.split(bare, "\n"), F.split(generalised("text"), "\n"), described)
    read = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), lines.alias("lines"))
    words = F.aggregate("lines", F.lit(0), lambda total, line: total + line["n_words"])
    exploded = read.select("doc_id", "text_hash", words.alias("text_words"), F.posexplode("lines").alias("line_no", "own"))
    return exploded.select("doc_id", "text_hash", "text_words", "line_no", "own.*").where(F.col("n_words") >= LEAST_WORDS)


def variable_templates(scratch: Scratch, lines: DataFrame, forms: DataFrame) -> DataFrame:
    """``form, template`` for lines that differ from others of their template in some words.

    ``lines`` comes from :func:`lines_of`. ``forms`` has ``leaf, form, texts``: the number of different texts with each form.
    """
    leaves = forms.groupBy("leaf").agg(F.sum("texts").alias("leaf_texts"), F.count("*").alias("forms"))
    leaves = scratch.keep(leaves.where((F.col("leaf_texts") >= LEAST_DOCUMENTS) & (F.col("forms") > 1)).drop("forms"))
    # One line of each form is split, and only in leaves that can hold a template.
    members = lines.select("leaf", "form", "general").join(leaves, "leaf").groupBy("leaf", "leaf_texts", "form")
    members = members.agg(F.first("general").alias("general")).join(forms, ["leaf", "form"]).withColumn("words", words_of("general"))
    size = F.size("words").alias("n_words")
    placed = scratch.keep(members.select("leaf", "leaf_texts", "form", "texts", size, F.posexplode("words").alias("position", "word")))
    counts = placed.groupBy("leaf", "position", "word").agg(F.sum("texts").alias("times")).where(F.col("times") >= LEAST_DOCUMENTS)
    known = placed.join(counts, ["leaf", "position", "word"])
    shared = F.col("times") >= CONSTANT_SHARE * F.col("leaf_texts")
    place = F.xxhash64("position", "word")
    found = known.groupBy("leaf", "form", "texts", "n_words").agg(
        F.array(
            F.struct(F.count("*").alias("constants"), F.bit_xor(place).alias("words")),
            F.struct(F.count_if(shared).alias("constants"), F.bit_xor(F.when(shared, place)).alias("words")),
        ).alias("templates")
    )
    each = found.select("leaf", "form", "texts", "n_words", F.explode(F.array_distinct("templates")).alias("own"))
    each = each.where(F.col("own.constants") >= TEMPLATE_SHARE * F.col("n_words"))
    each = scratch.keep(each.select("form", "texts", F.xxhash64("leaf", "own.constants", "own.words").alias("template")))
    often = each.groupBy("template").agg(F.sum("texts").alias("times")).where(F.col("times") >= LEAST_DOCUMENTS)
    return each.join(often, "template").select("form", "template")


def recurring_lines(scratch: Scratch, documents: DataFrame) -> DataFrame:
    """``text_hash, line_no`` of the lines to drop."""
    lines = scratch.keep(lines_of(documents))
    forms = scratch.keep(lines.select("leaf", "form", "text_hash").distinct().groupBy("leaf", "form").agg(F.count("*").alias("texts")))
    same = forms.where("texts > 1").select("form", F.col("form").alias("template"))
    known = same.unionByName(variable_templates(scratch, lines, forms))
    known = known.groupBy("form").agg(F.collect_set("template").alias("templates"))
    found = lines.join(known, "form").groupBy("text_hash", "text_words", "line_no", "n_words", "passage", "templates")
    found = scratch.keep(found.agg(F.min("doc_id").alias("doc_id")))
    texts = found.groupBy("text_hash").agg(
        F.sum("n_words").alias("recurring"), F.min(F.array_min("templates")).alias("least"), F.max("text_words").alias("text_words")
    )
    copied = F.col("recurring") >= COPIED_SHARE * F.col("text_words")
    groups = texts.select("text_hash", F.when(copied, F.col("least")).otherwise(F.col("text_hash")).alias("group"))
    # Longer lines need fewer documents: one less for each eighth of the length of a passage.
    fewer = F.greatest(F.lit(2), LEAST_DOCUMENTS - F.floor(F.col("n_words") * (LEAST_DOCUMENTS - 2) / PASSAGE_WORDS)).cast("int")
    general = F.transform("templates", lambda t: F.struct(t.alias("key"), F.lit(LEAST_DOCUMENTS).alias("needed")))
    keys = F.array_append(general, F.struct(F.col("passage").alias("key"), fewer.alias("needed")))
    place = F.struct("doc_id", "text_hash", "line_no").alias("place")
    keyed = scratch.keep(found.join(groups, "text_hash").select(place, "group", F.inline(keys)))
    by_group = keyed.groupBy("key", "needed", "group").agg(F.min("place").alias("first"))
    counts = by_group.groupBy("key", "needed").agg(F.count("*").alias("documents"), F.min("first").alias("first"))
    dropped = keyed.join(counts.where("documents >= needed"), ["key", "needed"])
    dropped = dropped.where((F.col("needed") == LEAST_DOCUMENTS) | ~F.col("place").eqNullSafe(F.col("first")))
    return dropped.select("place.text_hash", "place.line_no")


def drop_templates(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """``documents`` without the lines of recurring templates, with ``n_lines`` and the numbers of the ``dropped`` lines.

    Lines are numbered from 0. A NULL text stays NULL with no lines, an empty one has one line. Lines that
    recur only inside one document stay. Equal texts lose the same lines. Columns named like the new
    ones are replaced.
    """
    documents = documents.drop("n_lines", "dropped")
    scratch = Scratch(spark, "line_templates")
    dropped = recurring_lines(scratch, documents).groupBy("text_hash").agg(F.array_sort(F.collect_set("line_no")).alias("dropped"))
    marks = scratch.keep(dropped.withColumnRenamed("text_hash", "marked_text"))
    # The marks grow with the corpus, so they are merged and never broadcast.
    joined = documents.join(marks.hint("merge"), F.xxhash64(documents.text) == marks.marked_text, "left").drop("marked_text")
    whole = F.split("text", "\n")
    kept = F.array_join(F.filter(whole, lambda line, i: ~F.array_contains("dropped", i)), "\n")
    return joined.select(
        *(F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept).alias("text") if c == "text" else c for c in documents.columns),
        F.coalesce(F.size(whole), F.lit(0)).alias("n_lines"),
        F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"),
    )


def documents_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without its boilerplate lines."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return drop_templates(spark, documents).select("doc_id", "n_lines", "dropped", "text")
