"""From raw documents to token ids: drop poor text, boilerplate and near copies, mix the sources, encode.

Each stage takes the session, the documents that the stage before it kept and the folder of
the other tables. All but the last return documents again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martguard.llm.line_templates import drop_templates
from martguard.llm.near_duplicates import near_duplicates
from martguard.llm.quality_classifier import classify
from martguard.llm.scratch import Scratch
from martguard.llm.source_mix import mix_sources
from martguard.llm.word_bpe import tokenized
from martguard.session import read_table


#: Columns that stages read or change. All others travel in one column, so that no name can clash.
READ = ("doc_id", "text", "source", "n_chars")


def packed(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns in ``READ``, and all others together as numbered fields."""
    others = (F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns))
    others = (column for column, c in zip(others, docs.columns, strict=True) if c not in READ)
    return docs.select(*(c for c in READ if c in docs.columns), F.struct(F.lit(True).alias("c"), *others).alias("others"))


def unpacked(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The documents with their own ``columns`` again."""
    return docs.select(*(F.col(c) if c in READ else F.col(f"others.c{i}").alias(c) for i, c in enumerate(columns)))


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    good = classify(packed(docs), read_table(spark, sf_dir, "labels")).where("predicted = 1")
    return unpacked(good, docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that recur across them; a character count follows the text."""
    cleaned = drop_templates(spark, packed(docs))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cleaned = cleaned.withColumn("n_chars", F.when(F.size("dropped") > 0, length).otherwise(F.col("n_chars")))
    return unpacked(cleaned, docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id; a repeated row stays once."""
    kept = near_duplicates(spark, docs).where("kept").select(F.col("doc_id").alias("kept_id"))
    rows = packed(docs).withColumn("text_hash", F.xxhash64("text"))
    left = rows.join(kept, rows.doc_id.eqNullSafe(kept.kept_id), "left_semi")
    return unpacked(left.dropDuplicates(["doc_id", "text_hash"]), docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the order of the mix, as often as it reads them: not at all, once or twice.

    A document that the mix reads in part counts if at least half of it is read. Each
    reading stands where it begins. Repeated rows are read as often as the mix reads all of them.
    """

    def row_key(text_hash: Column) -> Column:
        return F.xxhash64(F.isnull("doc_id"), "doc_id", F.isnull("source"), "source", text_hash).alias("row_key")

    _, stretches = mix_sources(spark, docs)
    readings = stretches.groupBy("doc_id", "source", "text_hash", "size", "copy").agg(
        F.round(F.sum("n_words") / F.col("size")).cast("int").alias("times"),
        F.array_sort(F.collect_list(F.when(F.col("first_word") == 0, F.col("slot")))).alias("slots"),
    )
    begun = readings.select(row_key(F.col("text_hash")), F.explode(F.slice("slots", F.lit(1), F.col("times"))).alias("slot"))
    rows = packed(docs).withColumn("row_key", row_key(F.xxhash64("text"))).dropDuplicates(["row_key"])
    return unpacked(rows.join(begun, "row_key").orderBy("slot", "doc_id"), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document."""
    return tokenized(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_boilerplate),
    ("near duplicates", keep_one_of_each),
    ("source mix", mix),
    ("word BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; what each stage keeps is written before the next one reads it."""
    scratch = Scratch(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = scratch.keep(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
