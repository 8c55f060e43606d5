"""Quality rules without labels at scoring time: how much more a text looks like trusted text than like the corpus.

Words and word pairs are hashed into buckets. A trusted sample and the whole corpus
each give a multinomial over the buckets; a document's score is the mean log-likelihood
ratio of its n-grams, so length does not matter, and one threshold decides on every
document. Counts of symbols, repeated lines and repeated passages come with it,
and two of them reject a document on their own.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martguard.llm.words import words_of
from martguard.session import read_table

BUCKETS = 1 << 14
#: About so many trusted documents at most, chosen by a hash of their id, describe the target.
TRUSTED_ROWS = 20_000
SMOOTHING = 1.0
THRESHOLD = -0.08
WINDOW = 5
LEAST_WORDS = 10
REPEAT_PERCENT = 20


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also if it is used inside other lambdas."""
    return F.element_at(F.transform(F.array(value), use), 1)


def bucket(*parts: Column) -> Column:
    """The hash bucket of an n-gram."""
    return F.pmod(F.xxhash64(*parts), F.lit(BUCKETS)).cast("int")


def ngram_buckets(words: Column) -> Column:
    """The hash buckets of all words and word pairs."""
    second = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
    return F.concat(F.transform(words, lambda w: bucket(w)), F.transform(second, lambda w, i: bucket(F.get(words, i), w)))


def covered_words(windows: Column) -> Column:
    """Words inside windows whose hash occurs more than once, given the hash of each window in order."""

    def repeats(rows: Column) -> Column:
        same = F.filter(rows, lambda r, i: (F.get(rows, i - 1)["h"] == r["h"]) | (F.get(rows, i + 1)["h"] == r["h"]))
        return F.array_sort(F.transform(same, lambda r: r["i"]))

    def widths(starts: Column) -> Column:
        return F.transform(starts, lambda p, i: F.least(F.coalesce(F.get(starts, i + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)))

    ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.aggregate(let(let(ordered, repeats), widths), F.lit(0).cast("long"), lambda total, width: total + width)


def repeated_words(words: Column) -> Column:
    """Number of words inside windows of five that occur more than once in the text."""
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0))),
        lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, WINDOW))),
    )
    return let(
        windows,
        lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0).cast("long")).otherwise(
            covered_words(found)
        ),
    )


def log_ratios(documents: DataFrame, trusted: DataFrame, limit: int = TRUSTED_ROWS) -> list[float]:
    """For each bucket, how much likelier it is in trusted text than in the corpus, as a logarithm.

    All of ``documents`` is counted. ``trusted`` has the ``doc_id`` of good documents,
    of which about ``limit`` at most are used.
    """
    known = trusted.where("doc_id is not null").select("doc_id").distinct()
    share = min(1.0, limit / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # The chosen ids are bounded by ``limit``, whatever the size of the corpus.
    marked = documents.join(F.broadcast(chosen.withColumn("good", F.lit(1))), "doc_id", "left")
    words = marked.select("good", words_of("text").alias("words"))
    grams = words.where(F.size("words") > 0).select("good", F.explode(ngram_buckets(F.col("words"))).alias("bucket"))
    raw, target = [0] * BUCKETS, [0] * BUCKETS
    for row in grams.groupBy("bucket").agg(F.count("*").alias("raw"), F.count("good").alias("target")).collect():
        raw[row.bucket], target[row.bucket] = row.raw, row.target
    spread = SMOOTHING * BUCKETS
    shift = log((sum(raw) + spread) / (sum(target) + spread))
    return [log((t + SMOOTHING) / (r + SMOOTHING)) + shift for t, r in zip(target, raw, strict=True)]


def apply_rules(documents: DataFrame, ratios: list[float], threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id`` with counts, score and verdict of every whole text.

    NULL and empty texts have no words, a score of 0, and fail the base rules. Repeated rows
    get equal results.
    """
    table = F.split(F.lit(",".join(f"{ratio:.6g}" for ratio in ratios)), ",").cast("array<double>")
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    read = documents.select("doc_id", words_of("text").alias("words"), text.alias("text"), lines.alias("lines"))
    summed = F.aggregate(ngram_buckets(F.col("words")), F.lit(0.0), lambda total, b: total + F.get(table, b))
    counted = read.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        (summed / F.greatest(2 * F.size("words") - 1, F.lit(1))).alias("score"),
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > REPEAT_PERCENT * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= threshold))


def document_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict for every document, with well-rated, harmless documents as the trusted text."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    trusted = read_table(spark, sf_dir, "labels").where("quality = 1 and toxic = 0")
    found = apply_rules(documents, log_ratios(documents, trusted))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"
    )
