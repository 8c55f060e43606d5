"""Document quality: logistic regression on hashed word n-grams, trained with follow-the-regularised-leader updates.

Features are single words, word pairs and the same for word shapes (``TO!!``
has the shape ``A!``), so that markup and shouting are recognised in words that
training never saw. Two equal words in a row share one feature. A feature's
value is its share of the text's words, so a score is a sparse dot product
whose size does not depend on the text's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martguard.llm.textbytes import SEPARATOR, U64, Words, blocks, mix
from martguard.session import read_table

FEATURE_BITS = 18
#: The model is fitted on about so many labelled documents at most, chosen by a hash of their id.
TRAINING_ROWS = 8000
#: Models fitted side by side on parts of the training rows and then averaged.
SHARDS = 4
PASSES = 6
ACCEPT = 0.7

SHAPES = np.arange(256, dtype=np.uint8)
SHAPES[48:58] = ord("0")
SHAPES[65:91] = ord("A")
SHAPES[97:123] = ord("a")
SHAPES[128:] = ord("a")


def word_shapes(words: Words) -> Words:
    """The same words with each run of lower-case letters, capitals, digits or one other character as one byte."""
    data = SHAPES[words.data]
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != data[:-1]) | SEPARATOR[data[1:]]
    heads = words.at[:-1][words.at[:-1] < words.at[1:]]
    keep[heads] = True
    return Words(data[keep], np.concatenate([[0], np.cumsum(keep)])[words.at])


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers of each text, repeats included; where each text's begin; words in each text."""
    words = Words.of(column)
    first, count = words.first, np.diff(words.first)
    of_text = np.repeat(np.arange(len(count)), count)
    found, owner = [], []
    for salt, hashes in ((1, words.hashes()), (2, word_shapes(words).hashes())):
        pairs = np.flatnonzero(of_text[1:] == of_text[:-1])
        joined = mix(hashes[pairs] * U64(3) + hashes[pairs + 1] + U64(salt))
        if salt == 1:
            joined[hashes[pairs] == hashes[pairs + 1]] = U64(1 << 63)
        found += [mix(hashes + U64(salt)), joined]
        owner += [of_text, of_text[pairs]]
    owners = np.concatenate(owner)
    order = np.argsort(owners, kind="stable")
    numbers = (np.concatenate(found)[order] >> U64(64 - FEATURE_BITS)).astype(np.int64)
    return numbers, np.searchsorted(owners[order], np.arange(len(count) + 1)), count


class FollowTheRegularisedLeader:
    """Logistic regression with one adaptive step size a weight; the last weight is the bias."""

    def __init__(self, size: int, rate: float = 2.0, smooth: float = 1.0, l1: float = 0.001, l2: float = 0.01):
        self.rate, self.smooth, self.l1, self.l2 = rate, smooth, l1, l2
        self.z, self.n = np.zeros(size + 1), np.zeros(size + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        pull = (self.smooth + np.sqrt(n)) / self.rate + self.l2
        return np.where(np.abs(z) <= self.l1, 0.0, (np.sign(z) * self.l1 - z) / pull)

    def learn(self, at: np.ndarray, value: np.ndarray, label: int) -> None:
        w = self.weights(at)
        slope = (1 / (1 + np.exp(-np.clip(w @ value, -35, 35))) - label) * value
        n = self.n[at]
        self.z[at] += slope - (np.sqrt(n + slope**2) - np.sqrt(n)) / self.rate * w
        self.n[at] = n + slope**2


def fit_shard(table: pa.Table) -> pa.Table:
    """The weights learned from one shard of labelled texts, and how many there were."""
    size = 1 << FEATURE_BITS
    rows = []
    for batch in table.to_batches():
        for block in blocks(batch):
            numbers, at, count = features(block.column("text"))
            for i, label in enumerate(block.column("label").to_pylist()):
                places, times = np.unique(numbers[at[i] : at[i + 1]], return_counts=True)
                rows.append(
                    (
                        block.column("place")[i].as_py(),
                        np.append(places, size).astype(np.int32),
                        np.append(times / max(count[i], 1), 1).astype(np.float32),
                        label,
                    )
                )
    rows.sort(key=lambda row: row[0])
    model = FollowTheRegularisedLeader(size)
    for _ in range(PASSES):
        for _, places, value, label in rows:
            model.learn(places, value, label)
    return pa.table({"n": [len(rows)], "weights": [model.weights().astype(np.float32).tobytes()]})


def fit(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> np.ndarray:
    """Weights learned from ``labels`` (``doc_id, label``; NULL labels are left out) on about ``limit`` rows at most."""
    known = labels.where("label in (0, 1) and doc_id is not null")
    share = min(1.0, limit / max(known.count(), 1))
    place = F.xxhash64("doc_id")
    chosen = known.select("doc_id", "label", place.alias("place")).where(
        F.pmod(place, F.lit(1_000_000)) < int(share * 1_000_000)
    )
    # The chosen labels are about ``limit`` rows of three numbers, whatever the size of the corpus.
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label", "place")
    shards = sample.groupBy(F.pmod("place", F.lit(SHARDS)))
    parts = shards.applyInArrow(fit_shard, "n long, weights binary").collect()
    if not parts:
        return np.zeros((1 << FEATURE_BITS) + 1, np.float32)
    return np.average([np.frombuffer(p.weights, np.float32) for p in parts], axis=0, weights=[p.n for p in parts]).astype(
        np.float32
    )


def score(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """``documents`` with ``score``, from 0 to 1, for every whole text; NULL counts as an empty text.

    A column of that name is replaced.
    """
    documents = documents.drop("score")
    model = documents.sparkSession.sparkContext.broadcast(weights)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = model.value
        for batch in batches:
            for block in blocks(batch):
                numbers, at, count = features(block.column("text"))
                sums = np.concatenate([[0.0], np.cumsum(learned[numbers], dtype=np.float64)])
                total = (sums[at[1:]] - sums[at[:-1]]) / np.maximum(count, 1) + learned[-1]
                columns = [block.column(name) for name in names]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(1 / (1 + np.exp(-total)))], [*names, "score"])

    names = documents.columns
    kinds = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in documents.schema)
    return documents.mapInArrow(scored, f"{kinds}, score double")


def held_out() -> F.Column:
    """Whether a document is kept for measuring, never for learning."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2


def classify(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` with ``score`` and ``predicted`` (1: good quality).

    ``labels`` has ``doc_id, quality``. Held-out documents are scored but not
    learned from. Without labels every score is 0.5. Rows with a NULL id are scored
    like any other; repeated rows get equal scores.
    """
    learn = labels.where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    scored = score(documents, fit(documents, learn))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = classify(documents, read_table(spark, sf_dir, "labels"))
    return found.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", "predicted")
