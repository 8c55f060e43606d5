"""Near-duplicate documents: MinHash bands find candidates, whole shingle sets confirm them.

1. Each document becomes a set of hashed word shingles. Documents with the same
   set form one class, and only its smallest ``doc_id`` goes on.
2. Many universal hash minima make up a signature; rows of it make up bands.
   In every band bucket each document is paired with the bucket's leader, and
   each document keeps the leader that it shares most buckets with.
3. Confirmed pairs give components. Only buckets that still hold more than one
   component are searched pair by pair, between components, where two bits of
   every minimum must agree often enough for the pair to be possible.

A bucket whose members all belong together, however large, so costs one pair a
member, and no link between different components is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martguard.llm.components import connected_components
from martguard.llm.scratch import Scratch
from martguard.llm.textbytes import U64, Words, blocks, mix, shingles
from martguard.session import read_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
BANDS = 32
BAND_ROWS = 5
MINIMA = 512
#: Two documents at the threshold differ in 96 of their 512 two-bit minima on average, with a
#: standard deviation of 8.8; pairs beyond 3.7 deviations are not compared.
SKETCH_DIFFERENCE = 129

SIGNATURE = "doc_id long, n_shingles long, set_high long, set_low long, bands array<long>, sketch array<long>"


def document_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text in rising order, and where each text's begin."""
    found = Words.of(column, lower=True)
    hashes, at = shingles(found.hashes(), found.first, words)
    sets = [np.unique(hashes[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
    return np.concatenate([np.zeros(0, U64), *sets]), np.cumsum([0, *map(len, sets)])


def hash_family(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Multipliers (odd) and summands of ``size`` universal hash functions on 32 bits."""
    draw = mix(np.arange(1, 2 * size + 1, dtype=U64)) >> U64(32)
    return (draw[:size] | U64(1)).astype(np.uint32), draw[size:].astype(np.uint32)


def signatures(batches: Iterator[pa.RecordBatch], words: int = SHINGLE_WORDS) -> Iterator[pa.RecordBatch]:
    """Shingle counts, set fingerprints, band hashes and two bits of each minimum, for whole texts."""
    factors, terms = hash_family(MINIMA)
    for batch in batches:
        for block in blocks(batch):
            sets, at = document_sets(block.column("text"), words)
            size = np.diff(at)
            some = np.flatnonzero(size)
            n = len(block)
            high, low = np.zeros(n, U64), np.zeros(n, U64)
            bands, sketch = np.zeros((n, BANDS), U64), np.zeros((n, MINIMA // 32), U64)
            if len(some):
                begin = at[:-1][some]
                high[some] = np.add.reduceat(mix(sets), begin)
                low[some] = np.add.reduceat(mix(sets ^ U64(0x5851F42D4C957F2D)), begin)
                short = (sets >> U64(32)).astype(np.uint32)
                least = np.empty((len(factors), len(some)), np.uint32)
                for k in range(len(factors)):
                    least[k] = np.minimum.reduceat(short * factors[k] + terms[k], begin)
                for band in range(BANDS):
                    value = np.full(len(some), band + 1, U64)
                    for row in range(band * BAND_ROWS, (band + 1) * BAND_ROWS):
                        value = mix(value ^ least[row])
                    bands[some, band] = value
                # Two mixed bits of a minimum: equal minima agree, others agree in a quarter of the cases.
                two = mix(least.astype(U64) + U64(1)) & U64(3)
                for k in range(MINIMA):
                    sketch[some, k // 32] |= two[k] << U64(k % 32 * 2)
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id").cast(pa.int64()),
                    pa.array(size.astype(np.int64)),
                    pa.array(high.view(np.int64)),
                    pa.array(low.view(np.int64)),
                    *(
                        pa.ListArray.from_arrays(
                            np.arange(0, table.size + 1, table.shape[1], dtype=np.int32),
                            pa.array(table.reshape(-1).view(np.int64)),
                        )
                        for table in (bands, sketch)
                    ),
                ],
                ["doc_id", "n_shingles", "set_high", "set_low", "bands", "sketch"],
            )


def similar_pairs(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Of rows with two texts, the ids of those whose whole shingle sets are similar enough."""
    for batch in batches:
        for block in blocks(batch, "text_a", 1 << 18):
            sets_a, at_a = document_sets(block.column("text_a"), words)
            sets_b, at_b = document_sets(block.column("text_b"), words)
            same = np.zeros(len(block), bool)
            for i in range(len(block)):
                a, b = sets_a[at_a[i] : at_a[i + 1]], sets_b[at_b[i] : at_b[i + 1]]
                common = len(a) + len(b) - len(np.unique(np.concatenate([a, b])))
                same[i] = common > 0 and 100 * common >= percent * (len(a) + len(b) - common)
            yield block.select(["a", "b"]).filter(pa.array(same))


def sketch_difference(a: str, b: str) -> str:
    """SQL for the number of two-bit minima in which two signatures differ."""
    differ = (f"({a}[{k}] ^ {b}[{k}])" for k in range(MINIMA // 32))
    return " + ".join(f"bit_count(({x} | shiftrightunsigned({x}, 1)) & {0x5555555555555555})" for x in differ)


def confirm(documents: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs ``a, b`` of document ids whose texts reach the similarity."""
    texts = documents.select("doc_id", "text")
    first = pairs.join(texts.withColumnsRenamed({"doc_id": "a", "text": "text_a"}), "a")
    both = first.join(texts.withColumnsRenamed({"doc_id": "b", "text": "text_b"}), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(
        lambda batches: similar_pairs(batches, words, percent), "a long, b long"
    )


def near_duplicates(
    spark: SparkSession, documents: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``documents`` (``doc_id, text``).

    Texts are compared in lower case (A-Z) by their sets of ``words``-word
    shingles; a shorter text is one shingle. Two texts are linked if their
    sets have at least ``percent`` per cent of their union in common. A text that is
    NULL or has no words is linked with nothing. Rows with a NULL ``doc_id``
    take part only as copies of others; alone they have no component and are kept.
    Repeated ids count as one document, with the links of all its rows.
    """
    scratch = Scratch(spark, "near_duplicates")
    signed = scratch.keep(
        documents.select("doc_id", "text").mapInArrow(lambda batches: signatures(batches, words), SIGNATURE)
    )
    key = ["set_high", "set_low"]
    classes = signed.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("node"))
    nodes = signed.join(classes, key).where("doc_id = node")
    buckets = nodes.select("node", F.explode("bands").alias("band"))
    leaders = buckets.groupBy("band").agg(F.min("node").alias("leader"), F.max("node").alias("last"))
    shared = scratch.keep(
        buckets.join(leaders.where("leader < last").select("band", "leader"), "band").select("band", "node", "leader")
    )

    best = (
        shared.where("node <> leader")
        .groupBy("node", "leader")
        .count()
        .groupBy(F.col("node").alias("a"))
        .agg(F.max_by("leader", "count").alias("b"))
    )
    links = scratch.keep(confirm(documents, scratch.keep(best), words, percent))
    parts = connected_components(links, scratch)

    placed = shared.select("band", "node").join(parts, "node", "left").withColumn("part", F.coalesce("component", "node"))
    mixed = placed.groupBy("band").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    open_rows = scratch.keep(
        placed.join(mixed.select("band"), "band")
        .select("band", "node", "part")
        .join(nodes.select("node", "bands", "sketch"), "node")
    )
    left, right = (open_rows.select(*(F.col(c).alias(f"{c}_{side}") for c in open_rows.columns)) for side in "ab")
    # A pair is taken in the first bucket that it shares.
    rest = scratch.keep(
        left.join(
            right,
            F.expr("band_a = band_b and part_a < part_b")
            & F.expr(f"{sketch_difference('sketch_a', 'sketch_b')} <= {SKETCH_DIFFERENCE}")
            & F.expr("array_intersect(bands_a, bands_b)[0] = band_a"),
        ).select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))
    )
    more = scratch.keep(confirm(documents, rest, words, percent))
    whole = connected_components(links.unionByName(more), scratch) if more.head(1) else parts

    ids = classes.join(whole, "node", "left").select(*key, F.coalesce("component", "node").alias("component_id"))
    found = signed.select("doc_id", "n_shingles", *key).join(ids, key, "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.col("doc_id").isNull()).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(spark, read_table(spark, sf_dir, "documents"))
