"""Passages of benchmark items that stand word for word in training documents.

Documents are read in shards of about a megabyte of text. Each shard gets a
suffix array over its words, and every suffix of the benchmark items is
looked up in it by binary search, which finds all places where its first
words stand. Overlapping places join to the longest verbatim passages.

Only words that the items use can match, so all others end a passage, and
suffixes that could not reach the required length are left out of the array.
The items are the fixed side of the search: they are taken in blocks of bounded
size, one pass over the documents for each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martguard.llm.scratch import Scratch
from martguard.llm.textbytes import BLOCK_BYTES, LOWER, Words, blocks, text_buffers
from martguard.llm.word_bpe import spread
from martguard.session import read_table

#: Words of an item that must stand together in a document; a shorter item must stand there whole.
WINDOW = 10
#: Text of the items that one pass over the documents searches for.
BLOCK_TEXT = 8 << 20
#: Words consist of digits, letters without regard to ASCII case, and everything beyond ASCII.
IN_WORD = np.zeros(256, bool)
IN_WORD[48:58] = IN_WORD[97:123] = IN_WORD[128:] = True


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of all texts, and where the words of each text begin."""
    data, at = text_buffers(texts)
    data = LOWER[data]
    words = Words(np.where(IN_WORD[data], data, 32).astype(np.uint8), at)
    return words.hashes(), words.first


def suffixes(codes: np.ndarray, window: int) -> np.ndarray:
    """The first ``window`` words of the suffix at every position, as byte strings that sort by word codes."""
    padded = np.concatenate([codes, np.zeros(window, codes.dtype)]).astype(">u4")
    return np.ndarray(len(codes), f"S{4 * window}", padded, strides=(4,))


@dataclass
class Items:
    """Benchmark items prepared for the search.

    Words have codes from 1 on, by their place in ``vocabulary``. ``keys`` are
    the distinct suffixes to find, ``above`` the greatest texts that begin with
    them, ``lengths`` their numbers of words, and ``owners[first[k]:first[k + 1]]`` the items that hold
    suffix k. ``short_heads`` are the first words of suffixes shorter than the window.
    """

    window: int
    vocabulary: np.ndarray
    keys: np.ndarray
    above: np.ndarray
    short_heads: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, texts: pa.Array, window: int) -> Items:
        hashes, first = word_hashes(texts)
        vocabulary, codes = np.unique(hashes, return_inverse=True)
        owner = np.repeat(np.arange(len(ids)), np.diff(first))
        size = np.diff(first)[owner]
        place = np.arange(len(codes)) - first[:-1][owner]
        begins = np.where(size >= window, place <= size - window, place == 0)
        # A short item ends within the window: what follows it belongs to others.
        length = np.minimum(size, window)[begins]
        table = np.frombuffer(suffixes(codes + 1, window)[begins].tobytes(), ">u4").reshape(-1, window)
        beyond = np.arange(window) >= length[:, None]
        keys, example, key = np.unique(np.where(beyond, 0, table).astype(">u4").view(f"S{4 * window}").ravel(), return_index=True, return_inverse=True)
        above = np.where(beyond, 0xFFFFFFFF, table).astype(">u4").view(f"S{4 * window}").ravel()[example]
        held = np.unique(np.stack([key, ids[owner[begins]]]), axis=1)
        return cls(
            window, vocabulary, keys, above, np.unique(table[length < window, 0]).astype(np.int64), length[example],
            held[1], np.searchsorted(held[0], np.arange(len(keys) + 1)),
        )

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        """Codes of a document's words; 0 for words of no item."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int64)
        place = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[place] == hashes, place + 1, 0)


def find_suffixes(items: Items, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places in ``codes`` where a suffix of the items stands, and which one."""
    ends = np.append(np.flatnonzero(codes == 0), len(codes))
    gaps = np.diff(ends, prepend=-1)
    reach = np.repeat(ends, gaps)[: len(codes)] - np.arange(len(codes))
    usable = np.flatnonzero((reach >= items.window) | ((codes > 0) & np.isin(codes, items.short_heads)))
    starts = suffixes(codes, items.window)[usable]
    order = np.argsort(starts)
    array = starts[order]
    low, high = np.searchsorted(array, items.keys), np.searchsorted(array, items.above, "right")
    key = np.repeat(np.arange(len(items.keys)), high - low)
    return usable[order[spread(low, high - low)]], key


def search(block: pa.RecordBatch, items: Items) -> pa.RecordBatch:
    """The passages and items found in every document of a shard."""
    hashes, first = word_hashes(block.column("text"))
    # A 0 after each document ends its passages.
    heads = first + np.arange(len(first))
    codes = np.zeros(heads[-1], np.int64)
    codes[spread(heads[:-1], np.diff(first))] = items.codes(hashes)
    at, key = find_suffixes(items, codes)
    change = np.bincount(at, minlength=len(codes) + 1) - np.bincount(at + items.lengths[key], minlength=len(codes) + 1)
    hit = np.concatenate([[0], np.cumsum(change[:-1]) > 0, [0]]).astype(np.int8)
    edges = np.diff(hit)
    begins, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    start = heads[np.searchsorted(heads, begins, "right") - 1]
    passages = pa.StructArray.from_arrays([pa.array(begins - start), pa.array(ends - 1 - start)], ["first", "last"])
    found = np.unique(np.stack([np.searchsorted(heads, at, "right") - 1, key]), axis=1)
    count = np.diff(items.first)[found[1]]
    held = np.unique(np.stack([np.repeat(found[0], count), items.owners[spread(items.first[found[1]], count)]]), axis=1)
    own = np.searchsorted(held[0], np.arange(len(first))).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [
            block.column("doc_id").cast(pa.int64()),
            block.column("text_hash"),
            pa.array(np.diff(first)),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(begins, heads).astype(np.int32)), passages),
            pa.ListArray.from_arrays(pa.array(own), pa.array(held[1])),
        ],
        ["doc_id", "text_hash", "n_words", "passages", "item_ids"],
    )


FOUND = "doc_id long, text_hash long, n_words long, passages array<struct<first: long, last: long>>, item_ids array<long>"


def search_block(documents: DataFrame, items: Items, text_bytes: int) -> DataFrame:
    """Every document with what one block of items has in it."""
    shared = documents.sparkSession.sparkContext.broadcast(items)
    # Each shard is searched for every suffix, so shards are no smaller than the text of the items.
    shard = max(BLOCK_BYTES, text_bytes)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, limit=shard):
                yield search(block, shared.value)

    return documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(searched, FOUND)


def joined_passages(passages: Column) -> Column:
    """Runs of words that overlap or touch, as one."""

    def add(runs: Column, run: Column) -> Column:
        last = F.try_element_at(runs, F.lit(-1))
        longer = F.struct(last["first"].alias("first"), F.greatest(last["last"], run["last"]).alias("last"))
        return F.when(run["first"] <= last["last"] + 1, F.array_append(F.slice(runs, 1, F.size(runs) - 1), longer)).otherwise(
            F.array_append(runs, run)
        )

    return F.aggregate(F.array_sort(passages), F.array().cast("array<struct<first: bigint, last: bigint>>"), add)


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_text: int = BLOCK_TEXT) -> DataFrame:
    """Every document with the benchmark passages in it.

    ``benchmark`` has ``item_id, text``. Output, one row per row of ``documents``:
    ``doc_id, text_hash, n_words, passages`` (first and last word of each
    passage, from 0) and ``item_ids``. NULL and empty texts have no words;
    items without a word or an id are not searched for. Repeated documents have
    equal rows, and an id that several items share is listed once. Without
    items nothing is found.
    """
    spark = documents.sparkSession
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    count = max(1, -(-size // block_text))
    own = F.pmod(F.xxhash64("item_id", "text"), F.lit(count))
    found = []
    scratch = Scratch(spark, "benchmark_passages")
    for k in range(count):
        part = items.where(own == k).toArrow()
        ids, texts = part.column("item_id").to_numpy().astype(np.int64), part.column("text").combine_chunks()
        hits = search_block(documents, Items.of(ids, texts, window), min(size, block_text))
        if count == 1:
            return hits
        # Copies of a document have the same passages.
        found.append(scratch.keep((hits if k == 0 else hits.where("size(passages) > 0")).withColumn("block", F.lit(k))))
    later = reduce(DataFrame.unionByName, found[1:]).dropDuplicates(["doc_id", "text_hash", "block"])
    more = later.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.flatten(F.collect_list("passages")).alias("_passages"), F.flatten(F.collect_list("item_ids")).alias("_items")
    )
    both = found[0].join(more, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
    return both.select(
        "doc_id",
        "text_hash",
        "n_words",
        F.when(F.col("_hash").isNull(), F.col("passages")).otherwise(joined_passages(F.concat("passages", "_passages"))).alias("passages"),
        F.when(F.col("_hash").isNull(), F.col("item_ids")).otherwise(F.array_union("item_ids", "_items")).alias("item_ids"),
    )


def without_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``documents`` that hold no passage of the benchmark, with all their columns."""
    hit = contamination(documents, benchmark, window).where("size(passages) > 0")
    hit = hit.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    same = documents["doc_id"].eqNullSafe(hit["_id"]) & (F.xxhash64(documents["text"]) == hit["_hash"])
    return documents.join(hit, same, "left_anti")


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    found = contamination(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    hit = F.aggregate("passages", F.lit(0).cast("bigint"), lambda n, p: n + p["last"] - p["first"] + 1)
    names = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        (F.size("passages") > 0).alias("contaminated"),
    )
