"""Tokenising a corpus with a word-level BPE vocabulary by way of a table of distinct words.

White space never reaches the vocabulary, so every word has the same ids wherever
it stands. Spark splits the texts and counts the words; each word that the
table holds is encoded once, and the ids come back to the texts by the
position of each word. Decoding looks every id up in the table of pieces.

The table is held in memory by every task, so its size is bounded
(``TABLE_WORDS``): the most frequent words are in it, and a word beyond the
bound is encoded where it stands, with the same result.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martguard.llm.scratch import Scratch
from martguard.llm.textbytes import Words, blocks
from martguard.session import read_table

TABLE_WORDS = 1 << 20
VOCABULARY = "word_bpe_49k.json"
WHITE_SPACE = r"[\x20\x09-\x0D]+"


@lru_cache(maxsize=1)
def load_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer in a JSON definition, encoding all of a text."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_words(definition: str, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words, one after another, and how many each has."""
    ids = [e.ids for e in load_tokenizer(definition).encode_batch_fast(words, add_special_tokens=False)]
    return np.array([i for own in ids for i in own], np.int32), np.array([len(own) for own in ids], np.int64)


def frequent_words(documents: DataFrame, limit: int) -> DataFrame:
    """``word, count``: about ``limit`` of the most frequent words, or all if there are fewer.

    Words are taken by the magnitude of their count (a power of two), the highest first. Of the
    magnitude that doesn't fit whole, a hash picks as many words as there is room for.
    """
    words = documents.select(F.explode(F.split("text", WHITE_SPACE)).alias("word")).where("word <> ''")
    counts = Scratch(documents.sparkSession, "word_counts").keep(words.groupBy("word").count())
    magnitude = F.floor(F.log2("count"))
    room, least, share = limit, -1, 0.0
    for level in counts.groupBy(magnitude.alias("magnitude")).count().orderBy(F.desc("magnitude")).collect():
        if level["count"] > room:
            least, share = level.magnitude, room / level["count"]
            break
        room -= level["count"]
    picked = F.pmod(F.xxhash64("word"), F.lit(1 << 30)) < int(share * (1 << 30))
    return counts.where((magnitude > least) | ((magnitude == least) & picked))


def word_table(documents: DataFrame, definition: str, limit: int = TABLE_WORDS) -> tuple[np.ndarray, ...]:
    """Sorted hashes of the table's words, where the ids of each begin, their number, and all ids."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word")
            ids, size = encode_words(definition, words.to_pylist())
            yield pa.RecordBatch.from_pydict(
                {
                    "hashes": [Words.of(words).hashes().tobytes()],
                    "sizes": [size.astype(np.int32).tobytes()],
                    "ids": [ids.tobytes()],
                }
            )

    # At most ``limit`` words come to the driver, as three packed arrays a batch.
    parts = (
        frequent_words(documents, limit)
        .select("word")
        .mapInArrow(encoded, "hashes binary, sizes binary, ids binary")
        .collect()
    )
    joined = [
        np.frombuffer(b"".join(p[name] for p in parts), kind)
        for name, kind in (("hashes", np.uint64), ("sizes", np.int32), ("ids", np.int32))
    ]
    order = np.argsort(joined[0])
    starts = np.cumsum(joined[1], dtype=np.int64) - joined[1]
    return joined[0][order], starts[order], joined[1][order].astype(np.int64), joined[2]


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of several runs, one run after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


Batches = Iterator[pa.RecordBatch]


def encode_texts(batches: Batches, definition: str, table: tuple[np.ndarray, ...]) -> Batches:
    """``doc_id, ids`` of batches with ``doc_id, text``."""
    hashes, starts, sizes, ids = table
    for batch in batches:
        for block in blocks(batch):
            words = Words.of(block.column("text"))
            own, example, word = np.unique(words.hashes(), return_index=True, return_inverse=True)
            place = np.minimum(np.searchsorted(hashes, own), max(len(hashes) - 1, 0))
            known = hashes[place] == own if len(hashes) else np.zeros(len(own), bool)
            begin, size = np.zeros(len(own), np.int64), np.zeros(len(own), np.int64)
            begin[known], size[known] = starts[place[known]], sizes[place[known]]
            rare = np.flatnonzero(~known)
            raw = words.data.tobytes()
            spans = zip(words.starts[example[rare]], words.ends[example[rare]], strict=True)
            more, size[rare] = encode_words(definition, [raw[a:b].decode("utf-8", "replace") for a, b in spans])
            begin[rare] = len(ids) + np.cumsum(size[rare]) - size[rare]
            # Ids of table words and of this block's rare words, by the position of each word.
            at = spread(begin[word], size[word])
            inside = at < len(ids)
            stream = np.empty(len(at), np.int32)
            stream[inside] = ids[at[inside]]
            stream[~inside] = more[at[~inside] - len(ids)]
            ends = np.concatenate([[0], np.cumsum(size[word])])[words.first]
            lists = pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(stream))
            yield pa.RecordBatch.from_arrays([block.column("doc_id").cast(pa.int64()), lists], ["doc_id", "ids"])


def decode_ids(batches: Batches, definition: str) -> Batches:
    """``doc_id, n_tokens, ids_sha256, text`` of batches with ``doc_id, ids``."""
    tokenizer = load_tokenizer(definition)
    pieces = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    for batch in batches:
        sizes, digests, texts = [], [], []
        for own in batch.column("ids"):
            ids = own.values.to_numpy(zero_copy_only=False).astype("<u4")
            sizes.append(len(ids))
            digests.append(hashlib.sha256(ids.tobytes()).hexdigest())
            texts.append(" ".join([pieces[i] for i in ids.tolist()]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.string()), pa.array(texts, pa.string())],
            ["doc_id", "n_tokens", "ids_sha256", "text"],
        )


DECODED = "doc_id long, n_tokens long, ids_sha256 string, text string"


def encode(documents: DataFrame, definition: str, limit: int = TABLE_WORDS) -> DataFrame:
    """``doc_id, ids``: the token ids of every whole text, without special tokens added.

    ``definition`` is a tokenizer in JSON whose vocabulary drops white space. NULL and
    empty texts have no ids. Repeated rows are encoded alike.
    """
    table = documents.sparkSession.sparkContext.broadcast(word_table(documents, definition, limit))
    return documents.select("doc_id", "text").mapInArrow(
        lambda batches: encode_texts(batches, definition, table.value), "doc_id long, ids array<int>"
    )


def decode(encoded: DataFrame, definition: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, text`` of ``doc_id, ids``: the pieces of the ids with a blank between them.

    ``ids_sha256`` is the digest of the ids as little-endian 32-bit integers, to compare stored copies.
    """
    return encoded.mapInArrow(lambda batches: decode_ids(batches, definition), DECODED)


def round_trip(documents: DataFrame, definition: str, limit: int = TABLE_WORDS) -> DataFrame:
    """``decode(encode(documents))`` in one pass, without storing the ids."""
    table = documents.sparkSession.sparkContext.broadcast(word_table(documents, definition, limit))
    return documents.select("doc_id", "text").mapInArrow(
        lambda batches: decode_ids(encode_texts(batches, definition, table.value), definition), DECODED
    )


def tokenizer_definition(folder: str | None = None) -> str:
    """The JSON definition of the vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def tokenized(documents: DataFrame, folder: str | None = None) -> DataFrame:
    """``doc_id, ids`` of every document in the vocabulary of ``folder`` (default: TOKENIZER_DIR)."""
    return encode(documents, tokenizer_definition(folder))


def token_digests(documents: DataFrame, folder: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text decoded from them."""
    return round_trip(documents, tokenizer_definition(folder)).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256")
    )


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of every document."""
    return token_digests(read_table(spark, sf_dir, "documents"))
