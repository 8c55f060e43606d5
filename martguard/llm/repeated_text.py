"""Byte strings that a corpus repeats, found by sorting suffixes, and removed from all but their first place.

Not every suffix is sorted. A repeated string of ``LENGTH`` bytes holds the same smallest
24-byte gram wherever it stands, so every possible string start belongs to one gram, its leading
token, and strings can only be equal if their tokens are. Only starts whose token
occurs more than once go on. Sampled splitters range-partition them by leading token;
each bucket sorts its suffixes by token, then by the fingerprint of the rest, and equal
neighbours are repeats. A splitter never parts equal tokens, so buckets need no
comparison with each other.

Of exact copies of a text only the one with the smallest id is cut into suffixes: every string
of the others starts earlier in it, and it holds all that later texts can repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martguard.llm.textbytes import BLOCK_BYTES, BYTE_CODES, U64, blocks, mix, powers, text_buffers
from martguard.session import read_table

LENGTH = 100
GRAM = 24
PLACE_BITS = 30
#: Bytes of suffixes that are sorted at once, but never less than all that share a token.
SORTED_BYTES = 4 << 20

Batches = Iterator[pa.RecordBatch]


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the string of ``length`` bytes at every place where one fits."""
    if len(data) < length:
        return np.zeros(0, U64)
    up, down = powers(max(BLOCK_BYTES * 2, 1 << (len(data) + 1).bit_length()))
    sums = np.zeros(len(data) + 1, U64)
    np.add.accumulate(BYTE_CODES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[length:] - sums[:-length]) * down[: len(data) - length + 1])


def leading_tokens(batches: Batches) -> Batches:
    """``token, doc_id, span``: runs of string starts with the same smallest gram; a span is start * 256 + further starts."""
    for batch in batches:
        for block in blocks(batch):
            data, at = text_buffers(block.column("text"))
            grams = string_hashes(data, GRAM)
            if len(data) < LENGTH:
                continue
            # The hash decides, then the place, so the leftmost of equal grams wins everywhere.
            least = (grams >> U64(PLACE_BITS) << U64(PLACE_BITS)) | np.arange(len(grams), dtype=U64)
            width, reach = 1, LENGTH - GRAM + 1
            while width * 2 <= reach:
                least = np.minimum(least[:-width], least[width:])
                width *= 2
            if reach > width:
                least = np.minimum(least[: width - reach], least[reach - width :])
            gram = (least & U64((1 << PLACE_BITS) - 1)).astype(np.int64)
            starts = np.arange(len(gram))
            text = np.searchsorted(at, starts, "right") - 1
            fits = starts + LENGTH <= at[text + 1]
            starts, gram, text = starts[fits], gram[fits], text[fits]
            if not len(starts):
                continue
            new = np.flatnonzero(np.concatenate([[True], (gram[1:] != gram[:-1]) | (text[1:] != text[:-1])]))
            more = np.diff(np.append(new, len(starts))) - 1
            ids = block.column("doc_id").cast(pa.int64()).take(pa.array(text[new]))
            spans = (starts[new] - at[text[new]]) * 256 + more
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams[gram[new]].view(np.int64)), ids, pa.array(spans)], ["token", "doc_id", "span"]
            )


def cut_suffixes(batches: Batches) -> Batches:
    """``token, doc_id, start, suffix``: the bytes of all strings that start in each span."""
    for batch in batches:
        for block in blocks(batch):
            rows: dict[str, list] = {"token": [], "doc_id": [], "start": [], "suffix": []}
            for doc_id, text, spans, tokens in zip(*(block.column(c) for c in ("doc_id", "text", "spans", "tokens")), strict=True):
                raw = text.as_buffer().to_pybytes()
                own, leading = spans.values.to_numpy(), tokens.values.to_numpy()
                fits = (own >> 8) + (own & 255) + LENGTH <= len(raw)
                own = own[fits]
                rows["token"].append(leading[fits])
                rows["doc_id"].append(np.full(len(own), doc_id.as_py()))
                rows["start"].append(own >> 8)
                rows["suffix"] += [raw[s >> 8 : (s >> 8) + (s & 255) + LENGTH] for s in own.tolist()]
            numbers = [pa.array(np.concatenate(rows[c])) for c in ("token", "doc_id", "start")]
            yield pa.RecordBatch.from_arrays([*numbers, pa.array(rows["suffix"], pa.binary())], list(rows))


def repeats_among(table: pa.Table) -> pa.RecordBatch:
    """``doc_id, start, stop``: the stretches covered by strings that also start earlier, among suffixes of some tokens."""
    ids, starts = table["doc_id"].to_numpy(), table["start"].to_numpy()
    order = np.lexsort((starts, ids))
    # Rows that repeat a document bring the same places again.
    order = order[np.append(True, (np.diff(ids[order]) != 0) | (np.diff(starts[order]) != 0))]
    ids, starts, tokens = ids[order], starts[order], table["token"].to_numpy()[order].view(U64)
    suffixes = table["suffix"].take(pa.array(order)).combine_chunks()
    sizes = suffix_sizes(suffixes)
    ends = np.cumsum(sizes - LENGTH + 1)
    prints = np.empty(ends[-1], U64)
    # Hashed in slices, so that a token with very many suffixes needs little more than its hashes.
    step = max(1, BLOCK_BYTES // int(sizes.max()))
    for low in range(0, len(sizes), step):
        data, at = text_buffers_of_bytes(suffixes.slice(low, step))
        count = np.diff(at) - LENGTH + 1
        begin = ends[low] - count[0]
        place = np.arange(count.sum()) + np.repeat(at[:-1] - np.cumsum(count) + count, count)
        prints[begin : begin + len(place)] = string_hashes(data, LENGTH)[place] ^ np.repeat(mix(tokens[low : low + step]), count)
    # Rows stand in the order of their places, and a stable sort keeps it among equal strings.
    ranked = np.argsort(prints, kind="stable")
    again = np.zeros(len(prints), bool)
    again[ranked[1:]] = prints[ranked[1:]] == prints[ranked[:-1]]
    found = np.flatnonzero(again)
    if not len(found):
        return pa.RecordBatch.from_pydict({c: pa.array([], pa.int64()) for c in ("doc_id", "start", "stop")})
    row = np.searchsorted(ends, found, "right")
    start = starts[row] + found - (ends - sizes + LENGTH - 1)[row]
    breaks = (np.diff(found) != 1) | (np.diff(row) != 0)
    first, last = np.append(True, breaks), np.append(breaks, True)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[row[first]]), pa.array(start[first]), pa.array(start[last] + LENGTH)],
        ["doc_id", "start", "stop"],
    )


def suffix_sizes(column: pa.Array) -> np.ndarray:
    """The number of bytes of each binary value."""
    return np.diff(text_buffers_of_bytes(column)[1])


def text_buffers_of_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column and where each value begins."""
    return text_buffers(column.cast(pa.large_binary()).view(pa.large_string()))


def sort_bucket(batches: Batches) -> Batches:
    """The repeated stretches of one bucket, whose rows come in the order of their tokens."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.nbytes for b in waiting) >= SORTED_BYTES:
            table = pa.Table.from_batches(waiting)
            tokens = table["token"].to_numpy()
            cut = int(np.searchsorted(tokens, tokens[-1]))
            if cut:
                yield repeats_among(table.slice(0, cut))
                waiting = table.slice(cut).combine_chunks().to_batches()
    if waiting and sum(map(len, waiting)):
        yield repeats_among(pa.Table.from_batches(waiting))


def cut_repeats(batches: Batches) -> Batches:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept``: each text without its repeated stretches."""
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
    for batch in batches:
        out: dict[str, list] = {name: [] for name in names}
        for doc_id, text, spans in zip(*(batch.column(c) for c in ("doc_id", "text", "repeats")), strict=True):
            raw = text.as_buffer().to_pybytes() if text.is_valid else b""
            at, removed, count, kept = 0, 0, 0, []
            for span in sorted((s["start"], s["stop"]) for s in spans.as_py() or ()):
                if span[0] > at or not count:
                    count += 1
                    kept.append(raw[at : span[0]])
                    at = span[0]
                removed += max(span[1] - at, 0)
                at = max(at, span[1])
            kept.append(raw[at:])
            rest = b"".join(kept)
            for name, value in zip(names, (doc_id.as_py(), len(raw), removed, count, hashlib.sha256(rest).hexdigest(), rest), strict=True):
                out[name].append(value)
        yield pa.RecordBatch.from_pydict(out, pa.schema(zip(names, (*[pa.int64()] * 4, pa.string(), pa.binary()), strict=True)))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` for every row of ``documents`` (``doc_id, text``).

    A byte is removed if a string of 100 bytes that covers it also starts earlier: in a document with
    a smaller ``doc_id`` or before it in the same one. NULL is an empty text. Rows that repeat a
    document, id and text, all get its result; an id must not stand for different texts. Rows
    without an id keep their whole text.
    """
    texts = documents.select("doc_id", "text").where("doc_id is not null")
    originals = texts.groupBy(F.sha2("text", 256)).agg(F.min("doc_id").alias("own_id")).select("own_id")
    tokens = texts.join(originals, F.col("doc_id") == F.col("own_id"), "left_semi").mapInArrow(
        leading_tokens, "token long, doc_id long, span long"
    )
    # A token occurs more than once if it has a neighbour among its own rows.
    own = Window.partitionBy("token").orderBy("doc_id")
    often = F.coalesce(F.lag("token").over(own), F.lead("token").over(own)).isNotNull()
    tied = tokens.withColumn("often", often).where("often").groupBy(F.col("doc_id").alias("tied_id"))
    tied = tied.agg(F.collect_set(F.struct("span", "token")).alias("tied"))
    suffixes = (
        texts.join(tied, F.col("doc_id") == F.col("tied_id"))
        .select("doc_id", "text", F.col("tied.span").alias("spans"), F.col("tied.token").alias("tokens"))
        .mapInArrow(cut_suffixes, "token long, doc_id long, start long, suffix binary")
    )
    buckets = suffixes.repartitionByRange("token").sortWithinPartitions("token")
    found = buckets.mapInArrow(sort_bucket, "doc_id long, start long, stop long")
    repeats = found.groupBy(F.col("doc_id").alias("own_id")).agg(F.collect_list(F.struct("start", "stop")).alias("repeats"))
    known = originals.join(repeats, "own_id", "left")
    n_bytes = F.octet_length("text").cast("long")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), n_bytes.alias("stop")))
    marked = texts.join(known, F.col("doc_id") == F.col("own_id"), "left").select(
        "doc_id", "text", F.when(F.col("own_id").isNull() & (n_bytes >= LENGTH), whole).otherwise(F.col("repeats")).alias("repeats")
    )
    others = documents.where("doc_id is null").select("doc_id", "text")
    return marked.unionByName(others, allowMissingColumns=True).mapInArrow(
        cut_repeats, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document once strings repeated from earlier ones are removed."""
    found = remove_repeats(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
