"""Words and word shingles of whole Arrow text columns, as NumPy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. UTF-8 never uses those bytes inside a character, so
words can be found on the encoded text, for a block of documents at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
SEPARATOR = np.zeros(256, bool)
SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BASE = 0x9E3779B97F4A7C15
U64 = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=U64) * U64(BASE))


@lru_cache(maxsize=2)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, from 0 on."""
    both = []
    for factor in (BASE, pow(BASE, -1, 1 << 64)):
        steps = np.full(size, factor, U64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after another, and where each begins; NULL is empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, ends, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def blocks(batch: pa.RecordBatch, text: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text, so that working memory is bounded."""
    column = batch.column(text)
    _, at = text_buffers(column)
    start = 0
    while start < len(column):
        stop = max(start + 1, int(np.searchsorted(at, at[start] + limit, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


class Words:
    """All words of a block of texts.

    ``starts`` and ``ends`` are byte positions in ``data``; the words of text i
    are those from ``first[i]`` to ``first[i + 1]``.
    """

    @classmethod
    def of(cls, column: pa.Array, lower: bool = False) -> Words:
        """The words of a text column, with A-Z in lower case if asked for."""
        data, at = text_buffers(column)
        return cls(LOWER[data] if lower else data, at)

    def __init__(self, data: np.ndarray, at: np.ndarray):
        self.data, self.at = data, at
        inside = ~SEPARATOR[self.data]
        begin, end = inside.copy(), inside.copy()
        begin[1:] &= ~inside[:-1]
        end[:-1] &= ~inside[1:]
        filled = self.at[:-1] < self.at[1:]
        heads, tails = self.at[:-1][filled], self.at[1:][filled] - 1
        begin[heads] = inside[heads]
        end[tails] = inside[tails]
        self.starts, self.ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
        self.first = np.searchsorted(self.starts, self.at)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        size = len(self.data) + 1
        up, down = powers(max(BLOCK_BYTES * 2, 1 << size.bit_length()))
        sums = np.zeros(size, U64)
        np.add.accumulate(BYTE_CODES[self.data] * up[: size - 1], out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * down[self.starts])


def shingles(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words in each text, and where each text's begin.

    A text with fewer words, but at least one, has its whole sequence as its only shingle.
    """
    words = np.diff(first)
    count = np.where(words >= n, words - n + 1, np.minimum(words, 1))
    at = np.concatenate([[0], np.cumsum(count)])
    padded = np.concatenate([hashes, np.zeros(n, U64)])
    place = np.arange(at[-1]) + np.repeat(first[:-1] - at[:-1], count)
    out = padded[place]
    short = np.repeat(np.where(words < n, words, n), count)
    for k in range(1, n):
        step = padded[place + k]
        step[short <= k] = 0
        out = mix(out * U64(BASE) + step + U64(k))
    return out, at
