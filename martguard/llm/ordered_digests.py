"""SHA-256 digests of many texts in order, without ever holding the texts of a group together."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def ordered_digests(rows: DataFrame, keys: list[str], order: str, text: str, separator: str, name: str = "digest") -> DataFrame:
    """``keys`` and the digest of each group's ``text`` values, joined by ``separator`` in the order of ``order``.

    ``keys`` are integers without NULLs. The texts of a group stream through one digest, so memory does not
    grow with their number or size.
    """
    between = separator.encode()

    def batch_of(done: list[tuple]) -> pa.RecordBatch:
        columns = [[row[k] for row in done] for k in range(len(keys) + 1)]
        kinds = [pa.int64()] * len(keys) + [pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [*keys, name])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            if not len(batch):
                continue
            own = np.stack([batch.column(k).to_numpy() for k in keys])
            starts = np.concatenate([[0], np.flatnonzero((np.diff(own) != 0).any(axis=0)) + 1, [len(batch)]]).tolist()
            done = []
            for key, i, j in zip(own[:, starts[:-1]].T.tolist(), starts[:-1], starts[1:], strict=True):
                joined = separator.join(batch.column(text).slice(i, j - i).to_pylist()).encode()
                if key == current:
                    state.update(between + joined)
                    continue
                if state is not None:
                    done.append((*current, state.hexdigest()))
                current, state = key, hashlib.sha256(joined)
            yield batch_of(done)
        if state is not None:
            yield batch_of([(*current, state.hexdigest())])

    placed = rows.select(*(rows[k].cast("long").alias(k) for k in keys), order, text).repartition(*keys).sortWithinPartitions(*keys, order)
    return placed.select(*keys, text).mapInArrow(digest, ", ".join([*(f"{k} long" for k in keys), f"{name} string"]))
