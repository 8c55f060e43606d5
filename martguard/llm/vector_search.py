"""Nearest neighbours by balanced posting lists.

A bounded sample is halved again and again at the median, which gives clusters of equal size. Their
centroids stay in memory as a graph: each is linked to the centroids around it, and a search
walks along the links from a few well spread ones. Every vector is posted to its nearest centroid
and, near a boundary, to the next ones as well. A query reads the nearest lists whose distance is
within a ratio of the nearest one's. Long lists, and lists with many queries, are split over
several tasks.

A table of n vectors has about the square root of n lists, and a query reads four times the square root
of their number, so the share of the table that it reads falls as the table grows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martguard.llm.scratch import Scratch
from martguard.session import read_table

NEIGHBOURS = 5
#: Vectors that the centroids are fitted on: at most, at least, and for each centroid.
SAMPLE_VECTORS = 262_144
LEAST_SAMPLE = 16_384
VECTORS_PER_CENTROID = 16
REPLICAS = 4
BOUNDARY_RATIO = 1.15
SEARCH_RATIO = 2.0
#: A query reads ``READ_FACTOR`` times the square root of the number of lists, and at least ``LEAST_READ``.
#: The ratio never rules out the first ``ALWAYS_READ``, so that small tables are searched whole.
READ_FACTOR = 4
LEAST_READ = 64
ALWAYS_READ = 8
#: Links of a centroid, centroids whose links a walk follows at once, and the fewest that it keeps in view.
LINKS = 16
STEPS = 4
LEAST_VIEW = 16
#: Vectors or queries of a list in one task.
PART_ROWS = 20_000


def unit(table: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, in double precision."""
    table = table.astype(np.float64)
    table = table / np.abs(table).max(axis=1, keepdims=True)
    return table / np.sqrt(np.einsum("ij,ij->i", table, table))[:, None]


def vectors_of(column: pa.Array) -> np.ndarray:
    """A list column without NULLs, all of one length, as a table."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def balanced_centroids(sample: np.ndarray, lists: int) -> np.ndarray:
    """Centres of about ``lists`` equally large groups, each halved at the median between two far points."""
    groups = [np.arange(len(sample))]
    while len(groups) < lists and len(groups[0]) > 1:
        halves = []
        for group in groups:
            rows = sample[group]
            a = rows[np.argmin(rows @ rows.mean(axis=0))]
            b = rows[np.argmin(rows @ a)]
            for _ in range(4):
                side = np.argsort(rows @ (b - a), kind="stable")
                a, b = rows[side[: len(side) // 2]].mean(axis=0), rows[side[len(side) // 2 :]].mean(axis=0)
            halves += [group[side[: len(side) // 2]], group[side[len(side) // 2 :]]]
        groups = [g for g in halves if len(g)]
    centres = np.array([sample[g].mean(axis=0) for g in groups])
    # Opposite vectors can cancel out; one of them is then the centre.
    lost = np.abs(centres).max(axis=1, keepdims=True) < 1e-12
    return unit(np.where(lost, sample[[g[0] for g in groups]], centres))


class CentroidGraph:
    """Centroids, each linked to its nearest others."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids.astype(np.float32)
        links = min(LINKS, len(centroids))
        blocks = np.array_split(self.centroids, math.ceil(len(centroids) / 1024))
        self.links = np.concatenate([np.argpartition(-(b @ self.centroids.T), links - 1, axis=1)[:, :links] for b in blocks])
        # Halving keeps near centroids together, so evenly spaced ones are spread over all of them.
        self.entries = np.arange(0, len(centroids), max(1, int(math.sqrt(len(centroids)) / READ_FACTOR)))

    def nearest(self, points: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``count`` nearest centroids found for each point, nearest first, and their distances.

        Each point keeps the nearest centroids found so far in view and follows the links of those
        not yet visited, until all in view are. Places without a centroid have an infinite distance.
        """
        points, view = points.astype(np.float32), max(count, LEAST_VIEW)
        size = max(view, len(self.entries))
        near, far = np.zeros((len(points), size), np.int64), np.full((len(points), size), np.inf, np.float32)
        near[:, : len(self.entries)] = self.entries
        far[:, : len(self.entries)] = 1 - points @ self.centroids[self.entries].T
        near, far = nearest_columns(view, far, near, far)
        waits = np.isfinite(far)
        found = np.zeros((len(points), len(self.centroids)), np.int16)
        found[:, self.entries] = 1
        live = np.arange(len(points))
        while len(live):
            distance = np.where(waits[live], far[live], np.inf)
            live, distance = live[waits[live].any(axis=1)], distance[waits[live].any(axis=1)]
            row = live[:, None]
            chosen = np.argpartition(distance, STEPS - 1, axis=1)[:, :STEPS]
            waits[row, chosen] = False
            reached = self.links[near[row, chosen]].reshape(len(live), STEPS * self.links.shape[1])
            # Where several links lead to one new centroid, the one written last counts.
            place = np.arange(1, reached.shape[1] + 1, dtype=np.int16)
            new = found[row, reached] == 0
            found[row, reached] = place
            new &= found[row, reached] == place
            distance = np.full(reached.shape, np.inf, np.float32)
            distance[new] = 1 - np.einsum("ij,ij->i", points[live[np.nonzero(new)[0]]], self.centroids[reached[new]])
            columns = [np.concatenate(pair, axis=1) for pair in ((near[live], reached), (far[live], distance), (waits[live], new))]
            near[live], far[live], waits[live] = nearest_columns(view, columns[1], *columns)
        order = np.argsort(far, axis=1, kind="stable")[:, :count]
        return np.take_along_axis(near, order, axis=1), np.take_along_axis(far, order, axis=1)


def nearest_columns(count: int, far: np.ndarray, *tables: np.ndarray) -> list[np.ndarray]:
    """The ``count`` columns of each row in which ``far`` is smallest, of every table."""
    kept = np.argpartition(far, count - 1, axis=1)[:, :count]
    return [np.take_along_axis(table, kept, axis=1) for table in tables]


def assign(
    batches: Iterator[pa.RecordBatch], graph: CentroidGraph, always: int, count: int, ratio: float
) -> Iterator[pa.RecordBatch]:
    """Each vector with its ``always`` nearest lists, and up to ``count`` within ``ratio`` of the nearest one's distance."""
    first = np.arange(count) < always
    for batch in batches:
        for start in range(0, len(batch), 512):
            part = batch.slice(start, 512)
            lists, distance = graph.nearest(unit(vectors_of(part.column("embedding"))), count)
            row, place = np.nonzero(np.isfinite(distance) & ((distance <= ratio * np.maximum(distance[:, :1], 1e-6)) | first))
            yield part.take(pa.array(row)).append_column("list", pa.array(lists[row, place], pa.int32()))


def best_in_list(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest vectors of a list for each query, by exact cosine; ties go to the smaller id."""
    out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
    if len(queries) and len(vectors):
        ids = vectors["vec_id"].to_numpy()
        table = unit(vectors_of(vectors["embedding"]))
        query_ids, points = queries["vec_id"].to_numpy(), unit(vectors_of(queries["embedding"]))
        for start in range(0, len(points), 256):
            rough = points[start : start + 256] @ table.T
            for row, near in enumerate(rough, start):
                near[ids == query_ids[row]] = -np.inf
                least = np.partition(near, -k)[-k] if len(near) > k else -2.0
                chosen = np.flatnonzero(near >= max(least - 1e-9, -2.0))
                exact = np.einsum("ij,j->i", table[chosen], points[row])
                order = np.lexsort((ids[chosen], -exact))[:k]
                out["query_id"] += [query_ids[row]] * len(order)
                out["vec_id"] += ids[chosen][order].tolist()
                out["score"] += exact[order].tolist()
    return pa.table(out, pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))


def usable(vectors: DataFrame) -> DataFrame:
    """Vectors of the usual length with only finite components, not all zero."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    length = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size("embedding") == (length.n if length else 0))


def nearest(spark: SparkSession, vectors: DataFrame, is_query: F.Column, k: int = NEIGHBOURS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest vectors found for each row where ``is_query`` holds.

    ``vectors`` has ``vec_id, embedding``. A query is not its own neighbour. NULL, zero
    and non-finite vectors take no part; no usable vector gives an empty result. Of different vectors with
    one id the smallest, component by component, counts. Only the ``k + 1`` smallest
    ids of equal vectors can be among the nearest, so others are not searched, but are queries.
    """
    scratch = Scratch(spark, "vector_search")
    good = usable(vectors.select("vec_id", "embedding")).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    copies = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    searched = scratch.keep(good.withColumn("copy", copies).where(F.col("copy") <= k + 1).drop("copy"))
    count = searched.count()
    lists = min(max(1, math.isqrt(count)), SAMPLE_VECTORS // VECTORS_PER_CENTROID)
    share = min(1.0, max(LEAST_SAMPLE, lists * VECTORS_PER_CENTROID) / max(count, 1))
    sample = searched.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000_000)) < int(share * 1_000_000_000))
    rows = sample.orderBy("vec_id").select("embedding").toArrow()
    if not len(rows):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    graph = CentroidGraph(balanced_centroids(unit(vectors_of(rows["embedding"])), lists))
    shared, reads = spark.sparkContext.broadcast(graph), max(LEAST_READ, math.ceil(READ_FACTOR * math.sqrt(len(graph.centroids))))
    schema = f"vec_id long, embedding {searched.schema['embedding'].dataType.simpleString()}, list int"
    posted = scratch.keep(searched.mapInArrow(lambda rows: assign(rows, shared.value, 1, REPLICAS, BOUNDARY_RATIO), schema))
    queries = good.where(is_query)
    asked = scratch.keep(queries.mapInArrow(lambda rows: assign(rows, shared.value, ALWAYS_READ, reads, SEARCH_RATIO), schema))

    def parts(table: DataFrame, name: str) -> DataFrame:
        return table.groupBy("list").agg(F.ceil(F.count("*") / PART_ROWS).alias(name))

    sizes = parts(posted, "of_vectors").join(parts(asked, "of_queries"), "list")
    own, other = F.pmod(F.xxhash64("vec_id"), "of_vectors"), F.pmod(F.xxhash64("vec_id"), "of_queries")
    left = asked.join(sizes, "list").select(
        "list", "vec_id", "embedding", other.alias("q"), F.explode(F.expr("sequence(0, of_vectors - 1)")).alias("v")
    )
    right = posted.join(sizes, "list").select(
        "list", "vec_id", "embedding", own.alias("v"), F.explode(F.expr("sequence(0, of_queries - 1)")).alias("q")
    )
    key = ["list", "q", "v"]
    found = (
        left.groupBy(*key)
        .cogroup(right.groupBy(*key))
        .applyInArrow(lambda a, b: best_in_list(a, b, k), "query_id long, vec_id long, score double")
    )
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return once.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The nearest neighbours of every fiftieth embedding."""
    return nearest(spark, read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0)
