"""Approximate nearest neighbours by counting collisions on random lines.

Every vector is projected on ``LINES`` random lines, and each line keeps its
values as a sorted array.  A search opens a window around the query's value
on every line and counts for each vector the windows it falls into.  Vectors
with at least ``COLLISIONS`` hits are verified by their true distance.  The
windows widen step by step - the hash buckets are never stored, only their
width changes - until no vector nearer than the k-th best found so far is
likely to have been missed.

The index is a table of shards, each with the sorted arrays of some
thousands of vectors.  Queries meet all shards in blocks of bounded size;
every shard answers with its k nearest, and the nearest of those win.  A task
remembers how near its earlier shards came, so that the windows in later ones
stay narrow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outcome_mart.llm.storage import stored

LINES = 32
COLLISIONS = 19
#: A vector within a distance d lands in a window of half-width REACH * d on
#: about 80 % of the lines, and so in 19 of 32 windows in over 99 % of cases.
REACH = 1.3
GROWTH = 1.4
BLOCK = 2048
SHARD = "ids binary, vectors binary, orders binary, projected binary"


def _lines(dimensions: int) -> np.ndarray:
    return np.random.default_rng(7).standard_normal((dimensions, LINES))


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors that can be compared.

    Vectors that are null, all zero, or hold a null or non-finite component
    take no part.  Vectors of different lengths are never near each other.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists("embedding", lambda x: x != 0))


def _by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of every batch, those of each vector length by themselves."""
    for batch in batches:
        lengths = pc.list_value_length(batch["embedding"])
        for length in pc.unique(lengths):
            rows = batch.filter(pc.equal(lengths, length))
            yield rows["vec_id"].to_numpy(), rows["embedding"].flatten().to_numpy().reshape(len(rows), -1)


def _packed(*arrays: np.ndarray) -> list[pa.Array]:
    return [pa.array([np.ascontiguousarray(x).tobytes()]) for x in arrays]


def build_index(vectors: DataFrame) -> DataFrame:
    """Stored shards of sorted projections of all ``usable`` vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, points in _by_length(batches):
            values = (points @ _lines(points.shape[1])).T
            orders = np.argsort(values, axis=1, kind="stable")
            parts = _packed(ids, points, orders.astype(np.int32), np.take_along_axis(values, orders, axis=1))
            yield pa.RecordBatch.from_arrays(parts, ["ids", "vectors", "orders", "projected"])

    return stored(vectors.mapInArrow(run, SHARD), "neighbour-index")


def _nearest(ids, points, orders, projected, query_id: int, query: np.ndarray, k: int, known: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids and distances of the k nearest in one shard, nearest first; ties go to smaller ids.

    The query already has k vectors within the distance ``known``, so the
    windows need not widen beyond it.
    """
    n = len(ids)
    centre = query @ _lines_of(len(query))
    hits, distances = np.zeros(n, np.int64), np.full(n, np.inf)
    left = right = np.array([np.searchsorted(row, c) for row, c in zip(projected, centre)])
    # The first window takes in about a tenth of a typical line.
    half = min((projected[:, -1] - projected[:, 0]).mean() / 20, REACH * known) or 1.0
    while True:
        wider_left = np.array([np.searchsorted(row, c - half, "left") for row, c in zip(projected, centre)])
        wider_right = np.array([np.searchsorted(row, c + half, "right") for row, c in zip(projected, centre)])
        fresh = [order[a:b] for order, a, b in zip(orders, wider_left, left)] + [order[a:b] for order, a, b in zip(orders, right, wider_right)]
        hits += np.bincount(np.concatenate(fresh), minlength=n)
        left, right = wider_left, wider_right
        verify = np.flatnonzero((hits >= COLLISIONS) & np.isinf(distances) & (ids != query_id))
        distances[verify] = np.sqrt(((points[verify] - query) ** 2).sum(axis=1))
        everything = (right - left).min() == n
        kth = np.partition(distances, k - 1)[k - 1] if n >= k else np.inf
        if everything or half >= REACH * min(kth, known):
            best = np.flatnonzero(distances <= kth) if np.isfinite(kth) else np.flatnonzero(np.isfinite(distances))
            best = best[np.lexsort((ids[best], distances[best]))][:k]
            return ids[best], distances[best]
        half *= GROWTH


_known_lines: dict[int, np.ndarray] = {}


def _lines_of(dimensions: int) -> np.ndarray:
    if dimensions not in _known_lines:
        _known_lines[dimensions] = _lines(dimensions)
    return _known_lines[dimensions]


def _blocks(queries: DataFrame) -> DataFrame:
    """Stored blocks of about ``BLOCK`` queries each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, points in _by_length(batches):
            yield pa.RecordBatch.from_arrays(_packed(ids, points), ["query_ids", "queries"])

    parts = queries.count() // BLOCK + 1
    return stored(queries.repartition(parts).mapInArrow(run, "query_ids binary, queries binary"), "neighbour-queries")


def search(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k nearest indexed vectors of every query, the query's own id left out.

    ``queries`` are ``usable`` rows.  Returns ``query_id``, ``rank`` (from
    1), ``vec_id`` and ``score``, the Euclidean distance; fewer rows where
    the index holds fewer vectors of the query's length.  A repeated id is
    indexed as often as it occurs; queries should have ids of their own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The k best distances that this task has met so far, for every query of a block.
        met: dict[bytes, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                points = np.frombuffer(row["vectors"], np.float64).reshape(len(ids), -1)
                block = np.frombuffer(row["queries"], np.float64).reshape(len(query_ids), -1)
                if points.shape[1] != block.shape[1]:
                    continue
                orders = np.frombuffer(row["orders"], np.int32).reshape(LINES, -1)
                projected = np.frombuffer(row["projected"], np.float64).reshape(LINES, -1)
                best = met.setdefault(row["query_ids"], np.full((len(query_ids), k), np.inf))
                for at, (query_id, query) in enumerate(zip(query_ids, block)):
                    near, distances = _nearest(ids, points, orders, projected, query_id, query, k, best[at].max())
                    best[at] = np.sort(np.append(best[at], distances))[:k]
                    columns = pa.array(np.full(len(near), query_id)), pa.array(near), pa.array(distances)
                    yield pa.RecordBatch.from_arrays(list(columns), ["query_id", "vec_id", "score"])

    # Every block of queries meets every shard; neither side passes through the driver.
    found = index.crossJoin(_blocks(queries)).mapInArrow(run, "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
