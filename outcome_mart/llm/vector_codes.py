"""Vectors as short codes: each part of a vector becomes the number of its nearest codebook entry.

Components are scaled to integers, so codes and codebooks are the same on
every machine and however the rows are dealt.  Parts and entries are padded
with zeros to a power of two and pass through an integer Walsh-Hadamard
transform, which keeps squared distances but for a constant factor and
gathers most of them in the first coefficients.  Adding up the squared
differences coefficient by coefficient, slow changes first, rules out most
entries early; the sums of the others are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from outcome_mart.llm.storage import stored

SCALE = 256
BLOCK = 8192


def walsh(size: int) -> np.ndarray:
    """The Walsh-Hadamard matrix of a power of two, rows by their number of sign changes."""
    matrix = np.ones((1, 1), np.int64)
    while len(matrix) < size:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix[np.argsort((matrix[:, 1:] != matrix[:, :-1]).sum(axis=1))]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts`` the nearest row of ``entries``, the first of equally near ones, and the squared distance."""
    size = 1 << max(0, parts.shape[1] - 1).bit_length()
    matrix = walsh(size)[:, : parts.shape[1]].T
    parts, entries = parts @ matrix, entries @ matrix
    # The entry with the nearest mean gives a first bound.
    sums = (parts[:, :1] - entries[:, 0]) ** 2
    bound = ((parts - entries[sums.argmin(axis=1)]) ** 2).sum(axis=1)
    row, entry = np.nonzero(sums <= bound[:, None])
    sums = sums[row, entry]
    for i in range(1, size):
        sums += (parts[row, i] - entries[entry, i]) ** 2
        left = sums <= bound[row]
        row, entry, sums = row[left], entry[left], sums[left]
    best = np.lexsort([entry, sums, row])
    best = best[np.searchsorted(row, np.arange(len(parts)))]
    return entry[best], sums[best] // size


def _blocks(batches: Iterator[pa.RecordBatch], n_parts: int, width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows with their vectors as integers of shape (row, part, position)."""
    for batch in batches:
        for at in range(0, len(batch), BLOCK):
            rows = batch.slice(at, BLOCK)
            yield rows, integers(rows["vector"], n_parts, width)


def integers(vectors: pa.Array, n_parts: int, width: int) -> np.ndarray:
    """``floor(256 x)`` of all components; sizes stop where 64 bits could not hold the distances."""
    lengths = np.asarray(vectors.value_lengths())
    flat = np.floor(np.asarray(vectors.flatten(), np.float64) * SCALE)
    limit = math.isqrt((1 << 60) // (2 * width) ** 3)
    out = np.zeros((len(vectors), n_parts * width), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.clip(flat, -limit, limit)
    return out.reshape(len(vectors), n_parts, width)


def _totals(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Sum and, in the last position, number of the parts nearest to each entry."""
    n_parts, n_entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((n_parts, n_entries, width + 1), np.int64)
        for _, parts in _blocks(batches, n_parts, width):
            for i in range(n_parts):
                entry, _ = nearest(parts[:, i], books[i])
                np.add.at(totals[i], entry, np.pad(parts[:, i], ((0, 0), (0, 1)), constant_values=1))
        slot = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(totals.ravel()[slot])], ["slot", "total"])

    # One row per position of the codebooks comes back.
    found = vectors.select("vector").mapInArrow(run, "slot long, total long").groupBy("slot").agg(F.sum("total").alias("total")).collect()
    totals = np.zeros((n_parts, n_entries, width + 1), np.int64)
    totals.ravel()[[r.slot for r in found]] = [r.total for r in found]
    return totals


def compress(vectors: DataFrame, n_parts: int = 16, n_entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Codes for ``vectors`` (vec_id, embedding, any more columns), and the codebooks behind them.

    Returns the rows without ``embedding`` and with ``code``, the entry
    numbers in part order, and ``error``, the squared distance between the
    scaled vector and its code, in place of columns of those names; and the
    codebooks by part, entry and position.  The codebooks start from the
    vectors of the least ids and move to the mean of their parts ``rounds`` times.

    Vectors that are null or hold null, infinite or undefined components are
    left out.  Shorter vectors count as ending in zeros.  Rows repeated under
    one id are coded each.  Without any vector there are no codebook entries.
    """
    fine = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    kept = vectors.where(fine).withColumn("vector", F.col("embedding").cast("array<double>"))
    first = kept.orderBy("vec_id", "vector").select("vector").limit(n_entries).collect()
    longest = kept.agg(F.max(F.size("vector"))).first()[0] or 1
    width = -(-longest // n_parts)
    start = integers(pa.array([r.vector for r in first], pa.list_(pa.float64())), n_parts, width)
    books = np.ascontiguousarray(start.transpose(1, 0, 2))
    for _ in range(rounds if first else 0):
        totals = _totals(kept, books)
        used = totals[:, :, -1] > 0
        books[used] = totals[used][:, :-1] // totals[used][:, -1:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, parts in _blocks(batches, n_parts, width):
            found = [nearest(parts[:, i], books[i]) for i in range(n_parts)]
            code = pa.FixedSizeListArray.from_arrays(pa.array(np.stack([f[0] for f in found], axis=1).ravel().astype(np.int32)), n_parts)
            error = pa.array(np.sum([f[1] for f in found], axis=0))
            columns = [rows[c] for c in rows.schema.names if c != "vector"]
            yield pa.RecordBatch.from_arrays([*columns, code.cast(pa.list_(pa.int32())), error], [*rows.schema.names[:-1], "code", "error"])

    others = kept.drop("embedding", "code", "error", "vector")
    schema = T.StructType([*others.schema.fields, T.StructField("code", T.ArrayType(T.IntegerType())), T.StructField("error", T.LongType())])
    return stored(kept.select(*others.columns, "vector").mapInArrow(run, schema), "vector-codes"), books


def with_group_error(codes: DataFrame, group: str, name: str) -> DataFrame:
    """Add ``name``, the error summed over all rows with the same ``group``; nulls are one group."""
    total = codes.groupBy(F.col(group).alias("_group")).agg(F.sum("error").alias(name))
    return codes.join(total, codes[group].eqNullSafe(total["_group"])).drop("_group")
