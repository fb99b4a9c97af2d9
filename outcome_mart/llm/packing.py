"""Batches of texts of similar length, with as little padding as possible.

Texts are dealt into length buckets, and every batch pads its texts to its
bucket's length.  The bucket lengths are optimal for the corpus: dynamic
programming over the histogram of all lengths minimises the total padding.
The histogram has at most ``max_length`` entries, whatever the corpus holds.
Within a bucket, texts fill batches up to a budget of padded tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outcome_mart.llm.storage import stored
from outcome_mart.llm.words import NOT_BLANK, slices, split_words

SLICE_BYTES = 8 << 20
#: Texts numbered by one task.
NUMBERED = 100_000


def word_counts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``n_tokens``, the words between white space, for every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            sizes = np.diff(split_words(part["text"], NOT_BLANK).first)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(sizes, pa.int64())], ["doc_id", "n_tokens"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.mapInArrow(run, "doc_id bigint, n_tokens bigint")


def bucket_lengths(lengths: list[int], counts: list[int], buckets: int) -> list[int]:
    """Ascending bucket lengths that minimise padding, for ``counts`` texts of each of the ascending ``lengths``."""
    if not lengths:
        return []
    top, below = np.array(lengths, float), np.append(0, np.cumsum(counts)).astype(float)
    # padded[i, j]: tokens of one bucket that holds the lengths i .. j.
    padded = np.where(np.tri(len(top), dtype=bool).T, (below[1:] - below[:-1, None]) * top, np.inf)
    best, cuts = padded[0], []
    for _ in range(min(buckets, len(top)) - 1):
        # Either as before, or the last bucket begins at i and the earlier ones end at i - 1.
        options = np.append(0.0, best[:-1])[:, None] + padded
        cuts.append(options.argmin(axis=0))
        best = options.min(axis=0)
    ends, last = [], len(top) - 1
    for cut in reversed(cuts):
        ends.append(lengths[last])
        last = int(cut[last]) - 1
        if last < 0:
            return ends[::-1]
    return [lengths[last], *ends[::-1]]


def pack(sizes: DataFrame, max_length: int = 2048, buckets: int = 16, batch_tokens: int = 65536) -> DataFrame:
    """Assign every text of ``sizes`` (doc_id, n_tokens) to a batch.

    A text longer than ``max_length`` is cut into pieces of that length and
    a rest.  Returns one row per piece: ``doc_id``, ``piece`` (from 0),
    ``n_tokens``, ``bucket_length`` (what it is padded to) and ``batch``
    (from 0 within the bucket).  A batch's texts times its bucket length
    stay within ``batch_tokens``.  Texts without tokens, or with a null
    count, need no place: their row has no bucket and no batch.
    """
    total = F.greatest(F.coalesce(F.col("n_tokens"), F.lit(0)), F.lit(0)).cast("long")
    last = F.greatest(F.ceil(total / max_length).cast("long") - 1, F.lit(0))
    pieces = sizes.select("doc_id", total.alias("total"), F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("piece"))
    length = F.least(F.col("total") - F.col("piece") * max_length, F.lit(max_length)).cast("long")
    pieces = stored(pieces.select("doc_id", "piece", length.alias("n_tokens")), "pieces")

    histogram = pieces.where("n_tokens > 0").groupBy("n_tokens").count().orderBy("n_tokens").collect()
    ends = bucket_lengths([r[0] for r in histogram], [r[1] for r in histogram], buckets)
    bucket = F.element_at(F.filter(F.array(*[F.lit(e).cast("long") for e in ends] or [F.lit(0)]), lambda e: e >= F.col("n_tokens")), 1)
    parts = sum(r[1] for r in histogram) // NUMBERED + 1
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts))
    placed = pieces.where("n_tokens > 0").select("*", bucket.alias("bucket_length"), part.alias("part"))

    # A bucket may hold most texts, so each part is numbered by itself, after those before it.
    sizes_of_parts = placed.groupBy("bucket_length", "part").count()
    earlier = Window.partitionBy("bucket_length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes_of_parts.select("bucket_length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("bucket_length", "part").orderBy("doc_id", "piece"))
    numbered = placed.withColumn("number", within - 1).join(offsets, ["bucket_length", "part"])
    texts_a_batch = F.greatest(F.floor(F.lit(batch_tokens) / F.col("bucket_length")), F.lit(1))
    batch = F.floor((F.col("before") + F.col("number")) / texts_a_batch).cast("long")
    columns = ["doc_id", "piece", "n_tokens", "bucket_length"]
    empty = pieces.where("n_tokens = 0").select("doc_id", "piece", "n_tokens", *[F.lit(None).cast("long").alias(c) for c in ("bucket_length", "batch")])
    return numbered.select(*columns, batch.alias("batch")).unionAll(empty)
