"""Stupid-backoff language-model scores from n-gram counts over the whole corpus.

The count tables are partitioned by n-gram hash.  Documents are held in
blocks; every block sends each partition the sorted hashes of its distinct
n-grams with their counts, as arrays.  The partition adds them up and
answers with the totals in the same order.  A block then scores its
documents from the totals of its own n-grams.  Within a partition a hash is
sent as six bytes; about one n-gram in 10^8 shares its count with another.

A word's score is the count of the longest n-gram that ends in it over the
count of that n-gram's context; each order given up on the way costs a
factor ``ALPHA``.  An n-gram counts as known from two occurrences, since the
only one would be the one being scored.  A single word's score is its share
of all words.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outcome_mart.llm.storage import new_path
from outcome_mart.llm.words import NOT_BLANK, chained, hash_words, slices, split_words

ALPHA = 0.4
BLOCK_BYTES = 16 << 20
#: Distinct n-grams that one partition of the count tables receives, repeats between blocks included.
PARTITION = 3_000_000
BLOCK = (
    "block string, doc_ids array<bigint>, first_word binary, vocabulary binary, "
    "words binary, words_high binary, n_words bigint"
)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["block", "doc_ids", "first_word", "vocabulary", "words", "words_high", "n_words"]
    for docs in slices(batches, "text", BLOCK_BYTES):
        words = split_words(docs["text"], NOT_BLANK)
        vocabulary, numbers, counts = np.unique(hash_words(words), return_inverse=True, return_counts=True)
        # Frequent words get small numbers, which compress well.
        common = np.argsort(-counts, kind="stable")
        rank = np.empty_like(common)
        rank[common] = np.arange(len(common))
        numbers = rank[numbers]
        # Apart, the high halves are nearly all zero.
        arrays = words.first, vocabulary[common], numbers.astype(np.uint16), (numbers >> 16).astype(np.uint16)
        columns = [pa.array([uuid.uuid4().hex]), pa.array([docs["doc_id"].to_pylist()], pa.list_(pa.int64()))]
        columns += [pa.array([x.tobytes()], pa.binary()) for x in arrays] + [pa.array([len(numbers)])]
        yield pa.RecordBatch.from_arrays(columns, names)


def _distinct_ngrams(block: dict, order: int) -> tuple[np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]:
    """Sorted distinct hashes of a block's n-grams; for each order, the place of the n-gram that ends at each word.

    An n-gram that would begin before its document has the place of the
    single word.  Also returns the counts, and each word's number in its document.
    """
    first = np.frombuffer(block["first_word"], np.int64)
    low, high = np.frombuffer(block["words"], np.uint16), np.frombuffer(block["words_high"], np.uint16)
    words = np.frombuffer(block["vocabulary"], np.uint64)[low + (high.astype(np.int64) << 16)]
    number = np.arange(len(words)) - np.repeat(first[:-1], np.diff(first))
    hashes, longest = [words], words
    for n in range(2, order + 1):
        # The hash of an n-gram is that of its first n - 1 words, one word back, chained with the last.
        longest = chained(np.roll(longest, 1), words)
        hashes.append(np.where(number >= n - 1, longest, words))
    distinct, places = np.unique(np.concatenate(hashes), return_inverse=True)
    places = places.reshape(order, -1)
    real = [places[n][number >= n] for n in range(order)]
    return distinct, list(places), np.bincount(np.concatenate(real), minlength=len(distinct)), number


def _sent(distinct: np.ndarray, partitions: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each partition's hashes begin in the sorted array, and what is sent of each: its place in the partition, in six bytes."""
    edges = np.array([p * (1 << 64) // partitions for p in range(partitions)], np.uint64)
    cuts = np.append(np.searchsorted(distinct, edges), len(distinct))
    place = distinct - np.repeat(edges, np.diff(cuts))
    place >>= np.uint64(max(((1 << 64) // partitions).bit_length() - 48, 0))
    return cuts, place.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]


def _received(sent: bytes) -> np.ndarray:
    place = np.zeros((len(sent) // 6, 8), np.uint8)
    place[:, :6] = np.frombuffer(sent, np.uint8).reshape(-1, 6)
    return place.view("<u8").ravel()


def _asks(order: int, partitions: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                distinct, _, counts, _ = _distinct_ngrams(block, order)
                cuts, places = _sent(distinct, partitions)
                full = np.flatnonzero(np.diff(cuts))
                parts = [[x[cuts[p] : cuts[p + 1]].tobytes() for p in full] for x in (places, counts.astype(np.uint32))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(full, pa.int64()), pa.array([block["block"]] * len(full)), *[pa.array(x, pa.binary()) for x in parts]],
                    ["part", "block", "ngrams", "counts"],
                )

    return run


def _answers(asked: pa.Table) -> pa.Table:
    """Add up one partition's counts and answer every block in its own order."""
    ngrams = [_received(x.as_py()) for x in asked["ngrams"]]
    counts = np.concatenate([np.frombuffer(x.as_py(), np.uint32) for x in asked["counts"]])
    _, places = np.unique(np.concatenate(ngrams), return_inverse=True)
    totals = np.bincount(places, weights=counts)[places].astype(np.float32)
    ends = np.cumsum([len(x) for x in ngrams])
    parts = [totals[end - len(x) : end].tobytes() for x, end in zip(ngrams, ends)]
    return pa.table({"block": asked["block"], "part": asked["part"], "totals": pa.array(parts, pa.binary())})


def _scores(order: int, all_words: int):
    def run(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        (block,) = blocks.to_pylist()
        _, places, _, number = _distinct_ngrams(block, order)
        parts = sorted(zip(answers["part"].to_pylist(), answers["totals"].to_pylist()))
        totals = np.frombuffer(b"".join(x for _, x in parts), np.float32).astype(np.float64)
        counts = [totals[p] for p in places] if len(totals) else [np.empty(0)] * order
        score = counts[0] / max(all_words, 1)
        for n in range(1, order):
            known = (number >= n) & (counts[n] >= 2)
            score = np.where(known, counts[n] / np.roll(counts[n - 1], 1), np.where(number >= n, ALPHA, 1.0) * score)
        first = np.frombuffer(block["first_word"], np.int64)
        sums = np.diff(np.append(0.0, np.cumsum(np.log(score)))[first])
        return pa.table(
            {"doc_id": pa.array(block["doc_ids"], pa.int64()), "n_words": pa.array(np.diff(first)), "log_score": pa.array(sums)}
        )

    return run


def score(docs: DataFrame, order: int = 2) -> DataFrame:
    """``doc_id``, ``n_words`` and ``log_score`` for every row of ``docs`` (doc_id, text).

    ``log_score`` is the sum of the natural logarithms of the words' scores,
    0 for null and empty texts.  Words are runs of anything but ASCII white
    space, with A-Z lower-cased.  Repeated rows count as often as they come.
    """
    spark = docs.sparkSession
    path = new_path(spark, "word-blocks")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    texts.mapInArrow(_blocks, BLOCK).write.options(**{"parquet.block.size": 32 << 20, "compression": "zstd"}).parquet(path)
    blocks = spark.read.schema(BLOCK).parquet(path)
    all_words = blocks.agg(F.sum("n_words")).first()[0] or 0
    partitions = math.ceil(all_words * order / PARTITION) or 1

    asked = blocks.mapInArrow(_asks(order, partitions), "part bigint, block string, ngrams binary, counts binary")
    answered = asked.groupBy("part").applyInArrow(_answers, "block string, part bigint, totals binary")
    pairs = blocks.groupBy("block").cogroup(answered.groupBy("block"))
    return pairs.applyInArrow(_scores(order, all_words), "doc_id bigint, n_words bigint, log_score double")
