"""Benchmark decontamination with a positional inverted index.

``build_index`` turns the corpus into index segments.  A segment holds the
complete inverted index of a few megabytes of whole documents: its distinct
terms, and for each term the ascending word positions where it occurs.
Documents never cross segments, so a search reads each segment by itself and
moves no postings between machines.

``find_phrases`` looks up the phrases of a test set.  Starting from the
rarest term of each phrase, it intersects the position lists, each shifted
by the term's place in the phrase.  What is left are exact matches, or,
with ``slop``, places where every term lies within that many words of its
place.  The test set is searched in blocks of bounded size.

A phrase is every run of ``window`` words of a test item; an item with
fewer words is one phrase.  Words are runs of ASCII letters and digits and
of all non-ASCII characters, with A-Z lower-cased.  Null or empty texts have
no words: such documents match nothing, and such items are never found.
Rows are taken as they are, so repeated documents are each reported.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outcome_mart.llm.storage import new_path
from outcome_mart.llm.words import LETTERS_AND_DIGITS, hash_words, runs, slices, split_words

SEGMENT_BYTES = 4 << 20
BLOCK_WORDS = 200_000
NO_ID = np.iinfo(np.int64).min

SEGMENT = "segment string, doc_ids array<bigint>, first_word binary, terms binary, term_start binary, positions binary"
MATCH = (
    "segment string, row int, doc_id bigint, n_words bigint, items array<bigint>, near_items array<bigint>, "
    "spans array<struct<start: bigint, stop: bigint>>"
)


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in slices(batches, "text", SEGMENT_BYTES):
        words = split_words(docs["text"], LETTERS_AND_DIGITS)
        hashes = hash_words(words)
        positions = np.argsort(hashes, kind="stable")
        terms, term_start = np.unique(hashes[positions], return_index=True)
        lists = words.first, terms, np.append(term_start, len(positions)), positions.astype(np.int32)
        columns = [pa.array([uuid.uuid4().hex]), pa.array([docs["doc_id"].to_pylist()], pa.list_(pa.int64()))]
        columns += [pa.array([x.tobytes()], pa.binary()) for x in lists]
        yield pa.RecordBatch.from_arrays(columns, ["segment", "doc_ids", "first_word", "terms", "term_start", "positions"])


def build_index(docs: DataFrame) -> DataFrame:
    """Index segments of ``docs`` (doc_id, text), stored in the shared folder."""
    spark = docs.sparkSession
    path = new_path(spark, "phrase-index")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    # Small row groups: a reader holds one at a time.
    texts.mapInArrow(_segments, SEGMENT).write.option("parquet.block.size", 32 << 20).parquet(path)
    return spark.read.schema(SEGMENT).parquet(path)


class Phrases(NamedTuple):
    terms: np.ndarray  # one row per phrase, padded with zeros
    length: np.ndarray
    item: np.ndarray


def _phrases(items: list[tuple[int | None, str | None]], window: int) -> Phrases:
    words = split_words(pa.array([text for _, text in items], pa.string()), LETTERS_AND_DIGITS)
    hashes = np.append(hash_words(words), np.zeros(window, np.uint64))
    sizes = np.diff(words.first)
    count = np.where(sizes > 0, np.maximum(sizes - window + 1, 1), 0)
    owner = np.repeat(np.arange(len(items)), count)
    begin = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + words.first[owner]
    length = np.minimum(sizes[owner], window)
    place = np.arange(window)
    terms = np.where(place < length[:, None], hashes[begin[:, None] + place], np.uint64(0))
    ids = np.array([NO_ID if i is None else i for i, _ in items], np.int64)
    return Phrases(terms, length, ids[owner])


def _blocks(items: DataFrame, window: int) -> Iterator[Phrases]:
    """Phrases of the test items, in blocks of about ``BLOCK_WORDS`` words."""
    block, size = [], 0
    for row in items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).toLocalIterator():
        block.append(tuple(row))
        size += len(row[1] or "") // 4
        if size >= BLOCK_WORDS:
            yield _phrases(block, window)
            block, size = [], 0
    yield _phrases(block, window)


def _intersect(terms, term_start, positions, first_word, phrases: Phrases, slop: int):
    """Phrases found in one segment: index of the phrase, its first word, and whether the match is exact."""
    real = np.arange(phrases.terms.shape[1]) < phrases.length[:, None]
    at = np.minimum(np.searchsorted(terms, phrases.terms), max(len(terms) - 1, 0))
    known = np.flatnonzero(((terms[at] == phrases.terms) | ~real).all(axis=1)) if len(terms) else np.empty(0, np.int64)
    at, length = at[known], phrases.length[known]
    sizes = np.where(real[known], np.diff(term_start)[at] if len(terms) else 0, len(positions) + 1)
    rarest_first = np.argsort(sizes, axis=1, kind="stable")

    rows = np.arange(len(known))
    place = rarest_first[:, 0]
    count = sizes[rows, place]
    phrase = np.repeat(rows, count)
    listed = np.arange(len(phrase)) - np.repeat(np.cumsum(count) - count, count) + term_start[at[rows, place]][phrase]
    begin = positions[listed].astype(np.int64) - place[phrase]
    document = np.searchsorted(first_word, begin, side="right")
    whole = (begin >= 0) & (begin + length[phrase] <= first_word[np.minimum(document, len(first_word) - 1)])
    phrase, begin = phrase[whole], begin[whole]
    exact = np.ones(len(phrase), bool)

    # One sorted array of (term, position) serves all lists.
    postings = np.repeat(np.arange(len(terms)) << 32, np.diff(term_start)) + positions
    postings = np.append(postings, np.iinfo(np.int64).max)
    for step in range(1, phrases.terms.shape[1]):
        place = rarest_first[phrase, step]
        wanted = (at[phrase, place] << 32) + begin + place
        padding = place >= length[phrase]
        near = padding | (postings[np.searchsorted(postings, wanted - slop)] <= wanted + slop)
        exact &= padding | (postings[np.searchsorted(postings, wanted)] == wanted)
        phrase, begin, exact = phrase[near], begin[near], exact[near]
    return known[phrase], begin, exact


def _search(broadcast, slop: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases: Phrases = broadcast.value
        for batch in batches:
            for segment in batch.to_pylist():
                first, start = (np.frombuffer(segment[c], np.int64) for c in ("first_word", "term_start"))
                terms, positions = np.frombuffer(segment["terms"], np.uint64), np.frombuffer(segment["positions"], np.int32)
                phrase, begin, exact = _intersect(terms, start, positions, first, phrases, slop)
                cover = np.zeros(first[-1] + 2, np.int32)
                np.add.at(cover, begin[exact], 1)
                np.add.at(cover, begin[exact] + phrases.length[phrase[exact]], -1)
                # An end at a document's edge must not hide a start there, so runs are cut at the edges.
                hit = runs(np.cumsum(cover) > 0, first)
                n = len(segment["doc_ids"])
                items, near, spans = [set() for _ in range(n)], [set() for _ in range(n)], [[] for _ in range(n)]
                document = np.searchsorted(first, begin, side="right") - 1
                for d, item, is_exact in zip(document.tolist(), phrases.item[phrase].tolist(), exact.tolist()):
                    if item != NO_ID:
                        (items if is_exact else near)[d].add(item)
                for a, b in zip(*(x.tolist() for x in hit)):
                    d = int(np.searchsorted(first, a, side="right")) - 1
                    spans[d].append({"start": a - int(first[d]), "stop": b - int(first[d])})
                yield pa.RecordBatch.from_pydict(
                    {
                        "segment": [segment["segment"]] * n,
                        "row": pa.array(range(n), pa.int32()),
                        "doc_id": pa.array(segment["doc_ids"], pa.int64()),
                        "n_words": np.diff(first),
                        "items": pa.array([sorted(x) for x in items], pa.list_(pa.int64())),
                        "near_items": pa.array([sorted(x - y) for x, y in zip(near, items)], pa.list_(pa.int64())),
                        "spans": pa.array(spans, pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))),
                    }
                )

    return search


def find_phrases(index: DataFrame, items: DataFrame, window: int = 10, slop: int = 0) -> DataFrame:
    """Search the phrases of ``items`` (item_id, text) in every document of the index.

    Returns one row per document: ``doc_id``, ``n_words``, ``items`` (ids of
    items with an exact phrase in it), ``near_items`` (ids found only within
    ``slop``), ``spans`` (word ranges of exact phrases, sorted by start) and
    ``n_hit`` (words inside those ranges).  An item without an id marks the
    words it shares but is not listed.
    """
    spark: SparkSession = index.sparkSession
    passes = [index.mapInArrow(_search(spark.sparkContext.broadcast(p), slop), MATCH) for p in _blocks(items, window)]
    found = reduce(DataFrame.unionAll, passes).groupBy("segment", "row", "doc_id", "n_words")
    merged = found.agg(
        *[F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("items", "near_items", "spans")]
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("reach")),
        lambda seen, span: F.struct(
            (seen.n + F.greatest(span.stop - F.greatest(span.start, seen.reach), F.lit(0))).alias("n"),
            F.greatest(seen.reach, span.stop).alias("reach"),
        ),
        lambda seen: seen.n,
    )
    return merged.select(
        "doc_id", "n_words", "items", F.array_except("near_items", "items").alias("near_items"), "spans", covered.alias("n_hit")
    )
