"""Removal of lines that many documents repeat, with levelled sorted runs.

A run is a stored table of line hashes, sorted by hash, with the number of
documents that hold the line and the greatest id among them.  Every batch
of documents adds a run of its own at level 0.  A level that has gathered
``FANOUT`` runs is compacted into one run of the next level, so a hash is
rewritten once per level and a corpus of many batches keeps few runs.

A line survives unless the merged runs show it in ``min_docs`` documents or
more and its own document is not the greatest that holds it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outcome_mart.llm.storage import stored

FANOUT = 2
BATCHES = 4
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BLANK = " \t\n\x0b\x0c\r"
KEY = ["high", "low"]


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per line whose key has ``min_chars`` characters: document, line number, 128-bit hash of the key.

    The key is the line without white space at its ends and with A-Z
    lower-cased.  ``text_hash`` tells rows apart that share a ``doc_id``.
    """
    lines = F.split(F.translate("text", UPPER, UPPER.lower()), "\n", -1)
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(lines).alias("line", "key"))
    keys = rows.withColumn("key", F.trim("key", F.lit(BLANK))).where(F.length("key") >= min_chars)
    # Two hashes with different seeds: one alone would meet collisions in a very large corpus.
    return keys.select("doc_id", "text_hash", "line", F.xxhash64("key").alias("high"), F.xxhash64(F.lit(1), "key").alias("low"))


class LineRuns:
    """Sorted runs by level; level 0 holds the newest batches."""

    def __init__(self) -> None:
        self.levels: list[list[DataFrame]] = [[]]

    def add(self, lines: DataFrame) -> None:
        """Add the run of one batch; no document may span batches."""
        holders = lines.select(*KEY, "doc_id").distinct()
        run = holders.groupBy(*KEY).agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))
        self._store(run, 0)

    def _store(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        runs = self.levels[level]
        runs.append(stored(run.sortWithinPartitions(*KEY), f"line-run-{level}"))
        if len(runs) == FANOUT:
            self.levels[level] = []
            self._store(_merged(runs), level + 1)

    def merged(self) -> DataFrame:
        """One row per line hash over all runs."""
        return _merged([run for level in self.levels for run in level])


def _merged(runs: list[DataFrame]) -> DataFrame:
    if len(runs) == 1:
        return runs[0]
    return reduce(DataFrame.unionAll, runs).groupBy(*KEY).agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))


def _batches(lines: DataFrame) -> list[DataFrame]:
    """Parts of about equal size, with all rows of a ``doc_id`` in one."""
    number = F.pmod(F.xxhash64("doc_id"), F.lit(BATCHES))
    return [lines.where(number == i) for i in range(BATCHES)]


def _without(lines: Column, dropped: Column) -> Column:
    """``lines`` without the numbers in the sorted array ``dropped``: the stretches between them, put together."""
    edges = F.concat(F.array(F.lit(-1)), dropped, F.array(F.size(lines)))
    stretches = F.zip_with(
        F.slice(edges, 1, F.size(edges) - 1), F.slice(edges, 2, F.size(edges) - 1), lambda a, b: F.slice(lines, a + 2, b - a - 1)
    )
    return F.flatten(stretches)


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` (doc_id, text, any more columns) with repeated lines taken out of ``text``.

    Adds ``n_lines`` (lines before) and ``n_dropped``, in place of columns of
    those names.  A null or empty text
    is one empty line and comes back empty; a text that loses all its lines
    does too.  A line that one document repeats stays in it as often as it
    was.  Rows without a ``doc_id`` count as one document and, as they have
    no order, lose lines that a document with an id also holds.
    """
    lines = stored(line_hashes(docs, min_chars), "line-hashes")
    runs = LineRuns()
    for batch in _batches(lines):
        runs.add(batch)
    repeated = runs.merged().where(F.col("n_docs") >= min_docs)
    dropped = (
        lines.join(repeated, KEY)
        .where(~F.col("doc_id").eqNullSafe(F.col("last_doc")))
        .groupBy("doc_id", "text_hash")
        .agg(F.array_sort(F.collect_set("line")).alias("_dropped"))
    )
    dropped = stored(dropped, "dropped-lines").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "_dropped")
    same = docs["doc_id"].eqNullSafe(dropped["_id"]) & (F.xxhash64(docs["text"]) == dropped["_hash"])
    text = F.coalesce(docs["text"], F.lit(""))
    split = F.split(text, "\n", -1)
    gone = dropped["_dropped"]
    kept = F.when(gone.isNull(), text).otherwise(F.array_join(_without(split, gone), "\n"))
    joined = docs.join(dropped, same, "left")
    return joined.select(
        *[kept.alias(c) if c == "text" else docs[c] for c in docs.columns if c not in ("n_lines", "n_dropped")],
        F.size(split).cast("long").alias("n_lines"),
        F.coalesce(F.size(gone), F.lit(0)).cast("long").alias("n_dropped"),
    )
