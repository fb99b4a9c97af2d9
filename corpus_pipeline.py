"""Training-corpus pipeline: from raw documents to batches of clean, distinct text.

``run(spark, folder)`` applies the stages in order to ``<folder>/documents.parquet``.
Every stage takes (spark, docs, folder) and works on all rows its predecessor
kept.  Its result is written before the next stage reads it, so a lost
executor costs only tasks of the current stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outcome_mart.llm import line_runs, packing, phrase_index, quality, simhash, storage
from outcome_mart.llm.bit_filters import without
from outcome_mart.llm.storage import stored


ROW, PLACE = "_pipeline_row", "_pipeline_place"


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs``, as read from Parquet, with a hash of each row's id and text.

    Documents may lack an id or share one, so decisions go by this hash; it
    is the same in every run and needs no stored copy of the texts.
    """
    return docs.withColumn(ROW, F.xxhash64("doc_id", "text", F.col("doc_id").isNull(), F.col("text").isNull()))


def _rejecting(docs: DataFrame, decide: Callable[[DataFrame], DataFrame], keep: str) -> DataFrame:
    """Rows of ``docs`` without those that ``decide`` rejects; it gets their hashes as ``doc_id``."""
    rows = _numbered(docs)
    decisions = decide(rows.withColumnsRenamed({"doc_id": "_given_id", ROW: "doc_id"}))
    rejected = stored(decisions.where(~F.expr(keep)).select(F.col("doc_id").alias(ROW)).distinct(), "rejected")
    return without(rows, rejected, ROW).select(*docs.columns)


def _without_repeats(docs: DataFrame) -> DataFrame:
    """``docs``, as read from Parquet, with one of the rows that repeat an id and text."""
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    rows = _numbered(docs.select("*", place.alias(PLACE)))
    first = rows.groupBy(ROW).agg(F.min(PLACE).alias("_first"), F.count("*").alias("_rows")).where("_rows > 1")
    others = rows.select(ROW, PLACE).join(first, ROW).where(F.col(PLACE) != F.col("_first")).select(PLACE)
    return without(rows, stored(others, "repeated-rows"), PLACE).select(*docs.columns)


def drop_poor_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a language model of trusted text finds as likely as trusted ones."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").withColumnRenamed("doc_id", "_given_id")

    def decide(rows: DataFrame) -> DataFrame:
        return quality.classify(rows, rows.select("doc_id", "_given_id").distinct().join(labels, "_given_id"))

    return _rejecting(docs, decide, "keep")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that many of them share; ``n_chars`` follows the text."""
    kept = line_runs.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))
    return kept.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near-duplicates; rows repeated under one id are a group too."""
    return _rejecting(_without_repeats(docs), lambda rows: simhash.near_duplicates(rows, shingle_words=4, max_distance=4), "doc_id = component_id")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no ten consecutive words with a benchmark item."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _rejecting(docs, lambda rows: phrase_index.find_phrases(phrase_index.build_index(rows), benchmark), "n_hit = 0")


def pack_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A batch of similar lengths for every piece of every document."""
    return packing.pack(packing.word_counts(docs))


STAGES = [
    ("quality classifier", drop_poor_text),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("packing", pack_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; returns the packed batches."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = len(storage.made)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-").lower())
        # All that this run stored but the stage's result has served its purpose.
        storage.release(spark, before, keep=storage.made[-1])
    return docs
