"""The operators of this subpackage applied to a folder of tables, ``query(spark, folder)``.

Each query reads whole tables from ``<folder>/<name>.parquet`` and returns one row per
document, page or query vector.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outcome_mart.llm import backoff, chat_trees, collocations, line_runs, neighbours, packing, personal_data, phrase_index, quality, simhash, urls, vector_codes


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _of_kind(kind: str):
    return lambda span: span.kind == kind


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat ten or more consecutive words of a benchmark item."""
    index = phrase_index.build_index(_table(spark, folder, "documents"))
    found = phrase_index.find_phrases(index, _table(spark, folder, "benchmark"), window=10, slop=2)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(F.col("items").cast("array<string>")), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "near_items",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints over four-word shingles differ in at most four bits."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=4, max_distance=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines of 20 characters or more that three or more documents share."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    kept = line_runs.drop_repeated_lines(documents, min_chars=20, min_docs=3)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether it is good enough to keep."""
    return quality.classify(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def length_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document, in pieces of at most 2,048 words, placed in a batch of similar lengths."""
    return packing.pack(packing.word_counts(_table(spark, folder, "documents")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every vector whose id is divisible by 100."""
    vectors = neighbours.usable(_table(spark, folder, "embeddings"))
    return neighbours.search(neighbours.build_index(vectors), vectors.where("vec_id % 100 = 0"), k=10)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's address."""
    model = urls.train(spark.createDataFrame(urls.LABELLED_URLS, "url string, label int"))
    allow, block = ["com/", "www.example.com/en/"], ["example.com/en/", "net/es/", "net/fr/"]
    return urls.judge(_table(spark, folder, "pages"), model, allow, block)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's score under a bigram model of all documents."""
    return backoff.score(_table(spark, folder, "documents"), order=2)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data, or words that disclose it."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    kinds = personal_data.KINDS
    base = F.filter("spans", lambda s: s.kind.isin(kinds))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)), ",")

    return found.select(
        "doc_id",
        *[F.size(F.filter("spans", _of_kind(kind))).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(written(base), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two to five words in the documents of every language."""
    return collocations.collocations(_table(spark, folder, "documents"), min_count=100, max_words=5, top=2000)


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """What a reader finds in the formatted text of every conversation: its turns, and the part to learn."""
    made = chat_trees.format_trees(chat_trees.reply_chains(conversations))
    read = made.select("*", chat_trees.read_turns("text").alias("turns"), F.array_join(chat_trees.read_learned("text", "learned"), "").alias("answers"))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        F.col("tree").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length("answers").cast("long").alias("loss_chars"),
        F.sha2("answers", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as sixteen codebook numbers, with the error that this leaves for it and for its label."""
    codes, books = vector_codes.compress(_table(spark, folder, "embeddings").select("vec_id", "embedding", "label"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    code = F.lower(F.array_join(F.transform("code", lambda c: F.lpad(F.hex(c), 2, "0")), ""))
    found = vector_codes.with_group_error(codes, "label", "label_error")
    return found.select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
