"""Text quality by the perplexity of an n-gram model of trusted documents.

``train`` counts the word n-grams of trusted documents and turns them into
an interpolated modified Kneser-Ney model: each order discounts its counts,
and a context hands the mass it saved to the next lower order, whose counts
are the numbers of different words seen before each n-gram.  Counting and
the joins of n-grams with their contexts are DataFrame operations, sharded
by the n-gram's words.

All trusted documents count.  Every task holds the tables of the lower
orders and the most frequent n-grams of the highest one, whose number is
bounded, and scores documents where they are.  The other n-grams stay a
DataFrame; documents that may contain some are joined with it, and a filter
of fixed size tells which.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from outcome_mart.llm.bit_filters import bit_filter, may_be_in, passes
from outcome_mart.llm.storage import brief_shuffles, stored
from outcome_mart.llm.words import NOT_BLANK_CASED, chained, hash_words, slices, split_words

SLICE_BYTES = 8 << 20
#: Logarithm of the bits that tell which n-grams are not held: 32 MB in every Python worker.
FILTER_BITS = 28
#: N-grams that are not held are joined in this many parts, one after the other, so that one part's shuffle is on disk.
JOINED_PARTS = 4
START = np.uint64(1)  # stands for what is before a document's first word


class Model(NamedTuple):
    """Sorted hash tables that every task holds."""

    grams: list[tuple[np.ndarray, np.ndarray]]  # by order: discounted probabilities; for the highest order, discounted counts
    contexts: list[tuple[np.ndarray, np.ndarray]]  # by order: the mass each context passes down
    totals: tuple[np.ndarray, np.ndarray]  # how often each context of the highest order occurs
    floor: float  # probability of a word never seen, before contexts scale it
    others: np.ndarray  # filter of the n-grams that are not held


def _columns(texts: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Word hashes ``order - 1`` back, ..., 1 back and here, for every word; and the first word of each text."""
    words = split_words(texts, NOT_BLANK_CASED)
    here = hash_words(words)
    back, shifted = [here], here
    begins = words.first[:-1][np.diff(words.first) > 0]
    for _ in range(order - 1):
        shifted = np.roll(shifted, 1)
        shifted[begins] = START
        back.insert(0, shifted)
    return back, words.first


def _ngrams(docs: DataFrame, order: int) -> DataFrame:
    """Columns ``w1`` .. ``w<order>`` (word hashes) and ``n``, the count in the trusted texts."""
    names = [f"w{i + 1}" for i in range(order)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in _columns(part["text"], order)[0]], names)

    rows = docs.select(F.col("text").cast("binary")).mapInArrow(run, ", ".join(f"{n} bigint" for n in names))
    return rows.groupBy(*names).agg(F.count("*").alias("n"))


def _discounted(counts: DataFrame) -> Column:
    """What each count in ``n`` keeps."""
    seen = counts.agg(*[F.count(F.when(F.col("n") == i, 1)).alias(f"n{i}") for i in range(1, 5)]).first()
    n1, n2, n3, n4 = (max(x, 1) for x in seen)
    y = n1 / (n1 + 2 * n2)
    discounts = [min(max(k - (k + 1) * y * b / a, 0.1), k - 0.1) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    return F.col("n") - F.when(F.col("n") == 1, discounts[0]).when(F.col("n") == 2, discounts[1]).otherwise(discounts[2])


def _hashed(rows: DataFrame) -> DataFrame:
    """``key``, the hash of all word columns, and the last column as ``value``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [np.asarray(c).view(np.uint64) for c in batch.columns[:-1]]
            hashes = words[0] if words else np.zeros(len(batch), np.uint64)
            for word in words[1:]:
                hashes = chained(hashes, word)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), batch.columns[-1]], ["key", "value"])

    return rows.withColumn("value", F.col("value").cast("float")).mapInArrow(run, "key long, value float")


def _table(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word columns in ascending order, with their values."""
    with brief_shuffles(rows.sparkSession):
        columns = _hashed(rows).toArrow()
    hashes = np.asarray(columns["key"]).view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], np.asarray(columns["value"])[order]


def _least_held(counts: DataFrame, max_held: int) -> int:
    """The least count that at most ``max_held`` n-grams reach."""
    sizes = counts.groupBy("n").agg(F.count("*").alias("rows")).orderBy(F.desc("n")).collect()
    held = 0
    for n, rows in sizes:
        held += rows
        if held > max_held:
            return n + 1
    return 1


def train(trusted: DataFrame, order: int = 2, max_held: int = 1 << 22) -> tuple[Model, DataFrame | None]:
    """Model of the word n-grams in all of ``trusted`` (text), and the n-grams too many to hold.

    At most ``max_held`` n-grams of the highest order are in the model.  The
    others are rows of ``key`` and ``value``, the hash and discounted count;
    None if there are none.  Null and empty texts add nothing.
    """
    words = [f"w{i + 1}" for i in range(order)]
    counts = stored(_ngrams(trusted, order), "trusted-ngrams")
    value, least = _discounted(counts), _least_held(counts, max_held)
    contexts = counts.groupBy(*words[:-1]).agg(F.sum("n").alias("total"), F.sum(F.col("n") - value).alias("saved")).where("total > 0")
    contexts = stored(contexts, "trusted-contexts")
    grams = [_table(counts.where(F.col("n") >= least).select(*words, value.alias("value")))]
    masses = [_table(contexts.select(*words[:-1], (F.col("saved") / F.col("total")).alias("value")))]
    totals = _table(contexts.select(*words[:-1], F.col("total").alias("value")))
    others = _hashed(counts.where(F.col("n") < least).select(*words, value.alias("value"))) if least > 1 else None
    while words := words[1:]:
        counts = counts.groupBy(*words).agg(F.count("*").alias("n"))
        value, context = _discounted(counts), words[:-1]
        sums = counts.groupBy(*context).agg(F.sum("n").alias("total"), F.sum(F.col("n") - value).alias("saved")).where("total > 0")
        shares = counts.join(sums, context) if context else counts.crossJoin(sums)  # sums of no context: one row
        grams.insert(0, _table(shares.select(*words, (value / F.col("total")).alias("value"))))
        masses.insert(0, _table(sums.select(*context, (F.col("saved") / F.col("total")).alias("value"))))
    bits = np.zeros(0, np.uint64) if others is None else bit_filter(others, FILTER_BITS)
    return Model(grams, masses, totals, 1.0 / (len(grams[0][0]) + 1), bits), others


def _looked_up(table: tuple[np.ndarray, np.ndarray], hashes: np.ndarray, missing: float) -> np.ndarray:
    keys, values = table
    if not len(keys):
        return np.full(len(hashes), missing, np.float32)
    at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    return np.where(keys[at] == hashes, values[at], np.float32(missing))


class Scored(NamedTuple):
    """The words of some texts: their chances by the n-grams held, and which may have a higher one."""

    chance: np.ndarray
    first: np.ndarray  # the first word of each text
    open: np.ndarray  # words whose n-gram may be among those not held
    key: np.ndarray  # hash of that n-gram
    total: np.ndarray  # how often its context occurs


def chances(model: Model, texts: pa.Array) -> Scored:
    """Every word's probability after the words before it."""
    back, first = _columns(texts, len(model.grams))
    chance = np.full(len(back[-1]), model.floor, np.float32)
    for order in range(1, len(back) + 1):
        before = back[-order:-1]
        context = before[0] if before else np.zeros(len(chance), np.uint64)
        for word in before[1:]:
            context = chained(context, word)
        # A context never seen passes everything down.
        chance *= _looked_up(model.contexts[order - 1], context, 1.0)
        key = chained(context, back[-1]) if before else back[-1]
        found = _looked_up(model.grams[order - 1], key, 0.0)
        if order == len(back):
            total = _looked_up(model.totals, context, 0.0)
            found = found / np.maximum(total, 1)
        chance += found
    unsure = np.flatnonzero((found == 0) & (total > 0) & passes(model.others, key)) if len(model.others) else np.zeros(0, np.int64)
    return Scored(chance, first, unsure, key[unsure].view(np.int64), total[unsure])


def score(docs: DataFrame, model: Model, others: DataFrame | None = None) -> DataFrame:
    """``docs`` without ``text``, with ``log_perplexity`` and ``least_perplexity``, both null for texts without words.

    The first is the mean negative log-probability of a word.  The second
    is two standard errors lower: what the text's length leaves beyond
    doubt, so that a few rare words do not condemn a short text.

    ``model`` and ``others`` are what ``train`` returns.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("log_perplexity", "least_perplexity").withColumn("_row", F.monotonically_increasing_id())
    names = [c for c in kept.columns if c != "text"]
    added = "_words long, _sum double, _squares double, _open array<struct<key: bigint, chance: float, total: float>>"
    schema = StructType([kept.schema[c] for c in names] + StructType.fromDDL(added).fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            found = chances(shared.value, part["text"])
            logs = np.log(found.chance)
            sums, squares = (np.diff(np.append(0.0, np.cumsum(x, dtype=np.float64))[found.first]) for x in (logs, logs * logs))
            asked = pa.StructArray.from_arrays([pa.array(x) for x in (found.key, found.chance[found.open], found.total)], ["key", "chance", "total"])
            asked = pa.ListArray.from_arrays(pa.array(np.searchsorted(found.open, found.first), pa.int32()), asked)
            columns = [part[c] for c in names] + [pa.array(np.diff(found.first)), pa.array(sums), pa.array(squares), asked]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    scored = stored(kept.mapInArrow(run, schema), "word-chances")
    shared.destroy()  # the stored rows no longer need the model, which every machine has on disk
    total, squares = F.col("_sum"), F.col("_squares")
    if others is not None:
        before, more = F.ln("chance"), F.log1p(F.col("value") / (F.col("total") * F.col("chance")))
        parts = []
        for part in range(JOINED_PARTS):
            here = F.pmod("key", F.lit(JOINED_PARTS)) == part
            asked = scored.select("_row", F.inline("_open")).where(here).join(others.where(here), "key")
            sums = asked.groupBy("_row").agg(F.sum(more).alias("_more"), F.sum(more * (2 * before + more)).alias("_more_squares"))
            parts.append(stored(sums, "chance-gains"))
        gains = reduce(DataFrame.unionAll, parts).groupBy("_row").agg(*[F.sum(c).alias(c) for c in ("_more", "_more_squares")])
        scored = scored.drop("_open").join(gains, "_row", "left")
        total, squares = total + F.coalesce("_more", F.lit(0.0)), squares + F.coalesce("_more_squares", F.lit(0.0))
    words = F.when(F.col("_words") > 0, F.col("_words"))
    scored = scored.withColumn("log_perplexity", -total / words).withColumn("_squares", squares)
    # One word more, as far off as any: a single word has no spread of its own.
    mean = F.col("log_perplexity")
    error = F.sqrt((F.greatest(F.col("_squares") / words - mean * mean, F.lit(0.0)) + mean * mean / words) / words)
    least = F.when(words.isNotNull(), mean - 2 * error).alias("least_perplexity")
    return scored.select(*[c for c in names if c != "_row"], "log_perplexity", least)


def classify(docs: DataFrame, labels: DataFrame, quantile: float = 0.995, max_held: int = 1 << 22) -> DataFrame:
    """Scores and verdict for every row of ``docs`` (doc_id, text, lang).

    ``labels`` (doc_id, quality, toxic) names the trusted documents: quality
    1 and not toxic.  One half of them trains the model.  The other half
    sets the limits: for each language, the ``quantile`` of their
    ``least_perplexity``, or that of all languages together where the
    language has no trusted documents.

    Returns ``doc_id``, ``lang``, ``log_perplexity``, ``least_perplexity``,
    ``limit`` and ``keep``.  Texts without words are not kept.  Without
    trusted documents there is no limit, and every text with words is kept.
    """
    trusted = labels.where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id").distinct()
    trains = F.pmod(F.xxhash64(F.lit("fold"), "doc_id"), F.lit(2)) == 0
    # The filter keeps the texts of other documents out of the join's shuffle.
    learnt, hashed = trusted.where(trains), F.xxhash64("doc_id")
    texts = docs.select("doc_id", "text").where(may_be_in(learnt.select(hashed.alias("key")))(hashed))
    model, others = train(texts.join(learnt, "doc_id", "left_semi"), max_held=max_held)
    # The text is scored as one binary column and left behind.
    texts = docs.select("doc_id", "lang", F.col("text").cast("binary").alias("text"))
    scored = stored(score(texts, model, others), "perplexities")
    measured = scored.join(trusted.where(~trains), "doc_id", "left_semi").where("least_perplexity is not null")
    limit = F.percentile("least_perplexity", F.lit(quantile))
    everywhere = measured.agg(limit).first()[0]
    limits = measured.groupBy("lang").agg(limit.alias("limit"))
    # One row per language; rows without a language get the common limit.
    judged = scored.join(limits, "lang", "left").withColumn(
        "limit", F.coalesce("limit", F.lit(float("inf") if everywhere is None else everywhere))
    )
    keep = F.coalesce(F.col("least_perplexity") <= F.col("limit"), F.lit(False))
    return judged.select("doc_id", "lang", "log_perplexity", "least_perplexity", "limit", keep.alias("keep"))
