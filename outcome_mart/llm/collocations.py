"""Collocations: phrases whose words stand together more often than chance.

Every task turns the texts it reads into shards, and each shard into an
FM-index over word numbers.  The index keeps the shard's words in two suffix
orders, one reading forwards and one backwards.  A phrase is an interval of
both; adding a word before or after it narrows them (``extended``), which
yields every phrase up to ``max_words`` words with its count.  Spark adds up
the counts of all shards.

Most phrases are rare, and a phrase is never more frequent than a part of it.
So three passes first count hashes of words, pairs and triples, and the
frequent ones become bit filters of fixed size.  The shards leave out what a
filter rules out.  A hash that passes by accident costs a few rows
more; the counts that decide are those of the phrases themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outcome_mart.llm.bit_filters import bit_filter, passes
from outcome_mart.llm.storage import stored
from outcome_mart.llm.words import SPACE, Words, chained, fold_table, hash_words, runs, slices

#: Characters that no phrase crosses; they fold to the last one.
STOPS = b".,;:!?\r\v\f\n"
FOLD = bytes(STOPS[-1] if b in STOPS else folded for b, folded in enumerate(fold_table(b" \t")))
SHARD_BYTES = 4 << 20
#: Words hashed at a time, and rows sent to Spark at a time.
BLOCK = 1 << 16
#: Rows of phrases that a task adds up before it sends them.
HELD_ROWS = 1 << 19


class Shard(NamedTuple):
    """The words of some texts in order."""

    words: Words
    key: np.ndarray  # hash of language and word
    joined: np.ndarray  # whether the next word follows in the same piece of text
    lang: np.ndarray  # number of the word's language in ``langs``
    langs: pa.Array


class Suffixes(NamedTuple):
    """A word sequence sorted by what follows each place, up to a fixed number of words."""

    place: np.ndarray
    before: np.ndarray  # the word before each place
    back: np.ndarray  # the row of the place one word earlier


def read_shard(batch: pa.RecordBatch) -> Shard:
    """Words of ``text`` with A-Z lower-cased; blanks between words become one space each."""
    texts = pc.replace_substring_regex(pc.fill_null(batch["text"].cast(pa.large_string()), ""), "[ \t]+", " ").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = data[offsets[0] : offsets[-1]].to_pybytes() if offsets[-1] > offsets[0] else b""
    folded = np.frombuffer(raw.translate(FOLD) + bytes([SPACE] * 8), np.uint8)
    edges = offsets - offsets[0]
    inside = (folded != SPACE) & (folded != STOPS[-1])
    start, stop = runs(inside[: len(raw) + 1], edges)
    words = Words(folded, start, stop, np.searchsorted(start, edges))
    joined = np.zeros(len(start), bool)
    joined[:-1] = (start[1:] - stop[:-1] == 1) & (folded[stop[:-1]] == SPACE)
    last = words.first[1:] - 1
    joined[last[last >= 0]] = False
    langs = batch["lang"].cast(pa.string()).dictionary_encode()
    lang = np.repeat(np.asarray(langs.indices), np.diff(words.first))
    seeds = np.array([hash_of(name) for name in langs.dictionary.to_pylist()], np.uint64)
    key = np.empty(len(start), np.uint64)
    for at in range(0, len(start), BLOCK):
        part = slice(at, at + BLOCK)
        key[part] = chained(seeds[lang[part]], hash_words(words._replace(start=start[part], stop=stop[part])))
    return Shard(words, key, joined, lang, langs.dictionary)


def hash_of(name: str) -> int:
    """The hash of one word."""
    data = np.frombuffer(name.encode() + bytes(8), np.uint8)
    end = np.array([len(data) - 8])
    return int(hash_words(Words(data, np.array([0]), end, end))[0])


def suffixes(text: np.ndarray, depth: int) -> Suffixes:
    """Sort the places of ``text``, which ends with 0, by the next ``depth`` words."""
    padded = np.concatenate([text, np.zeros(depth, text.dtype)])
    place = np.lexsort([padded[i : i + len(text)] for i in reversed(range(depth))])
    before = text[place - 1]
    back = np.empty_like(place)
    back[np.argsort(before, kind="stable")] = np.arange(len(place))
    return Suffixes(place, before, back)


def extended(near: Suffixes, near_row: np.ndarray, far_row: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, ...]:
    """Every phrase with one more word on the side of ``near``: first rows in both orders, and counts.

    ``near`` is the forward order to add words before phrases, and the
    backward order to add words after them.
    """
    begin = np.cumsum(count) - count
    phrase = np.repeat(np.arange(len(count)), count)
    rows = near_row[phrase] + np.arange(len(phrase)) - begin[phrase]
    word = near.before[rows]
    by_word = np.lexsort([word, phrase])
    phrase, word = phrase[by_word], word[by_word]
    new = np.flatnonzero(np.concatenate([[True], (phrase[1:] != phrase[:-1]) | (word[1:] != word[:-1])])) if len(word) else by_word
    smaller = new - begin[phrase[new]]
    found = near.back[rows[by_word[new]]], far_row[phrase[new]] + smaller, np.diff(np.append(new, len(word)))
    within = word[new] != 0
    return tuple(x[within] for x in found)


def phrases(text: np.ndarray, max_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(words, first place, count) of all phrases of 2 to ``max_words`` words in ``text``.

    ``text`` holds word numbers from 1 on; 0 stands between its pieces and at its end.
    """
    forward, backward = suffixes(text, max_words), suffixes(np.append(text[-2::-1], 0), max_words)
    word, count = np.unique(text, return_counts=True)
    row = np.cumsum(count) - count
    row, count = row[word > 0], count[word > 0]
    ahead, behind = row, row
    for size in range(2, max_words + 1):
        if size % 2 == 0:
            ahead, behind, count = extended(forward, ahead, behind, count)
        else:
            behind, ahead, count = extended(backward, behind, ahead, count)
        yield size, forward.place[ahead], count


def _cut(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pa.Array:
    """The pieces of UTF-8 ``data`` from each start to its stop."""
    ends = np.append(0, np.cumsum(stop - start))
    at = np.repeat(start - ends[:-1], stop - start) + np.arange(ends[-1])
    return pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(ends), pa.py_buffer(data[at])).cast(pa.string())


def _filter(hashed: DataFrame, min_count: int) -> np.ndarray:
    """Bits of the keys counted ``min_count`` times or more."""
    return bit_filter(hashed.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def _candidates(shard: Shard, filters: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Where phrases that pass the filters start, by their number of words, and the hashes of phrases one word longer whose parts all pass."""
    at, keys, passed = np.arange(len(shard.key)), shard.key, []
    for bits in filters:
        frequent = passes(bits, keys)
        at, keys = at[frequent], keys[frequent]
        passed.append(at)
        starts = np.zeros(len(shard.key) + 1, bool)
        starts[at] = True
        longer = shard.joined[at] & starts[at + 1]
        at = at[longer]
        keys = chained(keys[longer], shard.key[at + len(passed)])
    return passed, keys


def _hashes(keys: np.ndarray) -> pa.RecordBatch:
    key, n = np.unique(keys, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], ["key", "n"])


def _phrase_rows(shard: Shard, filters: list[np.ndarray], max_words: int) -> Iterator[pa.RecordBatch]:
    """Counts of all phrases whose parts pass the filters; the empty phrase counts all words."""
    data, start, stop, _ = shard.words

    def rows(first: np.ndarray, size: int, count: np.ndarray) -> pa.RecordBatch:
        text = _cut(data, start[first], stop[first + size - 1]) if size else pa.array([""] * len(first), pa.string())
        return pa.RecordBatch.from_arrays([shard.langs.take(pa.array(shard.lang[first])), pa.array(np.full(len(first), size, np.int32)), text, pa.array(count)], ["lang", "size", "phrase", "n"])

    _, first, count = np.unique(shard.lang, return_index=True, return_counts=True)
    yield rows(first, 0, count)
    (words, pairs, triples), _ = _candidates(shard, filters)
    _, first, count = np.unique(shard.key[words], return_index=True, return_counts=True)
    yield rows(words[first], 1, count)
    if not len(pairs):
        return
    # Every pair adds its second word, and starts anew with a 0 and both words where no frequent triple links it to the pair before.
    linked = np.isin(pairs - 1, triples, assume_unique=True)
    row = np.cumsum(np.where(linked, 1, 3)) - 1
    text, place = np.zeros(row[-1] + 2, np.int64), np.zeros(row[-1] + 2, np.int64)
    place[row], place[row[~linked] - 1] = pairs + 1, pairs[~linked]
    said = np.append(row, row[~linked] - 1)
    text[said] = np.unique(shard.key[place[said]], return_inverse=True)[1] + 1
    for size, first, count in phrases(text, max_words):
        yield rows(place[first], size, count)


def _added_up(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counts in ``found`` with one row per phrase, or a few where a task meets very many phrases."""
    held, rows = [], 0
    for part in found:
        held.append(part)
        rows += len(part)
        if rows > HELD_ROWS:
            held = _one_row_each(held)
            rows = sum(map(len, held))
            if rows > HELD_ROWS // 2:
                yield from held
                held, rows = [], 0
    if held:
        yield from _one_row_each(held)


def _one_row_each(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    names = ["lang", "size", "phrase"]
    summed = pa.Table.from_batches(counts).group_by(names, use_threads=False).aggregate([("n", "sum")])
    return summed.select([*names, "n_sum"]).rename_columns([*names, "n"]).to_batches()


def phrase_counts(docs: DataFrame, min_count: int = 100, max_words: int = 5) -> DataFrame:
    """``lang``, ``size``, ``phrase`` and ``n`` for all phrases of up to ``max_words`` words found ``min_count`` times or more.

    Counts are exact.  The empty phrase of size 0 counts all words of its
    language.  Null texts have no words; a null language is ``und``.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    context = docs.sparkSession.sparkContext

    def counted(work: Callable[[Iterator[Shard]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shards = map(read_shard, slices(batches, "text", SHARD_BYTES))
            for found in work(shard for shard in shards if len(shard.key)):
                for at in range(0, len(found), BLOCK):
                    yield found.slice(at, BLOCK)

        return texts.mapInArrow(run, schema)

    filters: list[Broadcast] = []
    for _ in range(3):
        hashed = counted(lambda shards, known=tuple(filters): (_hashes(_candidates(s, [f.value for f in known])[1]) for s in shards), "key long, n long")
        filters.append(context.broadcast(_filter(hashed, min_count)))
    found = counted(
        lambda shards: _added_up(rows for s in shards for rows in _phrase_rows(s, [f.value for f in filters], max_words)),
        "lang string, size int, phrase string, n long",
    )
    return found.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) | (F.col("size") == 0))


def collocations(docs: DataFrame, min_count: int = 100, max_words: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of every language in ``docs`` (lang, text).

    A phrase found ``a`` times is cut in two at every word.  With ``l`` and
    ``r`` the counts of the parts and ``n`` that of all words, the cut scores
    ``floor(1000 a n / (l r))``, and the lowest score is the phrase's own;
    among equal ones the earliest cut counts.  Phrases that only ever occur
    inside one longer phrase are left out.

    Columns: ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.
    Repeated documents count each time.  A table without frequent phrases gives no rows.
    """
    counts = stored(phrase_counts(docs, min_count, max_words), "phrase-counts")
    known = counts.where("size > 0")
    candidates = known.where("size > 1").select("lang", "size", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    part = lambda begin, length: F.array_join(F.slice("words", begin, length), " ")

    # A phrase with one word more counts as often only if the shorter one never stands alone.
    longer = candidates.where("size > 2").select("lang", F.explode(F.array(part(1, F.col("size") - 1), part(2, F.col("size") - 1))).alias("phrase"), "a")
    extensions = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    closed = candidates.join(extensions, ["lang", "phrase"], "left").where("longer is null or longer < a")

    cuts = closed.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", part(1, F.col("k")).alias("head"), part(F.col("k") + 1, F.col("size")).alias("tail"))
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"])
    cuts = cuts.join(counts.where("size = 0").select("lang", "n"), "lang")
    whole = {c: f"cast({c} as decimal(17, 0))" for c in "alrn"}
    score = F.expr(f"({whole['a']} * {whole['n']} * 1000bd) div ({whole['l']} * {whole['r']})")
    lowest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "a", "l", "r", "n")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("cut.a"), "phrase")
    ranked = lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "cut.a", "cut.l", "cut.r", "cut.n", "cut.score")
