"""Collocations against a brute-force count, on made-up texts with nulls, repeats and odd separators."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from outcome_mart.llm import collocations


def _expected(rows, min_count, max_words, top):
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", lower(text)):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, max_words + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = set()
    for lang, f in counts.items():
        known = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = lambda p, q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
        scored = []
        for p, a in known.items():
            if any(len(q) > len(p) and known[q] >= a and inside(p, q) for q in known):
                continue
            score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return out


@pytest.mark.parametrize("min_count, max_words, top, shard", [(4, 5, 2000, 500), (2, 3, 20, 1 << 20), (30, 5, 2000, 3000)])
def test_counts_scores_and_ranks(spark, monkeypatch, min_count, max_words, top, shard):
    monkeypatch.setattr(collocations, "SHARD_BYTES", shard)
    rng = random.Random(min_count)
    words = ["The", "the", "of", "and", "näive", "\U0001f600", "Été", "x", " ", "\x01", "a-b"]
    gaps = [" "] * 12 + ["  ", "\t", " \t ", ", ", ",", ".", "\n", "!? ", "\r\n", " ;", "\v", ":"]
    texts = ["".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randint(0, 60))) for _ in range(80)]
    phrase = "once upon a time there was "
    texts += [phrase * 5, phrase * 3 + "a", None, "", " ", "one", "the the the the the the", texts[0], texts[0], "of and " * 4000]
    rows = [(rng.choice(["en", "de", None]), t) for t in texts]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, text string, n int, phrase int").repartition(5)
    got = [tuple(r) for r in collocations.collocations(docs, min_count, max_words, top).collect()]
    want = _expected(rows, min_count, max_words, top)
    assert len(got) == len(want) > 3 and set(got) == want


def test_products_beyond_64_bits_are_exact(spark, monkeypatch):
    big = 3_000_000_001
    counts = [("en", 0, "", 9 * big), ("en", 1, "a", 3 * big), ("en", 1, "b", 2 * big), ("en", 2, "a b", big)]
    table = spark.createDataFrame(counts, "lang string, size int, phrase string, n long")
    monkeypatch.setattr(collocations, "phrase_counts", lambda *_: table)
    (row,) = collocations.collocations(table).collect()
    assert tuple(row) == ("en", 1, "a b", big, 3 * big, 2 * big, 9 * big, 1000 * 9 // 6)


def test_reading_a_shard_takes_little_memory():
    text = "the quick brown fox jumps over a lazy dog " * 50_000
    batch = pa.RecordBatch.from_pydict({"lang": ["en"], "text": [text]})
    tracemalloc.start()
    try:
        shard = collocations.read_shard(batch)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(shard.key) == 450_000 and peak < 14 * len(text)


@pytest.mark.parametrize("held, most", [(1000, 3), (4, 10)])
def test_a_task_adds_up_its_shards(monkeypatch, held, most):
    monkeypatch.setattr(collocations, "HELD_ROWS", held)
    shard = {"lang": ["en", "en", "de"], "size": [1, 2, 1], "phrase": ["a", "a b", "a"], "n": [1, 2, 3]}
    rows = [r for part in collocations._added_up(iter([pa.RecordBatch.from_pydict(shard)] * 4)) for r in part.to_pylist()]
    total = Counter()
    for r in rows:
        total[r["lang"], r["phrase"]] += r["n"]
    assert total == {("en", "a"): 4, ("en", "a b"): 8, ("de", "a"): 12} and len(rows) <= most


def test_tables_without_frequent_phrases(spark):
    docs = spark.createDataFrame([("en", "a b c")], "lang string, text string")
    assert collocations.collocations(docs).count() == 0 and collocations.collocations(docs.limit(0)).count() == 0
