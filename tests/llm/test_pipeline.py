"""The corpus pipeline on planted cases: every stage drops what it should and no more.  All texts are made up."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from outcome_mart.llm import storage

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, keep string, limit int, line int, term string"


def _write(spark, folder, docs, labels, items):
    rows = [(i, t, "en", "web", len(t or ""), "no", 1, 2, "x") for i, t in docs]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def _stages(spark, folder):
    """The documents after each stage but the last, and the packed batches."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = storage.stored(stage(spark, docs, folder), "stage")
        out[name] = docs
        assert name == "packing" or docs.columns == columns
    return out


def test_planted_cases(spark, tmp_path):
    rng = random.Random(11)
    plain = [f"{a}{b}" for a in "bcdfgl" for b in ("an", "er", "ist", "oum", "ale")]
    write = lambda n: " ".join(rng.choices(plain, k=n))
    good = [(i, write(70)) for i in range(120)]
    shared, question = write(12), write(14)
    planted = {
        "poor": [(500 + i, " ".join(f"{rng.randint(0, 10**6)}%%" for _ in range(80))) for i in range(5)] + [(None, "#### " * 90)],
        "lines": [(600 + i, f"{write(60)}\n{shared}") for i in range(4)],
        "copies": [(700, good[0][1]), (0, good[0][1]), (0, good[0][1]), (None, good[1][1])],
        "leaked": [(800, f"{write(30)} {question} {write(30)}"), (None, f"{write(30)} {question}")],
        "empty": [(900, None), (901, "")],
    }
    docs = good + [row for rows in planted.values() for row in rows]
    _write(spark, str(tmp_path), docs, [(i, 1, 0) for i in range(100)] + [(500, 0, 1)], [(1, question), (2, None), (3, "never said in any of them at all by anyone here now")])
    after = {name: rows.collect() for name, rows in _stages(spark, str(tmp_path)).items()}

    kept = [(r.doc_id, r.text) for r in after["quality classifier"]]
    bad = planted["poor"] + planted["empty"]
    assert not any(row in kept for row in bad) and len([r for r in good if r in kept]) >= 114
    lines = {r.doc_id: r.text for r in after["line dedup"] if r.doc_id}
    assert sorted(i for i, text in lines.items() if shared in text) == [603]
    assert all(r.n_chars == len(r.text) for r in after["line dedup"])
    apart = [r.text for r in after["SimHash near-dedup"]]
    assert apart.count(good[0][1]) == apart.count(good[1][1]) == 1 and len(apart) == len(set(apart)) == len({r.text for r in after["line dedup"]})
    clean = [r.text for r in after["benchmark decontamination"]]
    assert clean and set(apart) - set(clean) == {text for _, text in planted["leaked"]} & set(apart) != set()
    assert sum(r.n_tokens for r in after["packing"]) == sum(len(text.split()) for text in clean)


def test_run_leaves_only_its_result(spark, tmp_path):
    _write(spark, str(tmp_path), [(i, f"text number {i} of them") for i in range(9)], [], [])
    earlier = storage.stored(spark.range(3), "earlier")
    before = len(storage.made)
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.select("doc_id").distinct().count() == packed.count() > 0 and earlier.count() == 3
    assert len(storage.made) == before + 1 and os.path.isdir(storage.made[-1].removeprefix("file:"))


def test_empty_tables(spark, tmp_path):
    _write(spark, str(tmp_path), [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
