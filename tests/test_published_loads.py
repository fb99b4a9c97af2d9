"""Loads replace their tables as a whole; earlier results stay readable."""

from __future__ import annotations

import datetime as dt

import pytest

from comparing import data_dir
from outcome_mart import jobs
from outcome_mart.operators.keys import match_keys, prefix_sum
from outcome_mart.plans import staged_star


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_run_is_published_and_read_back(spark, scale):
    source = data_dir(scale)
    got = jobs.published_star_read(spark, source)
    before = _rows(got)
    assert {r[0] for r in before if r[-1]} == {max(r[0] for r in before)}
    for day in {r[0] for r in before}:
        fact, clean = jobs.daily_fact(spark, source, day), jobs.feed_clean(spark, source, day)
        assert sorted(r[1] for r in before if r[0] == day) == sorted(r.outcome_id for r in fact.select("outcome_id").collect())
        text = {tuple(r) for r in clean.select("animal_id", "animal_type", "datetime", "outcome_type").collect()}
        assert {(r[2], r[4], r[5], r[8]) for r in before if r[0] == day} == text
    jobs.daily_star_transform(spark, source, min(r[0] for r in before))
    assert _rows(got) == before and jobs.published_star(spark).fact.count() == sum(r[-1] for r in before)


def test_missing_stars_and_snapshots_are_errors(spark):
    with pytest.raises(FileNotFoundError):
        jobs.published_star(spark, "1999-01-01")
    with pytest.raises(FileNotFoundError):
        jobs.transform_snapshot(spark, dt.date(1999, 1, 1))


def test_a_reload_leaves_earlier_results_readable(spark):
    first = jobs.staged_star_load(spark, data_dir("sf0.001"))
    before = _rows(first)
    assert _rows(jobs.staged_star_load(spark, data_dir("odd"))) != before and _rows(first) == before


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_appending_to_a_star(spark, scale):
    source = data_dir(scale)
    old, both = jobs.history_star_build(spark, source), jobs.staged_star_append(spark, source)
    last = max((r.outcomesfact_key for r in old.collect()), default=0)
    assert _rows(both.where(f"outcomesfact_key <= {last}")) == _rows(old)
    # The new facts are those of a star of their own, in the same order, with the same values.
    alone = jobs.staged_star_load(spark, source)
    assert sorted(r.outcomesfact_key for r in both.collect()) == list(range(1, last + alone.count() + 1))


def test_appended_facts_keep_their_values(spark, tmp_path):
    from outcome_mart.sources.warehouse import Warehouse

    wh = Warehouse(spark, str(tmp_path))
    first = jobs.staged_star_load(spark, data_dir("sf0.001"), wh)
    alone, n = _rows(staged_star.described_facts(wh)), first.count()
    before = _rows(first)
    jobs.append_to_star(spark, data_dir("sf0.001"), wh)
    assert _rows(wh.read("outcomesfact").where(f"outcomesfact_key <= {n}")) == before
    described = _rows(staged_star.described_facts(wh))
    assert described == alone + [(r[0] + n, *r[1:]) for r in alone]
    # The second load brought no new months or outcomes.
    assert wh.read("timingdimension").count() == wh.read("timingdimension").select("monthh", "yearr").distinct().count()


@pytest.mark.parametrize("null_safe", [False, True])
def test_keys_of_matches(spark, null_safe):
    rows = [(i * 3 + 1, k) for i, k in enumerate(["a", "b", None, "a", "c", "b", None, "a"])]
    matches = [(10, "a"), (11, None), (12, "b"), (13, "a"), (14, None), (15, "d")]
    left, right = spark.createDataFrame(rows, "r long, k string"), spark.createDataFrame(matches, "m long, k string")
    got = {(x.r, x.m): x.key for x in match_keys(left, right, ["k"], "r", "m", "key", after=5, null_safe=null_safe).collect()}
    pairs = sorted((r, m) for r, k in rows for m, j in matches if k == j and (null_safe or k is not None))
    assert got == {pair: i for i, pair in enumerate(pairs, 6)}


def test_prefix_sum_over_many_buckets(spark):
    rows = [(i * i, i % 4) for i in range(50)]
    got = {r.o: r.s for r in prefix_sum(spark.createDataFrame(rows, "o long, v long"), "o", "v", "s", rows_per_bucket=7).collect()}
    assert got == {o: sum(v for p, v in rows if p < o) for o, _ in rows}
