"""The three stars and their reports on twelve made-up lines with known answers."""

from __future__ import annotations

import datetime as dt

import pytest

from golden import AS_OF, ROWS, write_export
from outcome_mart import jobs


@pytest.fixture(scope="module")
def golden():
    return write_export()


def _pairs(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_clean_export(spark, golden):
    rows = jobs.clean_export(spark, golden).collect()
    assert len(rows) == 12
    assert sum(r.name == "Name_less" for r in rows) == 2
    assert sum(r.outcome_subtype == "Not_Available" for r in rows) == 4
    assert [r.row_number for r in sorted(rows, key=lambda r: r.row_number)] == list(range(12))


def test_row_star(spark, golden):
    fact = jobs.row_star_load(spark, golden).collect()
    assert sorted(r.breed_id for r in fact) == [1, 3, 4, 5, 6, 7, 10, 11]
    assert jobs.row_dim_animal(spark, golden).count() == 5
    assert _pairs(jobs.flat_animals_by_type(spark, golden), "animal_type", "total_animals") == {"Cat": 3, "Dog": 2}
    assert jobs.flat_multi_outcome_animals(spark, golden).first()[0] == 1
    top = [(r.month, r.total_outcomes) for r in jobs.flat_top_months(spark, golden).collect()]
    assert top == [("Jan", 3), ("Jun", 2), ("Mar", 1), ("Oct", 1), ("Sep", 1)]
    share = {r.age: (r.total, round(r.percentage, 2)) for r in jobs.flat_adoption_share(spark, golden, as_of=AS_OF).collect()}
    assert share == {"Adults": (4, 80.0), "Kittens": (1, 20.0)}
    cats = {r.age: (r.total, round(r.percentage, 2)) for r in jobs.flat_cat_adoption_share(spark, golden, as_of=AS_OF).collect()}
    assert cats == {"Adults": (2, 66.67), "Kittens": (1, 33.33)}
    times = jobs.flat_outcomes_by_time(spark, golden).collect()
    assert len(times) == 7 and times[0].cumulative_total == 2 and all(r.cumulative_total == 1 for r in times[1:])


def test_staged_star(spark, golden):
    assert jobs.staged_dim_animal(spark, golden).count() == 12
    assert jobs.staged_dim_time(spark, golden).count() == 8
    assert jobs.staged_dim_outcome(spark, golden).count() == 5
    facts = jobs.staged_star_load(spark, golden).collect()
    assert len(facts) == 13 and sorted(r.outcomesfact_key for r in facts) == list(range(1, 14))
    assert _pairs(jobs.star_animals_by_type(spark, golden), "animal_type", "count") == {"Cat": 5, "Dog": 2, "Other": 1}
    assert jobs.star_repeat_animals(spark, golden).first()[0] == 3
    top = [(r.monthh, r.counter) for r in jobs.star_top_months(spark, golden).collect()]
    assert top == [("Jan", 6), ("Jun", 2), ("Mar", 2), ("Aug", 1), ("Oct", 1)]
    assert jobs.star_adopted_cats_total(spark, golden).first()[0] == 5
    bands = _pairs(jobs.star_adopted_cats_by_age(spark, golden, as_of=AS_OF), "cat_age_grp", "toalcount")
    assert bands == {"Adults": 2, "Kittens": 1, "Seniors": 1, "Unknown": 1}
    days = jobs.star_cumulative_outcomes(spark, golden).collect()
    assert [r.cumulative_total for r in days] == [4, 6, 8, 10, 11, 12, 13]
    assert days[0].date_only == dt.date(2022, 1, 20)


def test_reports_on_no_lines(spark):
    empty = write_export([])
    assert jobs.star_repeat_animals(spark, empty).first()[0] == 0
    assert jobs.star_adopted_cats_total(spark, empty).first()[0] is None
    assert jobs.flat_multi_outcome_animals(spark, empty).first()[0] == 0
    assert jobs.staged_clean(spark, empty).count() == 0


def _with(row_index: int, column: int, value: str):
    rows = [list(r) for r in ROWS]
    rows[row_index][column] = value
    return write_export([tuple(r) for r in rows])


def test_bad_timestamp_fails(spark):
    # Made-up corrupt time text.
    bad = _with(0, 2, "13/45/2023 99:00:00 XM")
    with pytest.raises(Exception):
        jobs.staged_clean(spark, bad).collect()
    with pytest.raises(Exception):
        jobs.strict_clean(spark, bad).collect()


def test_three_word_sex_fails(spark):
    bad = _with(0, 8, "Spayed Female Cat")
    with pytest.raises(Exception, match="more than 2 words"):
        jobs.staged_clean(spark, bad).collect()


def test_third_monthyear_word_fails(spark):
    bad = _with(0, 3, "Jan 2023 extra")
    with pytest.raises(Exception, match="more than 2 words"):
        jobs.clean_export(spark, bad)
