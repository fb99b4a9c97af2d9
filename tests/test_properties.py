"""Properties that tie the outputs together, on the sf0.01 tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from comparing import data_dir
from outcome_mart import jobs


@pytest.fixture(scope="module")
def source():
    return data_dir("sf0.01")


def test_last_running_total_equals_facts_with_an_outcome(spark, source):
    days = jobs.star_cumulative_outcomes(spark, source).collect()
    facts = jobs.staged_star_load(spark, source)
    outcome = jobs.staged_dim_outcome(spark, source)
    with_type = facts.join(outcome, "outcome_dim_key").where(F.col("outcome_type").isNotNull()).count()
    assert days[-1].cumulative_total == with_type == sum(r.outcomes for r in days)


def test_cat_total_is_the_sum_of_its_bands(spark, source):
    total = jobs.star_adopted_cats_total(spark, source).first()[0]
    bands = jobs.star_adopted_cats_by_age(spark, source).agg(F.sum("toalcount")).first()[0]
    assert total == bands


def test_running_totals_end_at_type_counts(spark, source):
    running = jobs.daily_outcomes_by_type_running(spark, source)
    last = {r.outcome_type: r.running_total for r in running.groupBy("outcome_type").agg(F.max("running_total").alias("running_total")).collect()}
    lines = {r.outcome_type: r["count"] for r in jobs.staged_clean(spark, source).where(F.col("outcome_type").isNotNull()).groupBy("outcome_type").count().collect()}
    assert last == lines


def test_transitions_total_lines_minus_animals(spark, source):
    staged = jobs.staged_clean(spark, source).where(F.col("animal_id").isNotNull())
    expected = staged.count() - staged.select("animal_id").distinct().count()
    assert jobs.outcome_transitions(spark, source).agg(F.sum("n_transitions")).first()[0] == expected

    # Intervals are between distinct events of identified animals.
    known = staged.where("animal_id <> 'A00000000'").select("animal_id", "timestmp", "outcome_type", "animal_type", "dob").distinct()
    expected = known.count() - known.select("animal_id").distinct().count()
    assert jobs.outcome_intervals(spark, source).agg(F.sum("n_pairs")).first()[0] == expected


@pytest.mark.parametrize(
    "job,groups,share",
    [
        (jobs.monthly_outcome_mix, ["year", "month"], "share"),
        (jobs.outcome_mix_by_type, ["animal_type"], "share"),
        (jobs.adoption_age_bands_all, ["animal_type"], "share"),
    ],
)
def test_shares_sum_to_one(spark, source, job, groups, share):
    sums = job(spark, source).groupBy(*groups).agg(F.sum(share).alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in sums)


def test_percentages_sum_to_hundred(spark, source):
    for job in (jobs.flat_adoption_share, jobs.flat_cat_adoption_share):
        assert abs(job(spark, source).agg(F.sum("percentage")).first()[0] - 100.0) < 1e-9


def test_lateness_counts_every_line(spark, source):
    assert jobs.export_lateness_profile(spark, source).agg(F.sum("n_lines")).first()[0] == 12000


def test_daily_fact_has_no_orphans_and_one_allowed_violation(spark, source):
    found = jobs.star_integrity_check(spark, source).collect()
    assert [(r.table_name, r.check_name, r.column_name) for r in found] in ([], [("outcomedimension", "not_null", "outcome_type")])
