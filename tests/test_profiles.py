"""Profiles, comparisons and staging merges against their SQL statements."""

from __future__ import annotations

import math

import pytest

from comparing import assert_same_rows, data_dir, duck, rows_of_duck
from outcome_mart import jobs
from outcome_mart.plans import sql_statements as sql

CASES = [
    ("monthly_outcome_mix", jobs.monthly_outcome_mix, sql.MONTHLY_OUTCOME_MIX_SQL),
    ("outcome_mix_by_type", jobs.outcome_mix_by_type, sql.OUTCOME_MIX_BY_TYPE_SQL),
    ("animal_outcome_history", jobs.animal_outcome_history, sql.ANIMAL_OUTCOME_HISTORY_SQL),
    ("outcome_transitions", jobs.outcome_transitions, sql.OUTCOME_TRANSITIONS_SQL),
    ("daily_outcomes_by_type_running", jobs.daily_outcomes_by_type_running, sql.DAILY_OUTCOMES_BY_TYPE_RUNNING_SQL),
    ("export_lateness_profile", jobs.export_lateness_profile, sql.EXPORT_LATENESS_PROFILE_SQL),
    ("duplicate_event_report", jobs.duplicate_event_report, sql.DUPLICATE_EVENT_REPORT_SQL),
    ("first_seen_keys", jobs.first_seen_keys, sql.FIRST_SEEN_KEYS_SQL),
    ("outcome_code_map", jobs.outcome_code_map, sql.OUTCOME_CODE_MAP_SQL),
    ("snapshot_diff", jobs.snapshot_diff, sql.SNAPSHOT_DIFF_SQL),
    ("feed_export_reconcile", jobs.feed_export_reconcile, sql.FEED_EXPORT_RECONCILE_SQL),
    ("staged_append_load", jobs.staged_append_load, sql.STAGED_APPEND_LOAD_SQL),
    ("staged_upsert", jobs.staged_upsert, sql.STAGED_UPSERT_SQL),
    ("history_star_build", jobs.history_star_build, sql.HISTORY_STAR_BUILD_SQL),
    ("outcome_intervals", jobs.outcome_intervals, sql.OUTCOME_INTERVALS_SQL),
    ("breed_adoption_rates", jobs.breed_adoption_rates, sql.BREED_ADOPTION_RATES_SQL),
    ("adoption_returns", jobs.adoption_returns, sql.ADOPTION_RETURNS_SQL),
    ("adoption_returns_by_band", jobs.adoption_returns_by_band, sql.ADOPTION_RETURNS_BY_BAND_SQL),
    ("export_quality_report", jobs.export_quality_report, sql.EXPORT_QUALITY_REPORT_SQL),
    ("shelter_stays", jobs.shelter_stays, sql.SHELTER_STAYS_SQL),
    ("outcome_chance_by_day", jobs.outcome_chance_by_day, sql.OUTCOME_CHANCE_BY_DAY_SQL),
    ("intake_to_outcome_days", jobs.intake_to_outcome_days, sql.INTAKE_TO_OUTCOME_DAYS_SQL),
    ("daily_shelter_census", jobs.daily_shelter_census, sql.DAILY_SHELTER_CENSUS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, job, statement):
    source = data_dir(scale)
    assert_same_rows(job(spark, source), duck(source), statement)


def _within(estimate: int, exact: int) -> bool:
    if exact < 100:
        return estimate == exact
    return abs(estimate - exact) <= 0.03 * exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,statement,keys",
    [
        (jobs.approx_animals_by_type, sql.EXACT_ANIMALS_BY_TYPE_SQL, 1),
        (jobs.approx_monthly_distinct_animals, sql.EXACT_MONTHLY_DISTINCT_ANIMALS_SQL, 2),
    ],
)
def test_distinct_estimates_close(spark, scale, job, statement, keys):
    source = data_dir(scale)
    got = {tuple(r[:keys]): r[keys] for r in job(spark, source).collect()}
    _, exact_rows = rows_of_duck(duck(source), statement)
    exact = {tuple(r[:keys]): r[keys] for r in exact_rows}
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert _within(got[k], v), (k, got[k], v)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_age_quantiles_rank_within_one_percent(spark, scale):
    source = data_dir(scale)
    _, rows = rows_of_duck(duck(source), sql.AGE_DAYS_SQL)
    ages: dict = {}
    for t, a in rows:
        ages.setdefault(t, []).append(a)
    got = {r.animal_type: r for r in jobs.approx_age_quantiles(spark, source).collect()}
    assert got.keys() == ages.keys()
    for t, values in ages.items():
        values.sort()
        n = len(values)
        r = got[t]
        assert r.n_lines == n
        for q, v in ((0.5, r.p50_days), (0.9, r.p90_days)):
            target = math.ceil(q * n)
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert v in values
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (t, q, v, lo, hi, target)
