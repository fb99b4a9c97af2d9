"""Staged star tables and reports against their SQL statements."""

from __future__ import annotations

import pytest

from comparing import assert_same_rows, data_dir, duck
from outcome_mart import jobs
from outcome_mart.plans import sql_statements as sql

CASES = [
    ("export_null_tokens", jobs.export_null_tokens, sql.EXPORT_NULL_TOKENS_SQL),
    ("strict_clean", jobs.strict_clean, sql.STRICT_CLEAN_SQL),
    ("staged_clean", jobs.staged_clean, sql.STAGED_CLEAN_SQL),
    ("staged_dim_animal", jobs.staged_dim_animal, sql.STAGED_DIM_ANIMAL_SQL),
    ("staged_dim_time", jobs.staged_dim_time, sql.STAGED_DIM_TIME_SQL),
    ("staged_dim_outcome", jobs.staged_dim_outcome, sql.STAGED_DIM_OUTCOME_SQL),
    ("star_animals_by_type", jobs.star_animals_by_type, sql.STAR_ANIMALS_BY_TYPE_SQL),
    ("star_repeat_animals", jobs.star_repeat_animals, sql.STAR_REPEAT_ANIMALS_SQL),
    ("star_top_months", jobs.star_top_months, sql.STAR_TOP_MONTHS_SQL),
    ("star_adopted_cats_by_age", jobs.star_adopted_cats_by_age, sql.STAR_ADOPTED_CATS_BY_AGE_SQL),
    ("star_adopted_cats_total", jobs.star_adopted_cats_total, sql.STAR_ADOPTED_CATS_TOTAL_SQL),
    ("star_cumulative_outcomes", jobs.star_cumulative_outcomes, sql.STAR_CUMULATIVE_OUTCOMES_SQL),
    ("adoption_age_bands_all", jobs.adoption_age_bands_all, sql.ADOPTION_AGE_BANDS_ALL_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, job, statement):
    source = data_dir(scale)
    assert_same_rows(job(spark, source), duck(source), statement, ordered=name in {"star_top_months", "star_cumulative_outcomes"})
