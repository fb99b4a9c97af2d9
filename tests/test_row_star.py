"""Row star, the cleaned export and the star loads against their SQL statements."""

from __future__ import annotations

import pytest

from comparing import assert_same_rows, data_dir, duck
from outcome_mart import jobs
from outcome_mart.plans import sql_statements as sql

CASES = [
    ("clean_export", jobs.clean_export, sql.CLEAN_EXPORT_SQL),
    ("row_dim_animal", jobs.row_dim_animal, sql.ROW_DIM_ANIMAL_SQL),
    ("row_dim_time", jobs.row_dim_time, sql.ROW_DIM_TIME_SQL),
    ("row_dim_outcome", jobs.row_dim_outcome, sql.ROW_DIM_OUTCOME_SQL),
    ("row_star_load", jobs.row_star_load, sql.ROW_STAR_LOAD_SQL),
    ("flat_animals_by_type", jobs.flat_animals_by_type, sql.FLAT_ANIMALS_BY_TYPE_SQL),
    ("flat_multi_outcome_animals", jobs.flat_multi_outcome_animals, sql.FLAT_MULTI_OUTCOME_ANIMALS_SQL),
    ("flat_top_months", jobs.flat_top_months, sql.FLAT_TOP_MONTHS_SQL),
    ("flat_outcomes_by_time", jobs.flat_outcomes_by_time, sql.FLAT_OUTCOMES_BY_TIME_SQL),
    ("flat_adoption_share", jobs.flat_adoption_share, sql.FLAT_ADOPTION_SHARE_SQL),
    ("flat_cat_adoption_share", jobs.flat_cat_adoption_share, sql.FLAT_CAT_ADOPTION_SHARE_SQL),
    ("staged_star_load", jobs.staged_star_load, sql.STAGED_STAR_LOAD_SQL),
]
ORDERED = {"flat_top_months", "flat_outcomes_by_time"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, job, statement):
    source = data_dir(scale)
    assert_same_rows(job(spark, source), duck(source), statement, ordered=name in ORDERED)
