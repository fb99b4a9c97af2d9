"""A key holding a third of all lines: reports stay exact without building the multiplied facts."""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from comparing import assert_same_rows, data_dir, duck
from outcome_mart import jobs
from outcome_mart.plans import sql_statements as sql


@pytest.fixture(scope="module")
def skewed():
    """The sf0.001 export with every third line moved onto one made-up animal id and one time."""
    table = pq.read_table(os.path.join(data_dir("sf0.001"), "outcome_export.parquet"))
    third = pc.equal(pc.multiply(pc.divide(table["src_line"], 3), 3), table["src_line"])
    ids = pc.if_else(third, "A99999999", table["animal_id"])
    types = pc.if_else(third, "Cat", table["animal_type"])
    times = pc.if_else(third, "01/05/2023 12:30:00 AM", table["datetime"])
    months = pc.if_else(third, "Jan 2023", table["monthyear"])
    out = table.set_column(1, "animal_id", ids).set_column(8, "animal_type", types)
    out = out.set_column(3, "datetime", times).set_column(4, "monthyear", months)
    folder = tempfile.mkdtemp(prefix="skewed-")
    pq.write_table(out, os.path.join(folder, "outcome_export.parquet"))
    return folder


CASES = [
    ("star_repeat_animals", jobs.star_repeat_animals, sql.STAR_REPEAT_ANIMALS_SQL),
    ("star_cumulative_outcomes", jobs.star_cumulative_outcomes, sql.STAR_CUMULATIVE_OUTCOMES_SQL),
    ("star_adopted_cats_by_age", jobs.star_adopted_cats_by_age, sql.STAR_ADOPTED_CATS_BY_AGE_SQL),
    ("star_top_months", jobs.star_top_months, sql.STAR_TOP_MONTHS_SQL),
    ("adoption_age_bands_all", jobs.adoption_age_bands_all, sql.ADOPTION_AGE_BANDS_ALL_SQL),
    ("outcome_transitions", jobs.outcome_transitions, sql.OUTCOME_TRANSITIONS_SQL),
    ("animal_outcome_history", jobs.animal_outcome_history, sql.ANIMAL_OUTCOME_HISTORY_SQL),
    ("flat_adoption_share", jobs.flat_adoption_share, sql.FLAT_ADOPTION_SHARE_SQL),
    ("outcome_intervals", jobs.outcome_intervals, sql.OUTCOME_INTERVALS_SQL),
    ("adoption_returns", jobs.adoption_returns, sql.ADOPTION_RETURNS_SQL),
    ("adoption_returns_by_band", jobs.adoption_returns_by_band, sql.ADOPTION_RETURNS_BY_BAND_SQL),
    ("star_animals_by_type", jobs.star_animals_by_type, sql.STAR_ANIMALS_BY_TYPE_SQL),
]


@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
def test_reports_exact_under_a_hot_key(spark, skewed, name, job, statement):
    assert_same_rows(job(spark, skewed), duck(skewed), statement, ordered=name in {"star_top_months", "star_cumulative_outcomes"})


def test_hot_key_facts_are_counted_not_built(spark, skewed):
    """The report groups the lines once by their key and joins nothing."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        jobs.star_cumulative_outcomes(spark, skewed).explain("simple")
    plan = buf.getvalue()
    assert "Join" not in plan and "HashAggregate" in plan
