"""The event master, the description history and the animals in care, also batch by batch and over empty tables."""

from __future__ import annotations

import os
import random
import tempfile
import time

import pyarrow.parquet as pq
import pytest

from comparing import assert_same_rows, data_dir, duck
from outcome_mart import jobs
from outcome_mart.plans import animal_history
from outcome_mart.plans import sql_statements as sql


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job,statement",
    [(jobs.outcome_event_master, sql.OUTCOME_EVENT_MASTER_SQL), (jobs.stream_animals_in_care, sql.ANIMALS_IN_CARE_SQL)],
    ids=["outcome_event_master", "stream_animals_in_care"],
)
def test_matches_sql(spark, scale, job, statement):
    source = data_dir(scale)
    assert_same_rows(job(spark, source), duck(source), statement)


def _expected_versions(runs):
    """Versions from (date, {animal: description}) in date order, in plain Python."""
    versions, current = [], {}
    for day, found in runs:
        for animal in set(current) | set(found):
            if animal in current and current[animal][1] != found.get(animal):
                versions.append((animal, current[animal][0], day, *current.pop(animal)[1]))
            if animal in found and animal not in current:
                current[animal] = (day, found[animal])
    return sorted([*versions, *((a, since, None, *d) for a, (since, d) in current.items())], key=str)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_versions_of_descriptions(spark, scale):
    source, runs = data_dir(scale), []
    got = [tuple(r) for r in jobs.animal_version_history(spark, source).collect()]
    for day in sorted({r.run_date for r in jobs.feed_page_audit(spark, source).collect()}):
        last = {}
        for r in jobs.feed_clean(spark, source, day).collect():
            place = (r.datetime is not None, r.datetime, r.feed_ord)
            if r.animal_id not in (None, "A00000000") and (r.animal_id not in last or place > last[r.animal_id][0]):
                last[r.animal_id] = (place, tuple(r[c] for c in animal_history.DESCRIPTION))
        runs.append((day, {a: d for a, (_, d) in last.items()}))
    assert len(runs) > 1 and sorted(got, key=str) == _expected_versions(runs)
    jobs.apply_run_to_history(spark, source, runs[-1][0])
    assert sorted((tuple(r) for r in jobs.animal_version_history(spark, source).collect()), key=str) == _expected_versions(runs)


@pytest.mark.parametrize(
    "job",
    [jobs.staged_upsert, jobs.export_stream_staging, jobs.feed_stream_ingest, jobs.adoption_propensity_model, jobs.stream_animals_in_care,
     jobs.outcome_event_master, jobs.animal_version_history, jobs.published_star_read, jobs.staged_star_append],
    ids=lambda job: job.__name__,
)
def test_empty_tables(spark, job, tmp_path):
    for name in ("outcome_export", "staged_history", "intake_events", "feed_records", "feed_pages", "outcome_codes"):
        pq.write_table(pq.read_table(f"{data_dir('sf0.001')}/{name}.parquet").slice(0, 0), tmp_path / f"{name}.parquet")
    if job is jobs.outcome_event_master:
        with pytest.raises(ValueError, match="page log is empty"):
            job(spark, str(tmp_path))
    else:
        from outcome_mart.session import WAREHOUSE_CONF

        spark.conf.set(WAREHOUSE_CONF, f"{tmp_path}/warehouse")
        assert job(spark, str(tmp_path)).count() == 0
