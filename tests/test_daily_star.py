"""Feed extracts and the daily star against their SQL statements, plus failure cases."""

from __future__ import annotations

import datetime as dt

import pytest

from comparing import assert_same_rows, data_dir, duck
from outcome_mart import jobs
from outcome_mart.plans import sql_statements as sql
from outcome_mart.sources import feed

CASES = [
    ("feed_record_projection", jobs.feed_record_projection, sql.FEED_RECORD_PROJECTION_SQL),
    ("feed_page_audit", jobs.feed_page_audit, sql.FEED_PAGE_AUDIT_SQL),
    ("run_date_check", jobs.run_date_check, sql.RUN_DATE_CHECK_SQL),
    ("feed_extract_snapshot", jobs.feed_extract_snapshot, sql.FEED_EXTRACT_SNAPSHOT_SQL),
    ("snapshot_read", jobs.snapshot_read, sql.SNAPSHOT_READ_SQL),
    ("feed_clean", jobs.feed_clean, sql.FEED_CLEAN_SQL),
    ("daily_dim_animal", jobs.daily_dim_animal, sql.DAILY_DIM_ANIMAL_SQL),
    ("daily_dim_date", jobs.daily_dim_date, sql.DAILY_DIM_DATE_SQL),
    ("daily_dim_outcome", jobs.daily_dim_outcome, sql.DAILY_DIM_OUTCOME_SQL),
    ("daily_fact", jobs.daily_fact, sql.DAILY_FACT_SQL),
    ("star_integrity_check", jobs.star_integrity_check, sql.STAR_INTEGRITY_CHECK_SQL),
    ("daily_star_transform", jobs.daily_star_transform, sql.DAILY_STAR_TRANSFORM_SQL),
    ("daily_star_table_load", jobs.daily_star_table_load, sql.DAILY_STAR_TABLE_LOAD_SQL),
    ("daily_star_refresh", jobs.daily_star_refresh, sql.DAILY_STAR_REFRESH_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, job, statement):
    source = data_dir(scale)
    assert_same_rows(job(spark, source), duck(source), statement)


def test_extract_fails_on_undelivered_page(spark):
    # Made-up page log: offset 2 was only ever throttled.
    pages = spark.createDataFrame(
        [
            (0, dt.date(2024, 7, 1), 0, 2, "animal_id", dt.datetime(2024, 7, 1, 6), 200, 2, None),
            (1, dt.date(2024, 7, 1), 2, 2, "animal_id", dt.datetime(2024, 7, 1, 6, 1), 429, 0, "{}"),
        ],
        "fetch_id long, run_date date, page_offset long, page_limit int, order_by string, requested_at timestamp, "
        "http_status int, record_count int, error_body string",
    )
    records = spark.createDataFrame(
        [(dt.date(2024, 7, 1), 0, 0, '{"animal_id": "A1"}'), (dt.date(2024, 7, 1), 0, 1, '{"animal_id": "A2"}')],
        "run_date date, page_offset long, page_pos int, body string",
    )
    with pytest.raises(ValueError, match="not delivered"):
        feed.extract(pages, records, dt.date(2024, 7, 1))


def test_projection_keeps_json_text_and_ignores_extras(spark):
    # Made-up feed records: an escaped accent, a JSON null, a number, a boolean and extra fields.
    records = spark.createDataFrame(
        [
            (dt.date(2024, 7, 1), 0, 0, '{"animal_id": "A\\u00e9 1", "name": null, "breed": 5, "color": true, "extra": 1, "Animal_ID": "x"}'),
            (dt.date(2024, 7, 1), 0, 1, "{}"),
        ],
        "run_date date, page_offset long, page_pos int, body string",
    )
    rows = feed.project_records(records).orderBy("page_pos").collect()
    assert rows[0].animal_id == "Aé 1" and rows[0].name is None
    assert rows[0].breed == "5" and rows[0].color == "true"
    assert rows[1].animal_id is None


def test_projection_fails_on_non_object(spark):
    # A made-up body that is a JSON array, not an object.
    records = spark.createDataFrame([(dt.date(2024, 7, 1), 0, 0, "[1, 2]")], "run_date date, page_offset long, page_pos int, body string")
    with pytest.raises(Exception):
        feed.project_records(records).collect()


def test_snapshot_read_fails_when_absent(spark, scratch):
    from outcome_mart.plans import daily_star

    with pytest.raises(FileNotFoundError):
        daily_star.read_snapshot(spark, scratch + "/nowhere", dt.date(2020, 1, 1))


def test_loads_keep_the_declared_columns(spark):
    from outcome_mart import schemas
    from outcome_mart.plans.daily_star import REQUIRED

    got = sorted(tuple(r)[:5] for r in jobs.warehouse_schema_create(spark, data_dir("sf0.001")).collect())
    assert got == sorted(
        (table, i, f.name, f.dataType.simpleString(), f.name in REQUIRED[table])
        for _, table, schema in schemas.DAILY_TABLES
        for i, f in enumerate(schema.fields, start=1)
    )
