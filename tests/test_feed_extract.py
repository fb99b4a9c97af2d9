"""An extract numbers the records of a run in page order and reads the feed's tables once for its rows."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import json

import pytest

from outcome_mart.sources import feed

DAY, OTHER = dt.date(2024, 5, 1), dt.date(2024, 5, 2)
PAGES = "fetch_id long, run_date date, page_offset long, page_limit int, order_by string, requested_at timestamp, http_status int, record_count int"


@pytest.fixture()
def tables(spark, tmp_path):
    """A made-up feed: a failed request, a page without records, records that come twice, and another run."""
    at = dt.datetime(2024, 5, 1, 12)
    pages = [(1, DAY, 0, 3, "animal_id", at, 500, 0), (2, DAY, 0, 3, "animal_id", at, 200, 3), (3, DAY, 3, 3, "animal_id", at, 200, 2), (4, DAY, 6, 3, "animal_id", at, 200, 0), (5, OTHER, 0, 3, "animal_id", at, 200, 1)]
    bodies = [(DAY, 3, 7, "D"), (DAY, 0, 2, "C"), (DAY, 0, 0, "A"), (DAY, 0, 1, None), (DAY, 3, 9, "E"), (DAY, 0, 2, "C"), (DAY, 3, 7, "D"), (OTHER, 0, 0, "Z")]
    records = [(day, offset, pos, json.dumps({"animal_id": name})) for day, offset, pos, name in bodies]
    spark.createDataFrame(pages, PAGES).write.parquet(f"{tmp_path}/pages")
    spark.createDataFrame(records, "run_date date, page_offset long, page_pos int, body string").write.parquet(f"{tmp_path}/records")
    return spark.read.parquet(f"{tmp_path}/pages"), spark.read.parquet(f"{tmp_path}/records")


def test_copies_are_dropped_and_the_rest_numbered(tables):
    rows, n = feed.extract_run(*tables, DAY)
    assert n == 5
    assert sorted((r.feed_ord, r.animal_id) for r in rows.collect()) == [(0, "A"), (1, None), (2, "C"), (3, "D"), (4, "E")]


def test_rows_come_from_one_scan(tables):
    printed = io.StringIO()
    with contextlib.redirect_stdout(printed):
        feed.extract(*tables, DAY).explain("simple")
    assert printed.getvalue().count("FileScan parquet") == 1
