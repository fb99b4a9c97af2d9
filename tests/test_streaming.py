"""Streaming loads: equal to their batch results, also across stops and replayed batches."""

from __future__ import annotations

import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest

from comparing import assert_same_rows, data_dir, duck
from outcome_mart import jobs
from outcome_mart.plans import sql_statements as sql


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "name,job,statement",
    [
        ("export_stream_staging", jobs.export_stream_staging, sql.EXPORT_STREAM_STAGING_SQL),
        ("stream_daily_outcome_counts", jobs.stream_daily_outcome_counts, sql.STREAM_DAILY_OUTCOME_COUNTS_SQL),
        ("feed_stream_ingest", jobs.feed_stream_ingest, sql.FEED_STREAM_INGEST_SQL),
    ],
    ids=["export_stream_staging", "stream_daily_outcome_counts", "feed_stream_ingest"],
)
def test_matches_sql(spark, scale, name, job, statement):
    source = data_dir(scale)
    assert_same_rows(job(spark, source), duck(source), statement)


def _split(table_path: str, order: list[str], parts: int) -> str:
    """Write a table as ``parts`` files in ``order``, oldest first, into a fresh folder."""
    folder = tempfile.mkdtemp(prefix="stream-in-")
    table = pq.read_table(table_path).sort_by([(c, "ascending") for c in order])
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
        time.sleep(0.05)
    return folder
