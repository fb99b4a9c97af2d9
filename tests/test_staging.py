"""Merging into the bucketed staging table: reruns change nothing but load times; other buckets keep their files."""

from __future__ import annotations

import contextlib
import datetime as dt
import glob
import io
import os
import tempfile

from pyspark.sql import functions as F

from comparing import data_dir
from golden import write_export
from outcome_mart import jobs, schemas
from outcome_mart.plans import cleaning, staging
from outcome_mart.sources.export import export_cells, read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_rerun_changes_only_load_times(spark):
    source = data_dir("sf0.001")
    path = tempfile.mkdtemp(prefix="merge-") + "/t"
    staging.write_bucketed(read_table(spark, source, "staged_history"), path)
    cleaned, n = cleaning.staged_clean_counted(export_cells(read_table(spark, source, "outcome_export")))
    cols = [c for c in schemas.STAGING_LOADED.fieldNames() if c != "loaded_at"]
    staging.merge_into(spark, path, cleaned, dt.datetime(2024, 7, 1), (1, n, n))
    first = _rows(staging.read_bucketed(spark, path).select(*cols))
    staging.merge_into(spark, path, cleaned, dt.datetime(2024, 8, 1), (1, n, n))
    second = staging.read_bucketed(spark, path)
    assert first == _rows(second.select(*cols))
    assert second.where(F.col("loaded_at") == F.lit("2024-08-01 00:00:00").cast("timestamp_ntz")).count() > 0


def test_merge_leaves_untouched_buckets_alone(spark):
    golden = write_export()
    path = tempfile.mkdtemp(prefix="merge-") + "/t"
    cleaned, n = cleaning.staged_clean_counted(export_cells(read_table(spark, golden, "outcome_export")))
    history = cleaned.withColumn("loaded_at", F.lit("2020-01-01 00:00:00").cast("timestamp_ntz"))
    staging.write_bucketed(history, path, buckets=64)
    before = {p: os.path.getmtime(p) for p in glob.glob(path + "/key_bucket=*/*.parquet")}
    one_line = cleaned.where(F.col("temp_key") == 1)
    staging.merge_into(spark, path, one_line, dt.datetime(2024, 7, 1), (1, 1, 1), buckets=64)
    after = {p: os.path.getmtime(p) for p in glob.glob(path + "/key_bucket=*/*.parquet")}
    kept = [p for p in before if p in after and after[p] == before[p]]
    assert len(kept) >= len(before) - 1
    assert staging.read_bucketed(spark, path).count() == 12


def test_registered_upsert_has_the_table_columns(spark):
    df = jobs.staged_upsert(spark, data_dir("sf0.001"))
    assert df.columns == schemas.STAGING_LOADED.fieldNames()


def _staged(spark, rows, loaded=None):
    """Made-up staging rows from (temp_key, animal_id, animal_type, day, color)."""
    empty = dict.fromkeys(schemas.STAGING_LOADED.fieldNames())
    full = [{**empty, "temp_key": k, "animal_id": a, "animal_type": t, "timestmp": day and dt.datetime(2024, 1, day), "color": c, "loaded_at": loaded} for k, a, t, day, c in rows]
    return spark.createDataFrame([tuple(r.values()) for r in full], schemas.STAGING_LOADED)


def _small_merge(spark):
    old, now = dt.datetime(2020, 1, 1), dt.datetime(2024, 7, 1)
    history = _staged(spark, [(4, "A", "Cat", 1, "old"), (9, "A", "Cat", 1, "old"), (5, None, "Cat", 1, "old"), (6, "B", "Dog", None, "old"), (7, "C", "Dog", 3, "old")], old)
    cleaned = _staged(spark, [(1, "D", "Dog", 1, "x"), (2, "A", "Cat", 1, "x"), (3, None, "Cat", 1, "x"), (4, "E", "Cat", 2, None), (5, "A", "Cat", 1, None), (6, "D", "Dog", 1, "y"), (7, "B", "Dog", None, "x")])
    return staging.merged(history, cleaned.drop("loaded_at"), now, (1, 7, 7)), old, now


def test_merge_of_repeated_and_incomplete_events(spark):
    merged, old, now = _small_merge(spark)
    got = sorted((r.temp_key, r.animal_id, r.color, r.loaded_at) for r in merged.collect())
    # The last line of an event wins, also with its nulls; new events are numbered by their last lines.
    assert got == [(4, "A", None, now), (5, None, "old", old), (6, "B", "old", old), (7, "C", "old", old), (9, "A", None, now), (10, "E", None, now), (11, "D", "y", now)]


def test_merge_shuffles_each_side_once(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    printed = io.StringIO()
    try:
        with contextlib.redirect_stdout(printed):
            _small_merge(spark)[0].explain("simple")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # The history, the new keys, and the loaded rows for each of the two joins, which share one shuffle when run.
    assert printed.getvalue().count("Exchange hashpartitioning(animal_id") == 4
