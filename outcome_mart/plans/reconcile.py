"""Comparisons between feed runs, and between the feed and the export.

Both sides are counted per event key before they meet, so each comparison
joins or groups one row per key, never raw records against raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outcome_mart import schemas
from outcome_mart.operators.joins import lookup

EVENT_KEY = ["animal_id", "animal_type", "datetime"]


def snapshot_diff(projected: DataFrame, first_run, second_run) -> DataFrame:
    """Events added, removed or changed between two runs of projected feed records.

    Key: (animal_id, animal_type, datetime) text, null equal to null.  A key
    is ``changed`` when both runs hold it and the sets of distinct projected
    rows differ; keys with equal sets are left out.  Grouping treats null as
    a value, so no null-safe join is needed: one pass counts each distinct
    row per run, a second pass rolls those up per key.
    """
    in_first = F.col("run_date") == F.lit(first_run)
    in_second = F.col("run_date") == F.lit(second_run)
    rows = projected.where(in_first | in_second)
    per_row = rows.groupBy(*schemas.FEED_FIELDS).agg(
        F.count_if(in_first).alias("c1"), F.count_if(in_second).alias("c2")
    )
    per_key = per_row.groupBy(*EVENT_KEY).agg(
        F.sum("c1").cast("long").alias("n_first"),
        F.sum("c2").cast("long").alias("n_second"),
        F.max(((F.col("c1") > 0) != (F.col("c2") > 0)).cast("int")).alias("__differs"),
    )
    status = (
        F.when(F.col("n_first") == 0, F.lit("added"))
        .when(F.col("n_second") == 0, F.lit("removed"))
        .when(F.col("__differs") == 1, F.lit("changed"))
    )
    return per_key.withColumn("status", status).where(F.col("status").isNotNull()).select(
        *EVENT_KEY, "n_first", "n_second", "status"
    )


def feed_export_reconcile(feed_rows: DataFrame, staging: DataFrame) -> DataFrame:
    """For each event key of one feed run, its feed records and its export lines (0 if none)."""
    feed_side = (
        feed_rows.where(F.col("animal_id").isNotNull() & F.col("animal_type").isNotNull() & F.col("datetime").isNotNull())
        .groupBy("animal_id", "animal_type", F.col("datetime").alias("event_time"))
        .agg(F.count(F.lit(1)).alias("n_feed"))
    )
    export_side = (
        staging.where(F.col("animal_id").isNotNull() & F.col("animal_type").isNotNull() & F.col("timestmp").isNotNull())
        .groupBy("animal_id", "animal_type", F.col("timestmp").alias("event_time"))
        .agg(F.count(F.lit(1)).alias("n_export"))
    )
    joined = lookup(feed_side, export_side, ["animal_id", "animal_type", "event_time"], how="left")
    return joined.select(
        "animal_id", "animal_type", "event_time", F.col("n_feed").cast("long"), F.coalesce(F.col("n_export"), F.lit(0)).cast("long").alias("n_export")
    )


def outcome_code_map(cells: DataFrame, codes: DataFrame) -> DataFrame:
    """Each export line's outcome label with its code from ``codes`` (null when none matches).

    A label listed twice keeps its smallest code, so every line stays one row.
    """
    per_label = codes.groupBy("label").agg(F.min("code").alias("outcome_code"))
    joined = lookup(cells.select("src_line", "outcome_type"), per_label, {"outcome_type": "label"}, how="left")
    return joined.select("src_line", "outcome_type", F.col("outcome_code").cast("int"))
