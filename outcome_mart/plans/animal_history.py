"""Every version of each animal's description, with the dates it was valid.

A run of the feed describes each animal it holds.  ``compared`` meets the
versions that are current with the descriptions of the next run: a version
that still fits stays current, any other ends with the run, and new or changed
descriptions begin a version.  Versions that have ended are never read again.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outcome_mart import schemas
from outcome_mart.plans.stays import PLACEHOLDER_ID

DESCRIPTION = ["name", "dob", "animal_type", "breed", "color", "reprod", "gender"]
VERSION = schemas.struct(
    ("animal_id", schemas.S), ("valid_from", schemas.D), ("valid_to", schemas.D), *[(c, schemas.DAILY_DIM_ANIMAL[c].dataType) for c in DESCRIPTION]
)


def descriptions(clean: DataFrame) -> DataFrame:
    """Each animal of one run's cleaned records as its latest event describes it; the placeholder id is no animal."""
    animals = clean.where((F.col("animal_id") != PLACEHOLDER_ID) & F.col("animal_id").isNotNull())
    # In structs, null comes before any value.
    return animals.groupBy("animal_id").agg(F.max_by(F.struct(*DESCRIPTION), F.struct("datetime", "feed_ord")).alias("now"))


def compared(current: DataFrame, found: DataFrame) -> DataFrame:
    """One row per animal of ``current`` versions or of a run's descriptions: ``before``, ``now`` and whether the version goes on."""
    before = current.select("animal_id", "valid_from", F.struct(*DESCRIPTION).alias("before"))
    both = before.join(found, "animal_id", "full")
    goes_on = F.col("before").isNotNull() & F.col("before").eqNullSafe(F.col("now"))
    return both.withColumn("goes_on", goes_on)


def _versions(rows: DataFrame, description: str, valid_from, valid_to) -> DataFrame:
    dates = [F.lit(valid_from).cast("date").alias("valid_from") if not isinstance(valid_from, str) else F.col(valid_from), F.lit(valid_to).cast("date").alias("valid_to")]
    return rows.select("animal_id", *dates, f"{description}.*")


def ended(changes: DataFrame, run_date: _dt.date) -> DataFrame:
    """Versions that end with the run: their animal is gone or described anew."""
    return _versions(changes.where("before is not null and not goes_on"), "before", "valid_from", run_date)


def current(changes: DataFrame, run_date: _dt.date) -> DataFrame:
    """Versions that are current after the run."""
    begun = _versions(changes.where("now is not null and not goes_on"), "now", run_date, None)
    return _versions(changes.where("goes_on"), "before", "valid_from", None).unionByName(begun)
