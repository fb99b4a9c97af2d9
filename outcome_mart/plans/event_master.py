"""One master table of outcome events, each with its best known values from several sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outcome_mart.plans.cleaning import NAME_DEFAULT, SUBTYPE_DEFAULT

VALUES = ["animal_type", "animal_name", "dob", "breed", "color", "reprod", "gender", "outcome_type", "outcome_subtype"]
# Stand-ins that cleaning writes for missing cells, by column.
STAND_INS = {"animal_name": NAME_DEFAULT, "outcome_subtype": SUBTYPE_DEFAULT}


def from_feed(clean: DataFrame) -> DataFrame:
    """Cleaned feed records as a source; the feed has no subtypes."""
    return clean.select("animal_id", F.col("datetime").alias("event_time"), F.col("feed_ord").alias("place"), F.col("name").alias("animal_name"),
                        F.lit(None).cast("string").alias("outcome_subtype"), *[c for c in VALUES if c not in STAND_INS])


def from_staging(rows: DataFrame, order: str) -> DataFrame:
    """Staging rows as a source, the latest being the one of the greatest ``order``."""
    return rows.select("animal_id", F.col("timestmp").alias("event_time"), F.col(order).alias("place"), *VALUES)


def event_master(sources: list[DataFrame]) -> DataFrame:
    """One row per event (animal id without outer spaces, time) in any of ``sources``, the most trusted first.

    Of a source's rows for an event only the last counts.  Each value comes
    from the first source that knows it; text stays as it is.  Rows without
    id or time are no events.  All sources meet in one grouping, so an event
    costs one row per source however many sources there are.
    """
    kept = []
    for rank, rows in enumerate(sources):
        known = [F.nullif(F.col(c), F.lit(STAND_INS[c])).alias(c) if c in STAND_INS else F.col(c) for c in VALUES]
        kept.append(rows.select(F.trim("animal_id").alias("animal_id"), "event_time", F.lit(rank).alias("source"), "place", F.struct(*known).alias("known")))
    events = reduce(DataFrame.unionByName, kept).where("animal_id is not null and event_time is not null").groupBy("animal_id", "event_time")
    last = events.agg(*[F.max_by("known", F.when(F.col("source") == rank, F.col("place"))).alias(f"source_{rank}") for rank in range(len(sources))])
    best = {c: [F.col(f"source_{rank}.{c}") for rank in range(len(sources))] for c in VALUES}
    for c, stand_in in STAND_INS.items():
        best[c].append(F.lit(stand_in))
    held = sum((F.col(f"source_{rank}").isNotNull().cast("int") for rank in range(len(sources))), F.lit(0))
    return last.select("animal_id", "event_time", *[F.coalesce(*values).alias(c) for c, values in best.items()], held.alias("n_sources"))
