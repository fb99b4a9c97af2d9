"""Staged star: staging rows, three dimensions with serial keys, and the fact.

The fact is found by natural-key lookup with SQL equality: a staging row
meets every animal row with the same ``(animal_id, animal_type, timestmp)``,
the outcome row of its ``(outcome_type, outcome_subtype)`` and the time row
of its ``(monthh, yearr)``.  Null never matches, so a row with a null in any
of these seven columns yields no fact, and k staging rows sharing the animal
key yield k * k facts (the animal dimension has one row per staging row).

The same construction serves the staging table of one export and the
accumulated staging table of earlier loads.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outcome_mart.operators.joins import lookup
from outcome_mart.operators.keys import column_bounds, first_seen_key, match_keys, max_existing_key
from outcome_mart.session import materialize

ANIMAL_KEY = ["animal_id", "animal_type", "timestmp"]
OUTCOME_PAIR = ["outcome_type", "outcome_subtype"]
TIME_PAIR = ["monthh", "yearr"]
ANIMAL_COLUMNS = [
    "animal_id",
    "animal_type",
    "animal_name",
    "dob",
    "breed",
    "color",
    "reprod",
    "gender",
    "timestmp",
]


@dataclass
class StagedStar:
    staging: DataFrame
    animal: DataFrame
    time: DataFrame
    outcome: DataFrame
    fact: DataFrame


def dim_animal(staging: DataFrame) -> DataFrame:
    """One animal row per staging row; ``animal_dim_key`` is the row's ``temp_key``."""
    return staging.select(F.col("temp_key").alias("animal_dim_key"), *ANIMAL_COLUMNS)


def dim_time(staging: DataFrame, key_bounds: tuple[int, int, int] | None = None) -> DataFrame:
    """Distinct ``(monthh, yearr)`` pairs numbered by their smallest ``temp_key``."""
    keyed = first_seen_key(staging, TIME_PAIR, "temp_key", "time_dim_key", bounds=key_bounds)
    return keyed.select("time_dim_key", *TIME_PAIR)


def dim_outcome(staging: DataFrame, key_bounds: tuple[int, int, int] | None = None) -> DataFrame:
    """Distinct ``(outcome_type, outcome_subtype)`` pairs numbered by their smallest ``temp_key``."""
    keyed = first_seen_key(staging, OUTCOME_PAIR, "temp_key", "outcome_dim_key", bounds=key_bounds)
    return keyed.select("outcome_dim_key", *OUTCOME_PAIR)


def fact(
    staging: DataFrame,
    animal: DataFrame,
    time: DataFrame,
    outcome: DataFrame,
    staging_bounds: tuple[int, int, int] | None = None,
    after: int = 0,
) -> DataFrame:
    """Facts by natural-key lookup, numbered from ``after`` + 1 by staging ``temp_key``, then ``animal_dim_key``.

    The time and outcome dimensions hold distinct label pairs; adaptive
    execution broadcasts them once their measured size is under the
    broadcast threshold and shuffles otherwise.
    """
    s = staging.select("temp_key", *ANIMAL_KEY, *OUTCOME_PAIR, *TIME_PAIR)
    s = s.join(outcome, OUTCOME_PAIR, "inner").join(time, TIME_PAIR, "inner")
    s = s.select("temp_key", *ANIMAL_KEY, "outcome_dim_key", "time_dim_key")
    if staging_bounds is None:
        staging_bounds = column_bounds(staging, "temp_key")
    keyed = match_keys(s, animal, ANIMAL_KEY, "temp_key", "animal_dim_key", "outcomesfact_key", after, staging_bounds)
    return keyed.select("outcomesfact_key", "outcome_dim_key", "animal_dim_key", "time_dim_key")


def build(staging: DataFrame, key_bounds: tuple[int, int, int] | None = None) -> StagedStar:
    """All four tables of the staged star as lazy plans over ``staging``.

    ``key_bounds`` = (lowest, highest, rows) of ``temp_key``, counted when not given.
    """
    if key_bounds is None:
        key_bounds = column_bounds(staging, "temp_key")
    animal = dim_animal(staging)
    time = dim_time(staging, key_bounds)
    outcome = dim_outcome(staging, key_bounds)
    return StagedStar(staging, animal, time, outcome, fact(staging, animal, time, outcome, key_bounds))


def fact_counts(staging: DataFrame, wanted: Column | None = None, by: str | None = None) -> DataFrame:
    """How many facts each animal key yields, without building the facts.

    A staging row with all seven lookup columns set meets one outcome row,
    one time row, and every animal row of its animal key; so a key yields as
    many facts as its complete rows times all its rows.  ``wanted`` limits
    the complete rows that count, and ``by`` splits them by one of their
    columns.  Keys without facts are left out.  Rows are counted in one
    grouping with partial sums, so a key that holds many rows stays cheap.
    Columns: the animal key, ``by`` and ``facts``.
    """
    has_key, complete = F.lit(True), F.lit(True) if wanted is None else wanted
    for c in ANIMAL_KEY:
        has_key &= F.col(c).isNotNull()
    for c in OUTCOME_PAIR + TIME_PAIR:
        complete &= F.col(c).isNotNull()
    groups = [*ANIMAL_KEY, by] if by else ANIMAL_KEY
    counted = staging.where(has_key).groupBy(*groups).agg(F.count("*").alias("rows"), F.count_if(complete).alias("complete"))
    # At most one row per value of ``by`` in a key.
    rows = F.sum("rows").over(Window.partitionBy(*ANIMAL_KEY)) if by else F.col("rows")
    return counted.withColumn("facts", F.col("complete") * rows).where("complete > 0").select(*groups, "facts")


# Warehouse table names of the staged star, in load order: staging first,
# dimensions next, the fact last.
STAGED_TABLES = ["temp_table", "animaldimension", "timingdimension", "outcomedimension", "outcomesfact"]


def load(staging: DataFrame, warehouse, key_bounds: tuple[int, int, int] | None = None) -> dict[str, int]:
    """Write the staged star: staging rows, the three dimensions, then the fact.

    Every table is replaced.  The staging rows are written first and read
    back, so the dimensions and the fact are built from the stored table
    instead of re-running the cleaning plan for each of them.
    ``key_bounds`` = (lowest, highest, rows) of ``temp_key``, counted from the
    stored rows when not given.
    """
    counts = {"temp_table": warehouse.replace(staging, "temp_table")}
    stored = warehouse.read("temp_table")
    bounds = key_bounds or column_bounds(stored, "temp_key")
    animal = dim_animal(stored)
    time = dim_time(stored, bounds)
    outcome = dim_outcome(stored, bounds)
    counts["animaldimension"] = warehouse.replace(animal, "animaldimension")
    counts["timingdimension"] = warehouse.replace(time, "timingdimension")
    counts["outcomedimension"] = warehouse.replace(outcome, "outcomedimension")
    facts = fact(stored, warehouse.read("animaldimension"), warehouse.read("timingdimension"), warehouse.read("outcomedimension"), bounds)
    counts["outcomesfact"] = warehouse.replace(facts, "outcomesfact")
    return counts


def _new_members(found: DataFrame, stored: DataFrame, key: str, pair: list[str]) -> DataFrame:
    """Rows of the dimension ``found`` that ``stored`` lacks, null equal to null, keyed after its largest key.

    ``found`` is numbered without gaps, so the new members keep their order
    and close up: each loses as many numbers as known members stand before it.
    """
    known = lookup(found, stored.select(*pair, F.lit(True).alias("known")), pair, null_safe=True, how="left")
    after = max_existing_key(stored, key)
    # A dimension holds the distinct pairs of its labels and is small.
    new = known.where("known is null")
    rank = F.row_number().over(Window.orderBy(key))
    return new.select((rank + F.lit(after)).cast("long").alias(key), *pair)


def append(staging: DataFrame, warehouse, bounds: tuple[int, int, int]) -> dict[str, int]:
    """Add a load to a stored staged star: staging rows, new dimension members, then its facts.

    ``staging`` has keys from 1 on, within ``bounds``; each load's keys follow
    those of the loads before.  Stored rows stay as they are, and new staging
    rows meet only animal rows of their own load, so an event that an earlier
    load brought is not multiplied.
    """
    after = max_existing_key(warehouse.read("temp_table"), "temp_key")
    shifted = staging.withColumn("temp_key", F.col("temp_key") + F.lit(after))
    counts = {"temp_table": warehouse.append(shifted, "temp_table")}
    rows = warehouse.read("temp_table").where(F.col("temp_key") > after)
    within = (bounds[0] + after, bounds[1] + after, bounds[2])
    counts["animaldimension"] = warehouse.append(dim_animal(rows), "animaldimension")
    for name, build_dimension, key, pair in (("timingdimension", dim_time, "time_dim_key", TIME_PAIR), ("outcomedimension", dim_outcome, "outcome_dim_key", OUTCOME_PAIR)):
        new = materialize(_new_members(build_dimension(rows, within), warehouse.read(name), key, pair))
        counts[name] = warehouse.append(new, name)
    last = max_existing_key(warehouse.read("outcomesfact"), "outcomesfact_key")
    own = warehouse.read("animaldimension").where(F.col("animal_dim_key") > after)
    facts = fact(rows, own, warehouse.read("timingdimension"), warehouse.read("outcomedimension"), within, last)
    counts["outcomesfact"] = warehouse.append(facts if warehouse.kind == "path" else materialize(facts), "outcomesfact")
    return counts


def described_facts(warehouse) -> DataFrame:
    """The stored facts with the values of their animal, time and outcome rows."""
    facts = warehouse.read("outcomesfact").join(warehouse.read("animaldimension"), "animal_dim_key")
    facts = facts.join(warehouse.read("timingdimension"), "time_dim_key").join(warehouse.read("outcomedimension"), "outcome_dim_key")
    return facts.select("outcomesfact_key", *ANIMAL_COLUMNS, *TIME_PAIR, *OUTCOME_PAIR)
