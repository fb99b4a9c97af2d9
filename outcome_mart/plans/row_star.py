"""Row star: complete export lines keyed by their line position.

Every kept line gives one row of the ``outcomes`` table, one time row, one
outcome row and one fact, all keyed ``src_line + 1`` (so dropped lines leave
gaps).  The fact and those two dimensions are projections of the same line,
so they are written as ``select``s - no self-join.  The animal dimension
keeps one row per animal: its first complete line.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outcome_mart.functions.dates import age_band, checked, parse_mdy_date
from outcome_mart.operators.aggregates import percent_of_total, top_k

ROW_TABLES = ["outcomes", "dimension_animal", "dimension_time", "dimension_outcometype", "factanimal"]


def line_key() -> F.Column:
    return (F.col("src_line") + F.lit(1)).cast("long")


def dim_animal(lines: DataFrame) -> DataFrame:
    """One row per ``animal_id`` from its line with the smallest ``src_line``.

    ``min_by`` is a partial aggregate, so an id holding many lines is
    combined on the map side before the shuffle.
    """
    first = lines.groupBy("animal_id").agg(
        F.min_by(F.struct("name", "date_of_birth", "animal_type", "breed", "color"), "src_line").alias("r")
    )
    return first.select(
        "animal_id",
        F.col("r.name").alias("name"),
        parse_mdy_date(F.col("r.date_of_birth")).alias("date_of_birth"),
        F.col("r.animal_type").alias("animal_type"),
        F.col("r.breed").alias("breed"),
        F.col("r.color").alias("color"),
    )


def int_year() -> F.Column:
    """The year text as an integer; text that is not an integer fails the job."""
    return checked(F.col("year").cast("int"), F.col("year"), "year")


def dim_time(lines: DataFrame) -> DataFrame:
    """One time row per line: ``date_id``, the parsed time, month text and integer year."""
    return lines.select(line_key().alias("date_id"), "datetime", "month", int_year().alias("year"))


def dim_outcome(lines: DataFrame) -> DataFrame:
    """One outcome row per line: ``outcome_id`` with the type and subtype text."""
    return lines.select(line_key().alias("outcome_id"), "outcome_type", "outcome_subtype")


def fact(lines: DataFrame) -> DataFrame:
    """One fact per line; ``breed_id`` = ``date_id`` = ``outcome_id`` = ``src_line + 1``."""
    k = line_key()
    return lines.select(
        k.alias("breed_id"),
        "animal_id",
        k.alias("date_id"),
        k.alias("outcome_id"),
        "month",
        int_year().alias("year"),
        "outcome_type",
    )


def load(lines: DataFrame, warehouse, mode: str = "replace") -> dict[str, int]:
    """Write ``outcomes``, the three dimensions, then ``factanimal``.

    ``mode`` is ``replace`` (default) or ``append``.  The lines are written
    first and read back, so the other tables come from the stored rows.
    """
    if mode not in ("replace", "append"):
        raise ValueError(f"mode must be 'replace' or 'append', not {mode!r}")
    write = warehouse.replace if mode == "replace" else warehouse.append
    counts = {"outcomes": write(lines, "outcomes")}
    stored = warehouse.read("outcomes") if mode == "replace" else lines
    counts["dimension_animal"] = write(dim_animal(stored), "dimension_animal")
    counts["dimension_time"] = write(dim_time(stored), "dimension_time")
    counts["dimension_outcometype"] = write(dim_outcome(stored), "dimension_outcometype")
    counts["factanimal"] = write(fact(stored), "factanimal")
    return counts


# --- reports over the row star ---------------------------------------------
# The fact and the time dimension hold one row per line of ``outcomes``, so
# counts per month, outcome type or timestamp are taken from those lines.


def animals_by_type(animal_dim: DataFrame) -> DataFrame:
    """Distinct animals per type in the animal dimension."""
    return animal_dim.groupBy("animal_type").agg(F.count_distinct("animal_id").alias("total_animals"))


def multi_outcome_animals(lines: DataFrame) -> DataFrame:
    """Animals whose facts carry more than one distinct outcome type."""
    per_animal = lines.groupBy("animal_id").agg(F.count_distinct("outcome_type").alias("n"))
    return per_animal.where(F.col("n") > 1).agg(F.count(F.lit(1)).cast("long").alias("animals_with_multiple_outcomes"))


def top_months(lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` month names with the most facts, years pooled; ties by month name."""
    per_month = lines.groupBy("month").agg(F.count(F.lit(1)).alias("total_outcomes"))
    return top_k(per_month, "total_outcomes", "month", k)


def outcomes_by_time(lines: DataFrame) -> DataFrame:
    """Facts per distinct outcome time, in time order (a plain count per instant)."""
    return lines.groupBy(F.col("datetime").alias("ts")).agg(F.count(F.lit(1)).alias("cumulative_total")).orderBy("ts")


def adoption_share(
    lines: DataFrame,
    animal_dim: DataFrame,
    as_of: str | _dt.date | None,
    label: str = "Adoption",
    animal_type: str | None = None,
) -> DataFrame:
    """Facts with outcome ``label`` per age band of their animal row, with percentages.

    Facts are counted per animal before the join, so the join sees one row
    per animal on each side however many lines an animal has.
    """
    per_animal = lines.where(F.col("outcome_type") == F.lit(label)).groupBy("animal_id").agg(F.count(F.lit(1)).alias("n"))
    animals = animal_dim
    if animal_type is not None:
        animals = animals.where(F.col("animal_type") == F.lit(animal_type))
    banded = per_animal.join(animals, "animal_id", "inner").groupBy(age_band("date_of_birth", as_of).alias("age")).agg(
        F.sum("n").cast("long").alias("total")
    )
    return percent_of_total(banded, "total", "percentage")
