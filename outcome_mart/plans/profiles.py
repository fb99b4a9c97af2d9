"""Profiles of the outcome events: mixes, histories, transitions and sketches.

All inputs are the cleaned export (``cleaning.staged_clean`` rows or export
cells).  Every profile aggregates first - partial aggregation on the map
side - and runs windows only over the aggregated rows (per day, per month,
per group), so no window ever holds raw event rows of a whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outcome_mart import schemas
from outcome_mart.functions.dates import age_band, parse_mdy_timestamp
from outcome_mart.operators.aggregates import running_total, share_within
from outcome_mart.operators.joins import lookup
from outcome_mart.operators.keys import column_bounds, first_seen_key
from outcome_mart.operators.ordered import previous_max

# log2 of the register count of the distinct-count sketches: 2^16 registers
# give a relative standard error near 0.4%, and small sets are counted exactly.
SKETCH_LG_K = 16
# Relative accuracy of approximate percentiles: rank error at most n / 10000.
PERCENTILE_ACCURACY = 10000


def monthly_outcome_mix(staging: DataFrame) -> DataFrame:
    """Outcomes per calendar month of the event time and outcome type, with shares of the month."""
    counts = staging.groupBy(
        F.year("timestmp").cast("int").alias("year"), F.month("timestmp").cast("int").alias("month"), "outcome_type"
    ).agg(F.count(F.lit(1)).alias("n_outcomes"))
    return share_within(counts, "n_outcomes", ["year", "month"], "share")


def outcome_mix_by_type(staging: DataFrame) -> DataFrame:
    """Outcomes per animal type and outcome type, with shares within the animal type."""
    counts = staging.groupBy("animal_type", "outcome_type").agg(F.count(F.lit(1)).alias("n_outcomes"))
    return share_within(counts, "n_outcomes", ["animal_type"], "share")


def animal_outcome_history(staging: DataFrame, order_col: str = "temp_key") -> DataFrame:
    """Per animal: outcomes, distinct outcome types, first and last time, latest outcome type.

    The latest outcome is that of the line with the largest time, ties going
    to the larger ``order_col`` (``temp_key``, or ``src_line``, which orders
    lines the same way).  All of it is one partial aggregation.
    """
    return (
        staging.where(F.col("animal_id").isNotNull())
        .groupBy("animal_id")
        .agg(
            F.count(F.lit(1)).alias("n_outcomes"),
            F.count_distinct("outcome_type").alias("n_types"),
            F.min("timestmp").alias("first_outcome_at"),
            F.max("timestmp").alias("last_outcome_at"),
            F.max_by("outcome_type", F.struct("timestmp", order_col)).alias("last_outcome_type"),
        )
    )


# The id that stands for all unidentified animals.
UNIDENTIFIED = "A00000000"

# Width in hours of the time slices an animal's lines are split into before
# pairing consecutive lines.
PAIR_CHUNK_HOURS = 1


def consecutive_pairs(staging: DataFrame, order_col: str = "temp_key", chunk_hours: int = PAIR_CHUNK_HOURS) -> DataFrame:
    """Pairs of consecutive lines of each animal (time, then ``order_col`` order).

    Columns: ``from_type, to_type, from_time, to_time``, and the earlier
    line's ``from_animal_type`` and ``from_dob``.  An animal's lines
    are split into time slices of ``chunk_hours`` (counted on the zone-free
    time, so the split does not depend on the session time zone).  Pairs
    inside a slice come from a window over that (animal, slice) group; the
    pair that crosses from one active slice to the next joins the last line
    of the earlier slice to the first of the later, taken from a table with
    one row per (animal, slice).  So an id that holds a large share of all
    lines is spread over its slices instead of sitting in one task, and the
    per-animal table has at most one row per active slice.  Lines without
    an animal id take no part.
    """
    rows = staging.where(F.col("animal_id").isNotNull()).select(
        "animal_id",
        F.floor(F.expr("timestampdiff(HOUR, TIMESTAMP_NTZ'1900-01-01 00:00:00', timestmp)") / F.lit(chunk_hours)).alias("day"),
        "timestmp",
        F.col(order_col).alias("__ord"),
        "outcome_type",
        "animal_type",
        "dob",
    )
    order = F.struct("timestmp", "__ord")
    in_day = Window.partitionBy("animal_id", "day").orderBy("timestmp", "__ord")
    within = (
        rows.withColumn("rn", F.row_number().over(in_day))
        .withColumn("from_type", F.lag("outcome_type").over(in_day))
        .withColumn("from_time", F.lag("timestmp").over(in_day))
        .withColumn("from_animal_type", F.lag("animal_type").over(in_day))
        .withColumn("from_dob", F.lag("dob").over(in_day))
        .where(F.col("rn") > 1)
        .select(
            "from_type", F.col("outcome_type").alias("to_type"), "from_time", F.col("timestmp").alias("to_time"), "from_animal_type", "from_dob"
        )
    )
    days = rows.groupBy("animal_id", "day").agg(
        F.min_by(F.struct("outcome_type", "timestmp", "animal_type", "dob"), order).alias("first"),
        F.max_by(F.struct("outcome_type", "timestmp", "animal_type", "dob"), order).alias("last"),
    )
    by_day = Window.partitionBy("animal_id").orderBy("day")
    across = (
        days.withColumn("rn", F.row_number().over(by_day))
        .withColumn("prev", F.lag("last").over(by_day))
        .where(F.col("rn") > 1)
        .select(
            F.col("prev.outcome_type").alias("from_type"),
            F.col("first.outcome_type").alias("to_type"),
            F.col("prev.timestmp").alias("from_time"),
            F.col("first.timestmp").alias("to_time"),
            F.col("prev.animal_type").alias("from_animal_type"),
            F.col("prev.dob").alias("from_dob"),
        )
    )
    return within.unionByName(across)


def _events(staging: DataFrame, order_col: str) -> DataFrame:
    """Distinct outcome events of identified animals: a repeated line is one event, and the placeholder id no animal."""
    known = staging.where(F.col("animal_id") != F.lit(UNIDENTIFIED))
    return known.groupBy("animal_id", "timestmp", "outcome_type", "animal_type", "dob").agg(F.min(order_col).alias(order_col))


def outcome_transitions(staging: DataFrame, order_col: str = "temp_key") -> DataFrame:
    """How often one outcome type follows another for the same animal; null is a type of its own."""
    pairs = consecutive_pairs(staging, order_col)
    return pairs.groupBy("from_type", "to_type").agg(F.count(F.lit(1)).alias("n_transitions"))


def outcome_intervals(staging: DataFrame, order_col: str = "temp_key") -> DataFrame:
    """Days between consecutive outcomes of one animal, per (from type, to type): count, mean, longest."""
    gap = F.expr("timestampdiff(SECOND, from_time, to_time)") / F.lit(86400.0)
    pairs = consecutive_pairs(_events(staging, order_col), order_col).withColumn("gap_days", gap)
    return pairs.groupBy("from_type", "to_type").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg("gap_days").alias("avg_gap_days"),
        F.max("gap_days").alias("max_gap_days"),
    )


def adoption_returns_by_band(staging: DataFrame, within_days: int = 30, order_col: str = "temp_key") -> DataFrame:
    """As ``adoption_returns``, split by the animal's age band on the day of the adoption."""
    events = _events(staging, order_col)
    adoptions = (
        events.where(F.col("outcome_type") == F.lit("Adoption"))
        .groupBy("animal_type", age_band("dob", F.to_date("timestmp")).alias("band"))
        .agg(F.count(F.lit(1)).alias("n_adoptions"))
    )
    gap = F.expr("timestampdiff(SECOND, from_time, to_time)")
    returned = (
        consecutive_pairs(events, order_col)
        .where((F.col("from_type") == F.lit("Adoption")) & gap.between(1, within_days * 86400))
        .groupBy(F.col("from_animal_type").alias("animal_type"), age_band("from_dob", F.to_date("from_time")).alias("band"))
        .agg(F.count(F.lit(1)).alias("n_returned"))
    )
    joined = lookup(adoptions, returned, ["animal_type", "band"], null_safe=True, how="left")
    n_returned = F.coalesce(F.col("n_returned"), F.lit(0))
    return joined.select(
        "animal_type",
        "band",
        F.col("n_adoptions").cast("long"),
        n_returned.cast("long").alias("n_returned"),
        (n_returned.cast("double") / F.col("n_adoptions").cast("double")).alias("return_rate"),
    )


def adoption_returns(staging: DataFrame, within_days: int = 30, order_col: str = "temp_key") -> DataFrame:
    """Per animal type: adoptions, and those followed by another outcome of the animal within ``within_days``.

    An outcome after an adoption means the adopted animal came back to the
    shelter; ``return_rate`` is the share of adoptions that did so in time.
    The animal type is that of the adoption line.
    """
    events = _events(staging, order_col)
    adoptions = (
        events.where(F.col("outcome_type") == F.lit("Adoption"))
        .groupBy("animal_type")
        .agg(F.count(F.lit(1)).alias("n_adoptions"))
    )
    gap = F.expr("timestampdiff(SECOND, from_time, to_time)")
    returned = (
        consecutive_pairs(events, order_col)
        .where((F.col("from_type") == F.lit("Adoption")) & gap.between(1, within_days * 86400))
        .groupBy(F.col("from_animal_type").alias("animal_type"))
        .agg(F.count(F.lit(1)).alias("n_returned"))
    )
    joined = lookup(adoptions, returned, ["animal_type"], null_safe=True, how="left")
    return joined.select(
        "animal_type",
        F.col("n_adoptions").cast("long"),
        F.coalesce(F.col("n_returned"), F.lit(0)).cast("long").alias("n_returned"),
        (F.coalesce(F.col("n_returned"), F.lit(0)).cast("double") / F.col("n_adoptions").cast("double")).alias("return_rate"),
    )


def breed_adoption_rates(staging: DataFrame) -> DataFrame:
    """Adoption share per animal type and main breed (text before the first ``/``).

    Only lines with an outcome type count.  ``rank_in_type`` orders the
    breeds of one animal type by ``(adoptions + 1) / (lines + 2)``, which
    draws the rates of few lines towards one half, then by lines and name;
    the window runs over one row per breed.
    """
    rows = staging.where(F.col("outcome_type").isNotNull()).select(
        "animal_type", F.split(F.col("breed"), "/").getItem(0).alias("main_breed"), "outcome_type"
    )
    counts = rows.groupBy("animal_type", "main_breed").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(F.col("outcome_type") == F.lit("Adoption")).alias("n_adoptions")
    )
    rated = counts.withColumn(
        "adoption_rate", F.col("n_adoptions").cast("double") / F.col("n_lines").cast("double")
    )
    w = Window.partitionBy("animal_type").orderBy(((F.col("n_adoptions") + 1) / (F.col("n_lines") + 2)).desc(), F.col("n_lines").desc(), F.col("main_breed").asc_nulls_last())
    return rated.withColumn("rank_in_type", F.row_number().over(w).cast("long")).select(
        "animal_type", "main_breed", F.col("n_lines").cast("long"), F.col("n_adoptions").cast("long"), "adoption_rate", "rank_in_type"
    )


def daily_outcomes_by_type_running(staging: DataFrame) -> DataFrame:
    """Outcomes per (outcome type, day) with each type's running total over its days."""
    per_day = (
        staging.where(F.col("outcome_type").isNotNull())
        .groupBy("outcome_type", F.to_date("timestmp").alias("event_date"))
        .agg(F.count(F.lit(1)).alias("outcomes"))
    )
    return running_total(per_day, "outcomes", "event_date", "running_total", partition_cols=["outcome_type"])


def _approx_distinct(c: str) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), SKETCH_LG_K)).cast("long")


def approx_animals_by_type(cells: DataFrame) -> DataFrame:
    """Estimated distinct animal ids per animal type (mergeable sketches, one per type)."""
    return cells.groupBy("animal_type").agg(_approx_distinct("animal_id").alias("approx_animals"))


def approx_monthly_distinct_animals(staging: DataFrame) -> DataFrame:
    """Estimated distinct animal ids per calendar month of the event time."""
    return staging.groupBy(
        F.year("timestmp").cast("int").alias("year"), F.month("timestmp").cast("int").alias("month")
    ).agg(_approx_distinct("animal_id").alias("approx_animals"))


def approx_age_quantiles(staging: DataFrame) -> DataFrame:
    """Per animal type: lines, and approximate median and 90th percentile of age at outcome in days."""
    aged = staging.where(F.col("dob").isNotNull() & F.col("timestmp").isNotNull()).select(
        "animal_type", F.datediff(F.to_date("timestmp"), F.col("dob")).alias("age_days")
    )
    q = F.percentile_approx("age_days", [0.5, 0.9], PERCENTILE_ACCURACY)
    return aged.groupBy("animal_type").agg(F.count(F.lit(1)).alias("n_lines"), q.alias("q")).select(
        "animal_type", "n_lines", F.col("q")[0].cast("int").alias("p50_days"), F.col("q")[1].cast("int").alias("p90_days")
    )


def export_lateness_profile(cells: DataFrame) -> DataFrame:
    """Lines per lateness in whole days: how far a line's time lies behind the latest earlier line."""
    timed = cells.select("src_line", parse_mdy_timestamp("datetime").alias("ts"))
    seen = previous_max(timed, "src_line", "ts", "latest_before")
    late = F.when(
        F.col("latest_before") > F.col("ts"),
        F.floor(F.expr("timestampdiff(SECOND, ts, latest_before)") / F.lit(86400)),
    ).otherwise(F.lit(0))
    return seen.groupBy(late.cast("long").alias("lateness_days")).agg(F.count(F.lit(1)).alias("n_lines"))


def duplicate_event_report(cells: DataFrame) -> DataFrame:
    """Groups of export lines equal in all twelve cells (null equal to null), with their line range."""
    return (
        cells.groupBy(*schemas.EXPORT_TEXT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n_lines"), F.min("src_line").alias("first_src_line"), F.max("src_line").alias("last_src_line"))
        .where(F.col("n_lines") > 1)
        .select("first_src_line", "last_src_line", "animal_id", "datetime", "n_lines")
    )


def first_seen_keys(cells: DataFrame) -> DataFrame:
    """Dense keys of distinct (animal type, breed) pairs in order of first appearance."""
    bounds = column_bounds(cells, "src_line")
    keyed = first_seen_key(cells, ["animal_type", "breed"], "src_line", "breed_key", bounds=bounds if bounds[0] is not None else None)
    return keyed.select("breed_key", "animal_type", "breed")
