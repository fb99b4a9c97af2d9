"""Reports over the staged star, computed from its staging rows.

Every dimension of the staged star is a function of the staging table, and
so is the fact: a staging row with all seven lookup columns set yields one
fact per staging row sharing its animal key.  Each report below counts
those facts through per-key multiplicities (``fact_counts`` or a per-key
count joined to a per-key, per-band count) instead of materialising the
k * k pairs.  Every join here is between two aggregated tables, one row per
key, so a key that holds a large share of the lines does not skew a task.

The results equal SQL reports that join the stored fact to its dimensions;
``outcome_mart.plans.sql_statements`` states them that way, for DuckDB.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outcome_mart.functions.dates import age_band
from outcome_mart.operators.aggregates import running_total, share_within, top_k
from outcome_mart.plans.staged_star import ANIMAL_KEY, OUTCOME_PAIR, TIME_PAIR, fact_counts

ADOPTION = "Adoption"
CAT = "Cat"


def _complete() -> F.Column:
    c = F.lit(True)
    for name in ANIMAL_KEY + OUTCOME_PAIR + TIME_PAIR:
        c = c & F.col(name).isNotNull()
    return c


def animals_by_type(staging: DataFrame) -> DataFrame:
    """Per animal type, distinct animals with at least one fact of a non-null outcome."""
    return (
        staging.where(_complete())
        .groupBy("animal_type")
        .agg(F.count_distinct("animal_id").alias("count"))
    )


def repeat_animals(staging: DataFrame) -> DataFrame:
    """Number of animals with more than one fact (facts, not distinct outcomes)."""
    per_animal = fact_counts(staging).groupBy("animal_id").agg(F.sum("facts").alias("n"))
    return per_animal.where(F.col("n") > 1).agg(F.count(F.lit(1)).cast("long").alias("animals_with_morethan_one_count"))


def top_months(staging: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` month names with the most facts, years pooled; ties by month name."""
    per_month = fact_counts(staging, by="monthh").groupBy("monthh").agg(F.sum("facts").cast("long").alias("counter"))
    return top_k(per_month, "counter", "monthh", k)


def banded_facts(
    staging: DataFrame,
    as_of: str | _dt.date | None,
    outcome_label: str = ADOPTION,
    animal_type: str | None = None,
) -> DataFrame:
    """Facts of one outcome label, counted per (animal type, age band of the animal row).

    ``q`` = staging rows of a key that yield facts with this label; ``na`` =
    animal rows of that key in each band.  Facts per band = sum of q * na.
    """
    wanted = _complete() & (F.col("outcome_type") == F.lit(outcome_label))
    if animal_type is not None:
        wanted = wanted & (F.col("animal_type") == F.lit(animal_type))
    q = staging.where(wanted).groupBy(*ANIMAL_KEY).agg(F.count(F.lit(1)).alias("q"))
    keyed = staging.where(F.col("animal_id").isNotNull() & F.col("animal_type").isNotNull() & F.col("timestmp").isNotNull())
    if animal_type is not None:
        keyed = keyed.where(F.col("animal_type") == F.lit(animal_type))
    na = keyed.groupBy(*ANIMAL_KEY, age_band("dob", as_of).alias("band")).agg(F.count(F.lit(1)).alias("na"))
    return (
        q.join(na, ANIMAL_KEY, "inner")
        .groupBy("animal_type", "band")
        .agg(F.sum(F.col("q") * F.col("na")).cast("long").alias("n"))
    )


def adopted_cats_by_age(staging: DataFrame, as_of: str | _dt.date | None) -> DataFrame:
    """Cat adoption facts per age band of the animal at ``as_of``."""
    banded = banded_facts(staging, as_of, ADOPTION, CAT)
    return banded.select(F.col("band").alias("cat_age_grp"), F.col("n").alias("toalcount"))


def adopted_cats_total(staging: DataFrame) -> DataFrame:
    """Cat adoption facts in total; null when there are none."""
    wanted = (F.col("outcome_type") == F.lit(ADOPTION)) & (F.col("animal_type") == F.lit(CAT))
    return fact_counts(staging, wanted).agg(F.sum("facts").cast("long").alias("totaladoptedcats"))


def cumulative_outcomes(staging: DataFrame) -> DataFrame:
    """Facts per calendar day of the animal row's time, with the running total."""
    per_day = (
        fact_counts(staging)
        .groupBy(F.to_date("timestmp").alias("date_only"))
        .agg(F.sum("facts").cast("long").alias("outcomes"))
    )
    return running_total(per_day, "outcomes", "date_only", "cumulative_total").orderBy("date_only")


def adoption_age_bands_all(staging: DataFrame, as_of: str | _dt.date | None) -> DataFrame:
    """Adoption facts per animal type and age band, with each band's share of its type."""
    banded = banded_facts(staging, as_of, ADOPTION, None).select("animal_type", "band", F.col("n").alias("n_adoptions"))
    return share_within(banded, "n_adoptions", ["animal_type"], "share")
