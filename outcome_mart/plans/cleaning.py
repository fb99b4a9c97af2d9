"""Cleaning plans: export cells to the shapes each star is built from.

Each function is one ``select`` over its input, so Catalyst fuses it into the
scan's stage and prunes whatever a downstream query does not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outcome_mart import schemas
from outcome_mart.functions.dates import checked, parse_iso_date, parse_iso_timestamp, parse_mdy_date, parse_mdy_timestamp
from outcome_mart.functions.text import NULL_TOKENS, fill_missing, missing_to_null, nullif_any, split_word
from outcome_mart.operators.keys import column_bounds, dense_rank_key

NAME_DEFAULT = "Name_less"
SUBTYPE_DEFAULT = "Not_Available"
# Whole-cell values of the sex text that mean "not known"; the second is a
# misspelling found in older loads and is treated the same way.
UNKNOWN_SEX = ("Unknown", "Unkown")


def clean_export(cells: DataFrame) -> DataFrame:
    """Split ``monthyear`` into ``month`` and ``year``, fill name and subtype.

    One row per export line, repeats kept; ``row_number`` is the 0-based rank
    of ``src_line``.  All other cells keep their text exactly.
    """
    month = split_word("monthyear", 0, "monthyear")
    year = split_word("monthyear", 1, "monthyear")
    cleaned = cells.select(
        "src_line",
        "animal_id",
        fill_missing("name", NAME_DEFAULT).alias("name"),
        "datetime",
        "date_of_birth",
        "outcome_type",
        fill_missing("outcome_subtype", SUBTYPE_DEFAULT).alias("outcome_subtype"),
        "animal_type",
        "sex_upon_outcome",
        "age_upon_outcome",
        "breed",
        "color",
        month.alias("month"),
        year.alias("year"),
    )
    keyed = dense_rank_key(cleaned, ["src_line"], "row_number", start=0)
    return keyed.select("row_number", *[c for c in cleaned.columns if c != "src_line"])


def strict_clean(cells: DataFrame, unknown_sex: tuple[str, ...] = UNKNOWN_SEX) -> DataFrame:
    """Complete export lines only, with the outcome time parsed.

    A line is kept when none of its twelve text cells is missing.  ``month``
    and ``year`` are the words of ``monthyear``; ``sex`` is the sex text with
    the unknown sentinel blanked out.
    """
    complete = cells.na.drop("any", subset=schemas.EXPORT_TEXT_COLUMNS)
    return complete.select(
        "src_line",
        "animal_id",
        "name",
        parse_mdy_timestamp("datetime").alias("datetime"),
        "date_of_birth",
        "outcome_type",
        "outcome_subtype",
        "animal_type",
        "age_upon_outcome",
        "breed",
        "color",
        split_word("monthyear", 0, "monthyear").alias("month"),
        split_word("monthyear", 1, "monthyear").alias("year"),
        nullif_any("sex_upon_outcome", list(unknown_sex)).alias("sex"),
    )


def staged_rows(cells: DataFrame) -> DataFrame:
    """Typed staging rows with warehouse names, still keyed by ``src_line``."""
    return cells.select(
        "src_line",
        "animal_id",
        "animal_type",
        fill_missing("name", NAME_DEFAULT).alias("animal_name"),
        parse_mdy_date("date_of_birth").alias("dob"),
        "breed",
        "color",
        split_word("sex_upon_outcome", 0, "sex_upon_outcome").alias("reprod"),
        split_word("sex_upon_outcome", 1, "sex_upon_outcome").alias("gender"),
        parse_mdy_timestamp("datetime").alias("timestmp"),
        split_word("monthyear", 0, "monthyear").alias("monthh"),
        checked(split_word("monthyear", 1, "monthyear").cast("int"), split_word("monthyear", 1, "monthyear"), "year").alias("yearr"),
        "outcome_type",
        fill_missing("outcome_subtype", SUBTYPE_DEFAULT).alias("outcome_subtype"),
    )


def staged_clean(cells: DataFrame, keep_src_line: bool = False) -> DataFrame:
    """Every export line as a typed staging row; ``temp_key`` = 1-based rank of ``src_line``."""
    return staged_clean_counted(cells, keep_src_line)[0]


def staged_clean_counted(cells: DataFrame, keep_src_line: bool = False) -> tuple[DataFrame, int]:
    """``staged_clean`` and its number of rows, so ``temp_key`` spans 1..n."""
    lo, hi, n = column_bounds(cells, "src_line")
    if lo is None:
        keyed = dense_rank_key(staged_rows(cells), ["src_line"], "temp_key", bounds=(0, 0, 0))
    else:
        keyed = dense_rank_key(staged_rows(cells), ["src_line"], "temp_key", bounds=(lo, hi, n))
    cols = schemas.STAGING_COLUMNS + (["src_line"] if keep_src_line else [])
    return keyed.select(*cols), n


def feed_clean(snapshot: DataFrame) -> DataFrame:
    """Typed rows of a feed snapshot: parsed times, month and year numbers, split sex.

    Fields equal to a null token are null first; ``name`` becomes
    ``Name_less`` when missing.  ``monthyear``, the sex text and the age text
    are dropped.
    """
    fields = snapshot.select(
        "run_date", "feed_ord", *[missing_to_null(c, NULL_TOKENS).alias(c) for c in schemas.FEED_FIELDS]
    )
    month_start = parse_iso_timestamp("monthyear")
    return fields.select(
        "run_date",
        "feed_ord",
        "animal_id",
        fill_missing("name", NAME_DEFAULT).alias("name"),
        parse_iso_timestamp("datetime").alias("datetime"),
        parse_iso_date("date_of_birth").alias("dob"),
        "outcome_type",
        "animal_type",
        "breed",
        "color",
        F.month(month_start).cast("smallint").alias("month_recorded"),
        F.year(month_start).cast("smallint").alias("year_recorded"),
        split_word("sex_upon_outcome", 0, "sex_upon_outcome").alias("reprod"),
        split_word("sex_upon_outcome", 1, "sex_upon_outcome").alias("gender"),
    )
