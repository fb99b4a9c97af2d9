"""A report of export cells that would stop a load or distort its reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outcome_mart import schemas
from outcome_mart.functions.dates import MDY_DATE, MDY_TIMESTAMP


def _try_time(cell: str, layout: str) -> Column:
    return F.try_to_timestamp(F.col(cell), F.lit(layout)).cast("timestamp_ntz")


def export_quality_report(cells: DataFrame, codes: DataFrame) -> DataFrame:
    """One row per export line, column and problem, with the cell's text; missing cells have none.

    * ``unreadable``: a time, date, month or sex text that staging cannot read;
    * ``birth_after_outcome``: a birth date after the outcome's date;
    * ``other_month``: ``monthyear`` is not the month of the outcome's time;
    * ``unknown_label``: an outcome type that ``codes`` (code, label) lacks;
    * ``padded``: text that begins or ends with a space.
    """
    time, born = _try_time("datetime", MDY_TIMESTAMP), F.to_date(_try_time("date_of_birth", MDY_DATE))
    month, sex = F.split("monthyear", " "), F.split("sex_upon_outcome", " ")
    year = F.get(month, F.lit(1))
    problems = [
        ("datetime", "unreadable", time.isNull()),
        ("date_of_birth", "unreadable", born.isNull()),
        ("monthyear", "unreadable", (F.size(month) > 2) | (year.isNotNull() & year.try_cast("int").isNull())),
        ("sex_upon_outcome", "unreadable", F.size(sex) > 2),
        ("date_of_birth", "birth_after_outcome", born > F.to_date(time)),
        ("monthyear", "other_month", F.col("monthyear") != F.date_format(time, "MMM yyyy")),
        ("outcome_type", "unknown_label", F.col("label").isNull()),
        *[(c, "padded", F.col(c).startswith(" ") | F.col(c).endswith(" ")) for c in schemas.EXPORT_TEXT_COLUMNS],
    ]
    found = [
        F.when(F.col(c).isNotNull() & holds, F.struct(F.lit(c).alias("column_name"), F.lit(name).alias("problem"), F.col(c).alias("cell")))
        for c, name, holds in problems
    ]
    labels = codes.select("label").distinct()
    labelled = cells.join(labels, cells["outcome_type"] == labels["label"], "left")
    return labelled.select("src_line", F.explode(F.array_compact(F.array(*found))).alias("found")).select("src_line", "found.*")
