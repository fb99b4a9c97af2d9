"""Declared schemas of every boundary: raw inputs, staging rows and star tables.

Nothing here infers types: text comes in as text and is typed by the
cleaning plans, and every table written to the warehouse is written with the
types declared below.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
SH = T.ShortType()
D = T.DateType()
NTZ = T.TimestampNTZType()


def struct(*fields: tuple[str, T.DataType] | tuple[str, T.DataType, bool]) -> T.StructType:
    out = []
    for f in fields:
        name, dtype = f[0], f[1]
        nullable = f[2] if len(f) > 2 else True
        out.append(T.StructField(name, dtype, nullable))
    return T.StructType(out)


# The twelve text columns of the outcome export, in file order.
EXPORT_TEXT_COLUMNS = [
    "animal_id",
    "name",
    "datetime",
    "monthyear",
    "date_of_birth",
    "outcome_type",
    "outcome_subtype",
    "animal_type",
    "sex_upon_outcome",
    "age_upon_outcome",
    "breed",
    "color",
]

# Header names of the CSV export, in the same order as EXPORT_TEXT_COLUMNS.
EXPORT_CSV_HEADERS = [
    "Animal ID",
    "Name",
    "DateTime",
    "MonthYear",
    "Date of Birth",
    "Outcome Type",
    "Outcome Subtype",
    "Animal Type",
    "Sex upon Outcome",
    "Age upon Outcome",
    "Breed",
    "Color",
]

EXPORT = struct(("src_line", L), *[(c, S) for c in EXPORT_TEXT_COLUMNS])

INTAKES = struct(
    ("intake_id", L),
    *[(c, S) for c in ("animal_id", "intake_time", "intake_type", "intake_condition", "animal_type", "age_upon_intake")],
)

# The eleven fields every feed record is projected onto (the feed has no subtype).
FEED_FIELDS = [
    "animal_id",
    "name",
    "datetime",
    "monthyear",
    "date_of_birth",
    "outcome_type",
    "animal_type",
    "sex_upon_outcome",
    "age_upon_outcome",
    "breed",
    "color",
]

FEED_RECORD_STRUCT = struct(*[(c, S) for c in FEED_FIELDS])

SNAPSHOT = struct(("run_date", D), ("feed_ord", L), *[(c, S) for c in FEED_FIELDS])

STAGING_COLUMNS = [
    "temp_key",
    "animal_id",
    "animal_type",
    "animal_name",
    "dob",
    "breed",
    "color",
    "reprod",
    "gender",
    "timestmp",
    "monthh",
    "yearr",
    "outcome_type",
    "outcome_subtype",
]

STAGING = struct(
    ("temp_key", L),
    ("animal_id", S),
    ("animal_type", S),
    ("animal_name", S),
    ("dob", D),
    ("breed", S),
    ("color", S),
    ("reprod", S),
    ("gender", S),
    ("timestmp", NTZ),
    ("monthh", S),
    ("yearr", I),
    ("outcome_type", S),
    ("outcome_subtype", S),
)

STAGING_LOADED = struct(*[(f.name, f.dataType) for f in STAGING.fields], ("loaded_at", NTZ))

# Daily star, as published to files and loaded into the warehouse.
DAILY_DIM_ANIMAL = struct(
    ("animal_key", L, False),
    ("animal_id", S),
    ("name", S),
    ("dob", D),
    ("reprod", S),
    ("gender", S),
    ("animal_type", S, False),
    ("breed", S),
    ("color", S),
    ("datetime", NTZ),
)
DAILY_DIM_DATE = struct(("date_key", L, False), ("year_recorded", SH, False), ("month_recorded", SH, False))
DAILY_DIM_OUTCOME = struct(("outcome_type_key", L, False), ("outcome_type", S, False))
DAILY_FACT = struct(("outcome_id", L, False), ("animal_key", L), ("date_key", L), ("outcome_type_key", L))

# Published file name and warehouse table name of each daily-star table.
DAILY_TABLES = [
    ("dim_animal", "animaldimension", DAILY_DIM_ANIMAL),
    ("dim_dates", "datedimension", DAILY_DIM_DATE),
    ("dim_outcome_types", "outcomedimension", DAILY_DIM_OUTCOME),
    ("fct_outcomes", "outcomesfact", DAILY_FACT),
]

# Staged star tables.
STAGED_DIM_ANIMAL = struct(
    ("animal_dim_key", L, False),
    ("animal_id", S),
    ("animal_type", S),
    ("animal_name", S),
    ("dob", D),
    ("breed", S),
    ("color", S),
    ("reprod", S),
    ("gender", S),
    ("timestmp", NTZ),
)
STAGED_DIM_TIME = struct(("time_dim_key", L, False), ("monthh", S), ("yearr", I))
STAGED_DIM_OUTCOME = struct(("outcome_dim_key", L, False), ("outcome_type", S), ("outcome_subtype", S))
STAGED_FACT = struct(
    ("outcomesfact_key", L, False), ("outcome_dim_key", L), ("animal_dim_key", L), ("time_dim_key", L)
)

# Row star tables.
ROW_OUTCOMES = struct(
    ("src_line", L),
    ("animal_id", S),
    ("name", S),
    ("datetime", NTZ),
    ("date_of_birth", S),
    ("outcome_type", S),
    ("outcome_subtype", S),
    ("animal_type", S),
    ("age_upon_outcome", S),
    ("breed", S),
    ("color", S),
    ("month", S),
    ("year", S),
    ("sex", S),
)
ROW_DIM_ANIMAL = struct(
    ("animal_id", S), ("name", S), ("date_of_birth", D), ("animal_type", S), ("breed", S), ("color", S)
)
ROW_DIM_TIME = struct(("date_id", L), ("datetime", NTZ), ("month", S), ("year", I))
ROW_DIM_OUTCOME = struct(("outcome_id", L), ("outcome_type", S), ("outcome_subtype", S))
ROW_FACT = struct(
    ("breed_id", L),
    ("animal_id", S),
    ("date_id", L),
    ("outcome_id", L),
    ("month", S),
    ("year", I),
    ("outcome_type", S),
)
