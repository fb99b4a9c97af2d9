"""Integrity checks of star tables, returned as violation rows.

File and catalog tables accept duplicate keys, nulls in required columns and
orphan references without complaint, so loaders run these checks first and
refuse to write when any violation is not explicitly tolerated.  Each check
aggregates before it compares, so its output has one row per bad key value
(or per column), never one per table row.

Columns of every check: ``table_name, check_name, column_name, bad_value, n_rows``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VIOLATION_COLUMNS = ["table_name", "check_name", "column_name", "bad_value", "n_rows"]


def check_unique(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values held by more than one row (a null key counts as a value here too)."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.lit("unique").alias("check_name"),
            F.lit(key).alias("column_name"),
            F.col(key).cast("string").alias("bad_value"),
            F.col("n_rows").cast("long"),
        )
    )


def check_not_null(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """One row per required column holding nulls, with the number of null rows.

    All columns are counted in one pass over the table.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_rows")) for c in columns])).alias("v")
    )
    return stacked.where(F.col("v.n_rows") > 0).select(
        F.lit(table).alias("table_name"),
        F.lit("not_null").alias("check_name"),
        F.col("v.column_name").alias("column_name"),
        F.lit(None).cast("string").alias("bad_value"),
        F.col("v.n_rows").cast("long").alias("n_rows"),
    )


def check_foreign_key(fact: DataFrame, fact_table: str, fk: str, dim: DataFrame, pk: str) -> DataFrame:
    """Non-null fact key values with no dimension row, with their fact row counts.

    Fact keys are counted per value first, so the anti-join compares one
    row per distinct key on each side.
    """
    used = fact.where(F.col(fk).isNotNull()).groupBy(fk).agg(F.count(F.lit(1)).alias("n_rows"))
    keys = dim.select(F.col(pk).alias(fk)).distinct()
    return used.join(keys, fk, "left_anti").select(
        F.lit(fact_table).alias("table_name"),
        F.lit("foreign_key").alias("check_name"),
        F.lit(fk).alias("column_name"),
        F.col(fk).cast("string").alias("bad_value"),
        F.col("n_rows").cast("long"),
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def raise_on_violations(violations: DataFrame, tolerated: list[tuple[str, str, str]] | None = None, show: int = 20) -> None:
    """Fail when any violation is not in ``tolerated`` ((table, check, column) triples)."""
    bad = violations
    for table, check, column in tolerated or []:
        bad = bad.where(~((F.col("table_name") == table) & (F.col("check_name") == check) & (F.col("column_name") == column)))
    found = bad.limit(show).collect()
    if found:
        lines = "; ".join(f"{r.table_name}.{r.column_name} {r.check_name} {r.bad_value!r} x{r.n_rows}" for r in found)
        raise ValueError(f"integrity check failed: {lines}")
