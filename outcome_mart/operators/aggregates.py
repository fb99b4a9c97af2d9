"""Aggregation helpers: running totals, top-k, shares and group filters.

Each works on an already aggregated table - one row per group - so the
windows below see as many rows as there are groups, never event rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, value_col: str, order_col: str, out_col: str, partition_cols: list[str] | None = None) -> DataFrame:
    """Cumulative sum of ``value_col`` in ``order_col`` order (unique within a partition).

    Meant for one row per group (for example per calendar day), so an
    unpartitioned running total sees at most one row per day.
    """
    w = Window.orderBy(order_col) if not partition_cols else Window.partitionBy(*partition_cols).orderBy(order_col)
    w = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out_col, F.sum(value_col).over(w).cast("long"))


def top_k(df: DataFrame, value_col: str, key_col: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest ``value_col``, ties broken by ``key_col`` ascending.

    Spark plans it as a per-partition top-k followed by one small merge.
    """
    return df.orderBy(F.col(value_col).desc(), F.col(key_col).asc_nulls_last()).limit(k)


def share_within(df: DataFrame, value_col: str, group_cols: list[str], out_col: str, scale: float = 1.0) -> DataFrame:
    """``scale * value / sum(value)`` within each group of ``group_cols`` (all rows when empty), as a double."""
    w = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy()
    total = F.sum(value_col).over(w)
    return df.withColumn(out_col, F.lit(scale) * F.col(value_col).cast("double") / total.cast("double"))


def percent_of_total(df: DataFrame, value_col: str, out_col: str = "percentage") -> DataFrame:
    """Each row's share of the column total, times 100, as a double."""
    return share_within(df, value_col, [], out_col, scale=100.0)


def having(df: DataFrame, group_cols: list[str], agg: Column, predicate) -> DataFrame:
    """Groups whose aggregate passes ``predicate`` (``GROUP BY .. HAVING``)."""
    return df.groupBy(*group_cols).agg(agg.alias("__agg")).where(predicate(F.col("__agg")))


def count_rows(df: DataFrame, out_col: str) -> DataFrame:
    """One-row count of ``df``; 0 on no rows."""
    return df.agg(F.count(F.lit(1)).cast("long").alias(out_col))
