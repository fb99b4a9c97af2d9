"""Running aggregates along a global order, without a global window.

``previous_max`` gives each row the largest value among all rows before it
in a position order (for example: the latest event time seen before a line
arrived).  Like ``keys.dense_rank_key`` it works in equal-width buckets of
the position: a window per bucket for the rows inside it, and the running
maximum of the per-bucket maxima (one small job, one row per bucket) for
everything before the bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outcome_mart.operators.keys import ROWS_PER_BUCKET, bucket_of, bucket_plan, column_bounds
from outcome_mart.session import materialize

_B = "__ord_bucket"


def previous_max(df: DataFrame, order_col: str, value_col: str, out_col: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``out_col`` = max of ``value_col`` over rows with a smaller ``order_col`` (null if none).

    ``order_col`` must be integral and unique.
    """
    lo, hi, n = column_bounds(df, order_col)
    if lo is None:
        return df.withColumn(out_col, F.lit(None).cast(df.schema[value_col].dataType))
    _, width = bucket_plan(int(lo), int(hi), n, rows_per_bucket)
    with_b = df.withColumn(_B, bucket_of(order_col, int(lo), width))
    inside = Window.partitionBy(_B).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    # One row per bucket: the largest value of all buckets before it.
    before = Window.orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    maxima = with_b.groupBy(_B).agg(F.max(value_col).alias("__top"))
    carried = materialize(maxima.select(_B, F.max("__top").over(before).alias("__carry")))
    return (
        with_b.withColumn("__inside", F.max(value_col).over(inside))
        .join(carried, _B)
        .withColumn(out_col, F.greatest(F.col("__inside"), F.col("__carry")))
        .drop(_B, "__inside", "__carry")
    )
