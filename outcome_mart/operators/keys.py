"""Surrogate keys: dense numbering in a stated order, without a global window.

A warehouse key here is "the rank of a row in some total order": 1-based
rank of the export line, first-seen order of a distinct tuple, or the order
of the facts.  ``row_number()`` over an unpartitioned window would move the
whole table into one task, and ``monotonically_increasing_id`` leaves gaps.

``dense_rank_key`` computes the rank as a two-level prefix count instead:

1. each row gets a bucket, an equal-width slice of the leading order column
   (positions, offsets and ranks are spread evenly, so buckets are even);
2. a ``row_number()`` window partitioned by bucket ranks rows inside it;
3. rows per bucket are counted first, in one small job with partial
   aggregation, and a running sum over those counts - one row per bucket -
   gives each bucket's offset;
4. the offsets are stored as a table, joined by bucket and added to the
   local rank.

Counting in a job of its own keeps the input out of the final plan a
second time: keys built on keys (dimensions of a keyed extract, facts of
keyed dimensions) would otherwise double the plan at every level.

The result depends only on the data, not on how the input is split, so a
recomputed partition after an executor loss gets the same keys.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outcome_mart.operators.joins import lookup
from outcome_mart.session import materialize

# Target rows per bucket; one bucket is ranked inside one task, so this
# keeps a task's sort near half a gigabyte for rows of about a kilobyte.
ROWS_PER_BUCKET = 500_000

_B = "__key_bucket"
_N = "__key_bucket_rows"
_OFF = "__key_bucket_offset"
_RN = "__key_local_rank"


def bucket_plan(lo: int, hi: int, n: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> tuple[int, int]:
    """Number of buckets and bucket width for an integral column in [lo, hi] with n rows."""
    buckets = max(1, math.ceil(n / max(1, rows_per_bucket)))
    width = max(1, math.ceil((hi - lo + 1) / buckets))
    return buckets, width


def bucket_of(lead: str, lo: int, width: int) -> Column:
    """Equal-width bucket of an integral column: ``(lead - lo) div width``."""
    return F.expr(f"(cast(`{lead}` as bigint) - {int(lo)}) div {int(width)}")


def column_bounds(df: DataFrame, lead: str) -> tuple[int | None, int | None, int]:
    """Smallest and largest value and the row count of an integral column."""
    row = df.agg(F.min(lead).alias("lo"), F.max(lead).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    return row["lo"], row["hi"], int(row["n"])


def dense_rank_key(
    df: DataFrame,
    order_cols: list[str],
    key_col: str,
    start: int = 1,
    bounds: tuple[int, int, int] | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``key_col`` = start, start+1, ... in the order of ``order_cols``.

    ``order_cols`` must be a total order (no two rows equal on all of them)
    and the first one integral.  ``bounds`` = (lowest, highest, rows) of the
    first column, when the caller already knows them; otherwise one small
    aggregate computes them.
    """
    lead = order_cols[0]
    if bounds is None:
        lo, hi, n = column_bounds(df, lead)
    else:
        lo, hi, n = bounds
    if lo is None or n == 0:
        return df.withColumn(key_col, F.lit(None).cast("long")).where(F.lit(False))
    buckets, width = bucket_plan(int(lo), int(hi), int(n), rows_per_bucket)
    with_b = df.withColumn(_B, bucket_of(lead, int(lo), width))
    # With one bucket every offset is 0, so no counting job is needed.
    offsets = bucket_offsets(with_b, F.count("*")) if buckets > 1 else _zero_offsets(df.sparkSession)
    local = F.row_number().over(Window.partitionBy(_B).orderBy(*[F.col(c).asc_nulls_first() for c in order_cols]))
    ranked = with_b.withColumn(_RN, local)
    return (
        ranked.join(offsets, _B)
        .withColumn(key_col, (F.col(_OFF) + F.col(_RN) + F.lit(start - 1)).cast("long"))
        .drop(_B, _OFF, _RN)
    )


def bucket_offsets(with_b: DataFrame, amount: Column) -> DataFrame:
    """The aggregate ``amount`` added up over all earlier buckets, per bucket, stored once."""
    amounts = with_b.groupBy(_B).agg(amount.alias(_N))
    before = Window.orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    return materialize(amounts.select(_B, F.coalesce(F.sum(_N).over(before), F.lit(0)).alias(_OFF)))


def prefix_sum(
    df: DataFrame,
    order_col: str,
    value_col: str,
    sum_col: str,
    bounds: tuple[int, int, int] | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``sum_col``: ``value_col`` added up over all rows before, in the order of ``order_col``.

    ``order_col`` is integral and unique; ``bounds`` are its lowest and
    highest value and the number of rows, counted when not given.  Buckets
    keep the windows small, as in ``dense_rank_key``.
    """
    lo, hi, n = bounds or column_bounds(df, order_col)
    buckets, width = bucket_plan(int(lo or 0), int(hi or 0), n, rows_per_bucket)
    with_b = df.withColumn(_B, bucket_of(order_col, int(lo or 0), width))
    if buckets > 1:
        # The offsets and the sums inside the buckets both read the rows, which may come from a join.
        with_b = materialize(with_b)
    before = Window.partitionBy(_B).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    summed = with_b.withColumn(_RN, F.coalesce(F.sum(value_col).over(before), F.lit(0)))
    offsets = bucket_offsets(with_b, F.sum(value_col)) if buckets > 1 else _zero_offsets(df.sparkSession)
    return summed.join(offsets, _B).withColumn(sum_col, (F.col(_OFF) + F.col(_RN)).cast("long")).drop(_B, _OFF, _RN)


def match_keys(
    rows: DataFrame,
    matches: DataFrame,
    on: list[str],
    row_col: str,
    match_col: str,
    key_col: str,
    after: int = 0,
    bounds: tuple[int, int, int] | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Every pair of a row and one of its ``matches`` on the columns ``on``, numbered from ``after`` + 1 by ``row_col``, then ``match_col``.

    A pair's key is the number of matches of all earlier rows plus its rank
    among the matches of its own row, so the pairs, which may outnumber the
    rows by far, are never sorted.  ``bounds`` as in ``prefix_sum``, of ``row_col``.
    """
    if not null_safe:
        matches = matches.na.drop(subset=on)
    counts = matches.groupBy(*on).agg(F.count("*").alias(_N))
    counted = prefix_sum(lookup(rows, counts, on, null_safe), row_col, _N, "__pairs_before", bounds)
    rank = F.row_number().over(Window.partitionBy(*on).orderBy(match_col))
    pairs = lookup(counted, matches.select(match_col, *on, rank.alias("__match_rank")), on, null_safe)
    key = F.col("__pairs_before") + F.col("__match_rank") + F.lit(after)
    return pairs.withColumn(key_col, key.cast("long")).drop(_N, "__pairs_before", "__match_rank")


def _zero_offsets(spark) -> DataFrame:
    return spark.createDataFrame([(0, 0)], f"`{_B}` long, `{_OFF}` long")


def row_position_key(df: DataFrame, position_col: str, key_col: str, offset: int = 1) -> DataFrame:
    """Key = source position + ``offset``; rows filtered out earlier leave gaps."""
    return df.withColumn(key_col, (F.col(position_col) + F.lit(offset)).cast("long"))


def first_seen_key(
    df: DataFrame,
    cols: list[str],
    order_col: str,
    key_col: str,
    bounds: tuple[int, int, int] | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Distinct tuples of ``cols`` numbered 1..n by the smallest ``order_col`` each has.

    Nulls group together (null equals null) and text compares exactly.
    ``order_col`` must be unique per row, so first appearances never tie.
    ``bounds`` = (lowest, highest, rows) of ``order_col`` in ``df`` when known;
    the first appearances lie inside them, so they size the key buckets.
    Returns ``key_col``, the tuple columns, and ``first_<order_col>``.
    """
    first = f"first_{order_col}"
    distinct = df.groupBy(*cols).agg(F.min(order_col).alias(first))
    if bounds and bounds[2] > rows_per_bucket:
        # Numbering over several buckets reads the tuples twice; ``df`` is grouped only once.
        distinct = materialize(distinct)
    keyed = dense_rank_key(distinct, [first], key_col, bounds=bounds, rows_per_bucket=rows_per_bucket)
    return keyed.select(key_col, *cols, first)


def serial_key(df: DataFrame, order_cols: list[str], key_col: str, after: int = 0, **kw) -> DataFrame:
    """Serial keys continuing after ``after`` (the largest key already loaded), in order."""
    return dense_rank_key(df, order_cols, key_col, start=after + 1, **kw)


def max_existing_key(table: DataFrame, key_col: str) -> int:
    """Largest key of a loaded table, 0 when it is empty."""
    value = table.agg(F.max(key_col)).first()[0]
    return int(value) if value is not None else 0
