"""The accumulated staging table: appends with continuing keys, and merges.

Repeated loads of the staged star append every cleaned line again under new
serial keys.  ``append`` does exactly that; ``merge`` is the idempotent
alternative, updating events already staged and inserting only new ones.
Keys continue after the largest key already in the table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from outcome_mart import schemas
from outcome_mart.operators.keys import dense_rank_key, max_existing_key
from outcome_mart.plans.staged_star import ANIMAL_KEY
from outcome_mart.session import materialize

VALUE_COLUMNS = [c for c in schemas.STAGING_COLUMNS if c != "temp_key"]


def _wall_clock(t: _dt.datetime) -> F.Column:
    """A timestamp without zone for ``t``'s wall-clock time, whatever the session time zone."""
    return F.lit(t.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def appended_rows(history: DataFrame, cleaned: DataFrame, load_time: _dt.datetime) -> DataFrame:
    """New staging rows for ``cleaned`` (staged_clean output) with keys after ``history``'s largest.

    New ``temp_key`` = largest existing key + the row's own 1-based key.
    """
    after = max_existing_key(history, "temp_key")
    return cleaned.select(
        (F.col("temp_key") + F.lit(after)).cast("long").alias("temp_key"),
        *VALUE_COLUMNS,
        _wall_clock(load_time).alias("loaded_at"),
    )


def merged(
    history: DataFrame,
    cleaned: DataFrame,
    load_time: _dt.datetime,
    key_bounds: tuple[int, int, int] | None = None,
    after: int | None = None,
) -> DataFrame:
    """The staging table after merging ``cleaned`` into ``history`` by event key.

    Event key: (animal_id, animal_type, timestmp), exact text; rows with a
    null in the key are not merged.  Per key the cleaned row with the
    largest ``temp_key`` wins.  History rows with that key take its values
    (keeping their own ``temp_key``) and ``loaded_at`` = ``load_time``; keys
    not in history are inserted once, keyed after the largest existing key
    in the order of the winning row's ``temp_key``.  ``key_bounds`` are
    (lowest, highest, rows) of ``cleaned.temp_key`` when known; ``after`` is
    the largest key of the whole table when ``history`` is only part of it.
    """
    key_set = F.col("animal_id").isNotNull() & F.col("animal_type").isNotNull() & F.col("timestmp").isNotNull()
    by_event = cleaned.where(key_set).groupBy(*ANIMAL_KEY)
    values = [c for c in VALUE_COLUMNS if c not in ANIMAL_KEY]
    # Grouped and joined by the same columns, so the values are shuffled once for both joins below.
    latest = by_event.agg(F.max_by(F.struct(*values), F.col("temp_key")).alias("w")).select(*ANIMAL_KEY, "w.*")
    src = latest.select(*ANIMAL_KEY, *[F.col(c).alias(f"__src_{c}") for c in values], F.lit(True).alias("__hit"))
    joined = history.join(src, ANIMAL_KEY, "left")
    hit = F.col("__hit").isNotNull()
    updated = joined.select(
        "temp_key",
        *[
            (F.when(hit, F.col(f"__src_{c}")).otherwise(F.col(c)) if c not in ANIMAL_KEY else F.col(c)).alias(c)
            for c in VALUE_COLUMNS
        ],
        F.when(hit, _wall_clock(load_time)).otherwise(F.col("loaded_at")).alias("loaded_at"),
    )
    if after is None:
        after = max_existing_key(history, "temp_key")
    # New events are found and numbered by their keys alone, and stored since the numbering reads them twice.
    newest = by_event.agg(F.max("temp_key").alias("__src_key"))
    fresh = materialize(newest.join(history.select(*ANIMAL_KEY).where(key_set), ANIMAL_KEY, "left_anti"))
    numbered = dense_rank_key(fresh, ["__src_key"], "temp_key", start=after + 1, bounds=key_bounds)
    inserted = latest.join(numbered, ANIMAL_KEY).select("temp_key", *VALUE_COLUMNS, _wall_clock(load_time).alias("loaded_at"))
    return updated.unionByName(inserted)


# Hash buckets of the event key that partition a mergeable staging table.
MERGE_BUCKETS = 64
BUCKET = "key_bucket"


def key_bucket(buckets: int = MERGE_BUCKETS) -> F.Column:
    """Hash bucket of the event key; rows with a null in the key get one too."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in ANIMAL_KEY]), F.lit(buckets)).cast("int")


def write_bucketed(rows: DataFrame, path: str, buckets: int = MERGE_BUCKETS) -> None:
    """Store staging rows partitioned by event-key bucket, replacing the table."""
    rows.withColumn(BUCKET, key_bucket(buckets)).write.mode("overwrite").partitionBy(BUCKET).parquet(path)


def merge_into(
    spark,
    path: str,
    cleaned: DataFrame,
    load_time: _dt.datetime,
    key_bounds: tuple[int, int, int] | None = None,
    buckets: int = MERGE_BUCKETS,
) -> None:
    """Merge ``cleaned`` into the bucketed staging table at ``path``, rewriting touched buckets only.

    Only the buckets that hold a source key are read (partition pruning),
    merged, stored once and written back with dynamic partition overwrite;
    every other bucket's files stay as they are.  New keys continue after
    the largest key of the whole table.
    """
    table = _stored(spark, path)
    after = max_existing_key(table, "temp_key")
    sources = cleaned.where(F.col("animal_id").isNotNull() & F.col("animal_type").isNotNull() & F.col("timestmp").isNotNull())
    touched = [r[0] for r in sources.select(key_bucket(buckets).alias(BUCKET)).distinct().collect()]
    if not touched:
        return
    history = table.where(F.col(BUCKET).isin(touched)).drop(BUCKET)
    result = merged(history, cleaned, load_time, key_bounds, after).withColumn(BUCKET, key_bucket(buckets))
    # Stored first: the write replaces the very partitions the merge read.
    materialize(result).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(path)


def read_bucketed(spark, path: str) -> DataFrame:
    """The staging table without its bucket column."""
    return _stored(spark, path).drop(BUCKET)


def _stored(spark, path: str) -> DataFrame:
    """The bucketed table; an empty one has no files that tell its columns."""
    return spark.read.schema(T.StructType([*schemas.STAGING_LOADED.fields, T.StructField(BUCKET, T.IntegerType())])).parquet(path)
