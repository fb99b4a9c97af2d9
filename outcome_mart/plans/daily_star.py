"""Daily star: one extract run of the feed as a star, published and loaded.

The daily refresh for run date R is four steps, each safe to repeat:

1. extract   check the run's pages, number and project its records, and
             store them as the snapshot of R (only R's folder is replaced);
2. transform read R's snapshot back, clean it, derive the three dimensions
             and the fact, and publish all four as CSV (each file replaced);
3. load      read the published files with their declared types, check
             keys, required columns and references, then replace the three
             dimension tables and, last, the fact table;
4. report    rows loaded per table.

Dimensions hold distinct tuples numbered by the first record (``feed_ord``)
at which each appears.  Fact lookups match null with null.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from outcome_mart import schemas
from outcome_mart.operators import checks
from outcome_mart.operators.joins import lookup
from outcome_mart.operators.keys import column_bounds, first_seen_key, match_keys
from outcome_mart.sources.export import null_tokens_to_null
from outcome_mart.sources.files import CSV_OPTIONS, read_csv, write_csv
from outcome_mart.sources.warehouse import Warehouse, typed

ANIMAL_TUPLE = ["animal_id", "name", "dob", "reprod", "animal_type", "breed", "color", "gender", "datetime"]
ANIMAL_LOOKUP = ["animal_id", "animal_type", "datetime"]
DATE_PAIR = ["month_recorded", "year_recorded"]


@dataclass
class DailyStar:
    animal: DataFrame
    date: DataFrame
    outcome: DataFrame
    fact: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Warehouse table name to DataFrame, dimensions first."""
        return {
            "animaldimension": self.animal,
            "datedimension": self.date,
            "outcomedimension": self.outcome,
            "outcomesfact": self.fact,
        }


def _ord_bounds(feed_rows: int | None) -> tuple[int, int, int] | None:
    return None if feed_rows is None else (0, max(0, feed_rows - 1), feed_rows)


def dim_animal(clean: DataFrame, feed_rows: int | None = None) -> DataFrame:
    """Distinct animal descriptions with event time, numbered by first ``feed_ord``."""
    keyed = first_seen_key(clean, ANIMAL_TUPLE, "feed_ord", "animal_key", bounds=_ord_bounds(feed_rows))
    return keyed.select("animal_key", "animal_id", "name", "dob", "reprod", "gender", "animal_type", "breed", "color", "datetime")


def dim_date(clean: DataFrame, feed_rows: int | None = None) -> DataFrame:
    """Distinct (month, year) numbers, numbered by first ``feed_ord``; a null pair is one member."""
    keyed = first_seen_key(clean, DATE_PAIR, "feed_ord", "date_key", bounds=_ord_bounds(feed_rows))
    return keyed.select("date_key", "year_recorded", "month_recorded")


def dim_outcome(clean: DataFrame, feed_rows: int | None = None) -> DataFrame:
    """Distinct outcome types, null included, numbered by first ``feed_ord``."""
    keyed = first_seen_key(clean, ["outcome_type"], "feed_ord", "outcome_type_key", bounds=_ord_bounds(feed_rows))
    return keyed.select("outcome_type_key", "outcome_type")


def fact(clean: DataFrame, animal: DataFrame, date: DataFrame, outcome: DataFrame, feed_rows: int | None = None) -> DataFrame:
    """One fact per (record, matching animal row), numbered by ``feed_ord`` then ``animal_key``.

    A record meets every animal row equal on (animal_id, animal_type,
    datetime) - null equal to null - so records of one event that differ
    elsewhere each match all of that event's animal rows.
    """
    r = clean.select("feed_ord", *ANIMAL_LOOKUP, *DATE_PAIR, "outcome_type")
    r = lookup(r, date, DATE_PAIR, null_safe=True)
    r = lookup(r, outcome, ["outcome_type"], null_safe=True)
    r = r.select("feed_ord", *ANIMAL_LOOKUP, "date_key", "outcome_type_key")
    keyed = match_keys(r, animal, ANIMAL_LOOKUP, "feed_ord", "animal_key", "outcome_id", bounds=_ord_bounds(feed_rows), null_safe=True)
    return keyed.select("outcome_id", "animal_key", "date_key", "outcome_type_key")


def build(clean: DataFrame, feed_rows: int | None = None, keep=None) -> DailyStar:
    """The four tables of one run's star over its cleaned records.

    ``feed_rows`` (the run's record count) sizes the key buckets; when it is
    not known it is counted from ``clean``.  ``keep``, when given, stores a
    table once (for example ``session.materialize``) before the next step
    reads it: the fact joins all three dimensions, and checks and writes read
    all four tables again.
    """
    if feed_rows is None:
        feed_rows = column_bounds(clean, "feed_ord")[2]
    keep = keep or (lambda df: df)
    animal = keep(dim_animal(clean, feed_rows))
    date = keep(dim_date(clean, feed_rows))
    outcome = keep(dim_outcome(clean, feed_rows))
    return DailyStar(animal, date, outcome, keep(fact(clean, animal, date, outcome, feed_rows)))


# --- integrity -------------------------------------------------------------

# Required (non-null) columns per table; each table's key comes first.
REQUIRED = {
    "animaldimension": ["animal_key", "animal_type"],
    "datedimension": ["date_key", "year_recorded", "month_recorded"],
    "outcomedimension": ["outcome_type_key", "outcome_type"],
    "outcomesfact": ["outcome_id"],
}
# The outcome dimension keeps a member for a missing outcome type; its null
# is reported but does not stop a load.
TOLERATED = [("outcomedimension", "not_null", "outcome_type")]


def integrity(star: DailyStar) -> DataFrame:
    """Violations of keys, required columns and fact references of one daily star."""
    t = star.tables()
    frames = []
    for name, df in t.items():
        key = REQUIRED[name][0]
        frames.append(checks.check_unique(df, name, key))
        frames.append(checks.check_not_null(df, name, REQUIRED[name]))
    frames.append(checks.check_foreign_key(star.fact, "outcomesfact", "animal_key", star.animal, "animal_key"))
    frames.append(checks.check_foreign_key(star.fact, "outcomesfact", "date_key", star.date, "date_key"))
    frames.append(checks.check_foreign_key(star.fact, "outcomesfact", "outcome_type_key", star.outcome, "outcome_type_key"))
    return checks.union_all(frames)


# --- storage ---------------------------------------------------------------


def snapshot_path(root: str) -> str:
    return f"{root.rstrip('/')}/snapshots"


def publish_path(root: str) -> str:
    return f"{root.rstrip('/')}/published"


def write_snapshot(snapshot: DataFrame, root: str) -> None:
    """Store snapshot rows under their run date; other dates' folders are untouched."""
    write_csv(snapshot, snapshot_path(root), partition_by=["run_date"], mode="overwrite")


def read_snapshot(spark: SparkSession, root: str, run_date: _dt.date) -> DataFrame:
    """The stored snapshot of one run date only; fails when it was never written."""
    base = snapshot_path(root)
    folder = f"{base}/run_date={run_date.isoformat()}"
    as_text = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schemas.SNAPSHOT.fields if f.name != "run_date"])
    try:
        raw = (
            spark.read.options(**CSV_OPTIONS)
            .option("multiLine", "true")
            .option("mode", "FAILFAST")
            .option("enforceSchema", "false")
            .schema(as_text)
            .csv(folder)
        )
        raw.schema
    except AnalysisException as err:
        raise FileNotFoundError(f"no feed snapshot stored for run date {run_date} under {base}") from err
    cells = null_tokens_to_null(raw, schemas.FEED_FIELDS)
    return typed(cells.withColumn("run_date", F.lit(run_date)), schemas.SNAPSHOT)


def publish(star: DailyStar, root: str) -> None:
    """Publish the four tables as CSV with a header, each replacing its earlier files."""
    base = publish_path(root)
    for (file_name, _table, _schema), df in zip(schemas.DAILY_TABLES, star.tables().values()):
        write_csv(df, f"{base}/{file_name}", mode="overwrite")


def build_and_publish(spark: SparkSession, clean: DataFrame, root: str, feed_rows: int | None = None) -> DailyStar:
    """Build one run's star and publish it, dimensions first, fact last.

    Each dimension is published and read back before the fact is built, so
    the published files are the one stored copy the fact's lookups read.
    Returns the published tables as read back with their declared types.
    """
    if feed_rows is None:
        feed_rows = column_bounds(clean, "feed_ord")[2]
    base = publish_path(root)
    stored = []
    for build_dim, (file_name, _table, schema) in zip((dim_animal, dim_date, dim_outcome), schemas.DAILY_TABLES[:3]):
        write_csv(build_dim(clean, feed_rows), f"{base}/{file_name}", mode="overwrite")
        stored.append(read_csv(spark, f"{base}/{file_name}", schema))
    fact_name, _table, fact_schema = schemas.DAILY_TABLES[3]
    write_csv(fact(clean, *stored, feed_rows), f"{base}/{fact_name}", mode="overwrite")
    return DailyStar(*stored, read_csv(spark, f"{base}/{fact_name}", fact_schema))


def read_published(spark: SparkSession, root: str) -> DailyStar:
    """The published files read back with the declared warehouse types."""
    base = publish_path(root)
    frames = [read_csv(spark, f"{base}/{file_name}", schema) for file_name, _table, schema in schemas.DAILY_TABLES]
    return DailyStar(*frames)


DESCRIBED = schemas.struct(
    ("run_date", schemas.D),
    ("outcome_id", schemas.L),
    *[(c, schemas.DAILY_DIM_ANIMAL[c].dataType) for c in ("animal_id", "name", "animal_type", "datetime")],
    ("year_recorded", schemas.SH),
    ("month_recorded", schemas.SH),
    ("outcome_type", schemas.S),
    ("latest", T.BooleanType()),
)


def described(star: DailyStar, run_date: _dt.date, latest: bool) -> DataFrame:
    """The facts of one run with the values of their animal, date and outcome rows."""
    facts = star.fact.join(star.animal, "animal_key").join(star.date, "date_key").join(star.outcome, "outcome_type_key")
    return typed(facts.withColumn("run_date", F.lit(run_date)).withColumn("latest", F.lit(latest)), DESCRIBED)


def load_tables(spark: SparkSession, star: DailyStar, warehouse: Warehouse) -> DataFrame:
    """Check, then load: create typed tables if absent, replace the rows of the dimensions, then the fact's.

    Nothing is written when a check fails (other than the tolerated null
    outcome type).  Returns one row per table with the rows loaded.
    """
    checks.raise_on_violations(integrity(star), TOLERATED)
    loaded = []
    for (_file, table, schema), df in zip(schemas.DAILY_TABLES, star.tables().values()):
        warehouse.create_if_absent(table, schema)
        loaded.append((table, warehouse.refill(typed(df, schema), table)))
    return spark.createDataFrame(loaded, "table_name string, rows_loaded bigint")


def stored_columns(warehouse: Warehouse) -> DataFrame:
    """Every column of the loaded tables as stored: position from 1, type, whether it is required, and its nulls."""
    reports = []
    for _file, table, _schema in schemas.DAILY_TABLES:
        rows = warehouse.read(table)
        columns = [
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(i).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.lit(f.name in REQUIRED[table]).alias("required"),
                F.count_if(F.col(f.name).isNull()).alias("n_nulls"),
            )
            for i, f in enumerate(rows.schema.fields, start=1)
        ]
        reports.append(rows.agg(F.array(*columns).alias("columns")).select(F.inline("columns")))
    return reduce(DataFrame.unionAll, reports)
