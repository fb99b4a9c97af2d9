"""The paged JSON outcome feed: page log, records, projection and extracts.

An extract run requests pages of the feed ordered by ``animal_id`` at rising
offsets; failed requests are retried at the same offset.  ``feed_pages``
logs every request and ``feed_records`` holds the records of the successful
ones.  ``extract`` turns one run into snapshot rows: it checks that every
page was delivered complete, numbers the records in page order
(``feed_ord``) and projects each JSON body onto the eleven expected fields.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outcome_mart import schemas
from outcome_mart.session import materialize

OK = 200

# From the last number on: whole strings and other text up to a colon with a number after it.
# Quoting the number keeps its text, such as 1.10 or 1e5.
BEFORE_NUMBER = r'\G((?:[^":]|"(?:[^"\\]|\\.)*+"|:(?!\s*-?[0-9]))*+:\s*)(-?[0-9][0-9.eE+-]*)'


def project_records(records: DataFrame) -> DataFrame:
    """Parse each ``body`` as a JSON object and take the eleven fields by exact name.

    An absent field or JSON null gives null, other fields are ignored, a
    string keeps its decoded text and a number or boolean its JSON text.  A
    body that is not a JSON object fails the job.
    """
    body = F.col("body")
    bare = F.trim(body, F.lit(" \t\r\n"))
    is_object = F.startswith(bare, F.lit("{")) & F.endswith(bare, F.lit("}"))
    checked = F.when(is_object, F.regexp_replace(bare, BEFORE_NUMBER, '$1"$2"')).otherwise(F.raise_error(F.concat(F.lit("feed record is not a JSON object: "), F.substring(body, 1, 200))))
    parsed = F.from_json(checked, schemas.FEED_RECORD_STRUCT, {"mode": "FAILFAST", "allowSingleQuotes": "false"})
    keep = [c for c in records.columns if c != "body"]
    return records.select(*keep, parsed.alias("r")).select(*keep, *[F.col(f"r.{c}").alias(c) for c in schemas.FEED_FIELDS])


def page_status(pages: DataFrame, records: DataFrame, include_orphans: bool = False) -> DataFrame:
    """One row per (run_date, page_offset): requests, failures, records and delivery.

    ``delivered`` is true when some request succeeded and the page holds as
    many records as the last successful request (largest ``fetch_id``)
    reported.  Both inputs are aggregated per page before they meet.  With
    ``include_orphans``, offsets that hold records but were never requested
    appear too, with no requests and ``delivered`` false.
    """
    ok = F.col("http_status") == F.lit(OK)
    per_page = pages.groupBy("run_date", "page_offset").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(~ok).alias("failed"),
        F.max(ok.cast("int")).alias("__ok"),
        F.max_by(F.when(ok, F.col("record_count")), F.when(ok, F.col("fetch_id"))).alias("__expected"),
        F.min("requested_at").alias("first_request"),
        F.max("requested_at").alias("last_request"),
    )
    per_page_records = records.groupBy("run_date", "page_offset").agg(F.count(F.lit(1)).alias("records"))
    joined = per_page.join(per_page_records, ["run_date", "page_offset"], "full" if include_orphans else "left")
    return joined.select(
        "run_date",
        "page_offset",
        F.coalesce(F.col("requests"), F.lit(0)).cast("long").alias("requests"),
        F.coalesce(F.col("failed"), F.lit(0)).cast("long").alias("failed"),
        F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("records"),
        F.coalesce((F.col("__ok") == 1) & (F.coalesce(F.col("records"), F.lit(0)) == F.col("__expected")), F.lit(False)).alias(
            "delivered"
        ),
        "first_request",
        "last_request",
    )


def latest_run_date(pages: DataFrame) -> _dt.date:
    """The most recent extract run in the page log."""
    value = pages.agg(F.max("run_date")).first()[0]
    if value is None:
        raise ValueError("the feed page log is empty")
    return value


def extract(pages: DataFrame, records: DataFrame, run_date: _dt.date | str) -> DataFrame:
    """Snapshot rows of one extract run; see ``extract_run``."""
    return extract_run(pages, records, run_date)[0]


def extract_run(pages: DataFrame, records: DataFrame, run_date: _dt.date | str) -> tuple[DataFrame, int]:
    """Snapshot rows of one extract run, in page order, projected onto the eleven fields.

    Fails when a page of the run has no successful request or holds a
    different number of records than its last successful request reported,
    or when records sit at an offset the run never requested.  Copies of a
    record at one (page_offset, page_pos) are one record.  ``feed_ord`` is the
    0-based rank of (page_offset, page_pos) within the run.  Returns the rows
    and their number.
    """
    if isinstance(run_date, str):
        run_date = _dt.date.fromisoformat(run_date)
    r = F.lit(run_date)
    run_pages = pages.where(F.col("run_date") == r)
    run_records = records.where(F.col("run_date") == r)
    page = ["run_date", "page_offset"]
    places = run_records.select(*page, "page_pos").distinct()
    # One row per page, stored since the check and the numbering both read it.
    status = materialize(page_status(run_pages, places, include_orphans=True))
    summary = status.agg(
        F.min("page_offset").alias("lo"),
        F.max("page_offset").alias("hi"),
        F.sum("records").alias("n"),
        F.count_if(~F.col("delivered")).alias("bad"),
    ).first()
    if summary["lo"] is None:
        raise ValueError(f"feed run {run_date}: no pages were requested")
    if summary["bad"]:
        bad = status.where(~F.col("delivered")).orderBy("page_offset").limit(10).collect()
        listed = ", ".join(f"offset {b.page_offset}: {b.requests} requests, {b.records} records" for b in bad)
        raise ValueError(f"feed run {run_date}: {summary['bad']} pages not delivered complete ({listed})")
    # feed_ord = records on earlier pages + rank inside the page.  The rank is
    # a window per page (at most a page of rows per group); the earlier-page
    # counts are a running sum over one row per page.
    before = Window.orderBy("page_offset").rowsBetween(Window.unboundedPreceding, -1)
    bases = status.select("page_offset", F.coalesce(F.sum("records").over(before), F.lit(0)).alias("__base"))
    in_page = Window.partitionBy(*page).orderBy("page_pos")
    # Dealt by page first: dropping copies, ranking and storing by run date then move and sort the bodies only once.
    distinct = run_records.repartition("page_offset").dropDuplicates([*page, "page_pos"])
    keyed = distinct.withColumn("__rank", F.row_number().over(in_page)).join(bases, "page_offset").withColumn(
        "feed_ord", (F.col("__base") + F.col("__rank") - F.lit(1)).cast("long")
    )
    projected = project_records(keyed.select("run_date", "feed_ord", "body"))
    rows = projected.select("run_date", F.col("feed_ord").cast("long"), *schemas.FEED_FIELDS)
    return rows, int(summary["n"] or 0)
