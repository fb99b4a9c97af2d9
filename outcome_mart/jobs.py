"""Runnable jobs: each takes a session and the folder holding the input tables.

``source_dir`` holds one Parquet table per input (``outcome_export``,
``feed_records``, ``feed_pages``, ``staged_history``, ``intake_events``,
``outcome_codes``).  A job reads what it needs, runs its plan and returns the result DataFrame.
Jobs that load the warehouse write below ``session.warehouse_dir(spark)``
and return what they loaded.  Parameters other than the two positional ones
have defaults, so every job runs as ``job(spark, source_dir)``.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outcome_mart import schemas
from outcome_mart.functions.dates import local_date
from outcome_mart.plans import animal_history, cleaning, daily_star, event_master, export_quality, profiles, propensity, reconcile, row_star, staged_star, staging, star_reports, stay_length, stays
from outcome_mart.session import checkpoint_root, materialize, warehouse_dir
from outcome_mart.sources import feed, live_feed
from outcome_mart.sources.export import export_cells, null_tokens_to_null, read_table, scan_csv
from outcome_mart.sources.files import write_csv
from outcome_mart.sources.versions import Versions
from outcome_mart.sources.warehouse import Warehouse
from outcome_mart.streaming import loads

# Reporting date for age bands in the packaged report jobs.
REPORT_AS_OF = _dt.date(2024, 7, 1)


def _cells(spark: SparkSession, source_dir: str) -> DataFrame:
    return export_cells(read_table(spark, source_dir, "outcome_export"))


def _staging(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.staged_clean(_cells(spark, source_dir))


def _lines_unkeyed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging rows without ``temp_key`` (``src_line`` orders them the same way)."""
    return cleaning.staged_rows(_cells(spark, source_dir))


def _staging_counted(spark: SparkSession, source_dir: str) -> tuple[DataFrame, tuple[int, int, int]]:
    rows, n = cleaning.staged_clean_counted(_cells(spark, source_dir))
    return rows, (1, max(1, n), n)


# --- staged star reports ---------------------------------------------------


def star_animals_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct animals with an outcome, per animal type, in the staged star."""
    return star_reports.animals_by_type(_lines_unkeyed(spark, source_dir))


def star_repeat_animals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Animals with more than one outcome fact in the staged star."""
    return star_reports.repeat_animals(_lines_unkeyed(spark, source_dir))


def star_top_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five busiest month names of the staged star, years pooled."""
    return star_reports.top_months(_lines_unkeyed(spark, source_dir))


def star_adopted_cats_by_age(spark: SparkSession, source_dir: str, as_of: _dt.date = REPORT_AS_OF) -> DataFrame:
    """Cat adoptions per age band at ``as_of`` in the staged star."""
    return star_reports.adopted_cats_by_age(_lines_unkeyed(spark, source_dir), as_of)


def star_adopted_cats_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cat adoptions in the staged star, in total."""
    return star_reports.adopted_cats_total(_lines_unkeyed(spark, source_dir))


def star_cumulative_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcomes per day of the staged star with their running total."""
    return star_reports.cumulative_outcomes(_lines_unkeyed(spark, source_dir))


def adoption_age_bands_all(spark: SparkSession, source_dir: str, as_of: _dt.date = REPORT_AS_OF) -> DataFrame:
    """Adoptions per animal type and age band, with shares within each type."""
    return star_reports.adoption_age_bands_all(_lines_unkeyed(spark, source_dir), as_of)


# --- staged star tables ----------------------------------------------------


def staged_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed staging rows of every export line."""
    return _staging(spark, source_dir)


def staged_dim_animal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged-star animal dimension: one row per staging row."""
    return staged_star.dim_animal(_staging(spark, source_dir))


def staged_dim_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged-star time dimension: distinct month-year pairs by first appearance."""
    return staged_star.dim_time(*_staging_counted(spark, source_dir))


def staged_dim_outcome(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged-star outcome dimension: distinct type-subtype pairs by first appearance."""
    return staged_star.dim_outcome(*_staging_counted(spark, source_dir))


# --- cleaning ----------------------------------------------------------------


def export_null_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export cells with null tokens read as null."""
    return _cells(spark, source_dir)


def strict_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complete export lines with parsed times and split month and year."""
    return cleaning.strict_clean(_cells(spark, source_dir))


# --- warehouse loads -----------------------------------------------------------


@contextmanager
def _loading(spark: SparkSession, area: str, target: Warehouse | None = None, add: bool = False) -> Iterator[Warehouse]:
    """Where a load writes: ``target``, or a new version of ``area`` that readers get once the load is complete.

    With ``add``, the new version holds the rows of the current one too.
    """
    if target is not None:
        yield target
        return
    versions = Versions(spark, f"{warehouse_dir(spark)}/{area}")
    earlier = versions.folders() if add else []
    folder = versions.new_folder()
    yield Warehouse(spark, folder, earlier=earlier)
    versions.publish([*earlier, folder], expected=earlier if add else None)


def clean_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned export written as CSV in row-number order; returns the cleaned rows."""
    cleaned = cleaning.clean_export(_cells(spark, source_dir))
    write_csv(cleaned, f"{warehouse_dir(spark)}/exports/clean_export", order_by=["row_number"])
    return cleaned


def staged_star_load(spark: SparkSession, source_dir: str, target: Warehouse | None = None) -> DataFrame:
    """Staged star written to the warehouse (staging, dimensions, fact last); returns the fact.

    ``target`` picks where the tables go (Parquet folders, catalog or JDBC);
    by default Parquet folders below the warehouse folder.
    """
    staging_rows, bounds = _staging_counted(spark, source_dir)
    with _loading(spark, "staged_star", target) as wh:
        staged_star.load(staging_rows, wh, bounds if bounds[2] else None)
    return wh.read("outcomesfact")


def append_to_star(spark: SparkSession, source_dir: str, target: Warehouse | None = None) -> DataFrame:
    """Add the export to the staged star that earlier loads built; returns the whole fact.

    Earlier rows and keys stay as they are.  ``target`` as in ``staged_star_load``.
    """
    staging_rows, bounds = _staging_counted(spark, source_dir)
    with _loading(spark, "staged_star", target, add=True) as wh:
        staged_star.append(staging_rows, wh, bounds)
    return wh.read("outcomesfact")


def staged_star_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staged star of the accumulated staging rows, with the export added to it; returns the whole fact."""
    versions = Versions(spark, f"{warehouse_dir(spark)}/appended_star")
    base, added = versions.new_folder(), versions.new_folder()
    staged_star.load(_history(spark, source_dir), Warehouse(spark, base))
    wh = Warehouse(spark, added, earlier=[base])
    staging_rows, bounds = _staging_counted(spark, source_dir)
    staged_star.append(staging_rows, wh, bounds)
    versions.publish([base, added])
    return wh.read("outcomesfact")


def csv_star_load(spark: SparkSession, path: str, target: Warehouse | None = None) -> DataFrame:
    """Staged star built from the export's CSV files below ``path``; returns the facts with their dimension values.

    Cells may hold quoted line breaks, so each file is read by one task.
    """
    rows, n = cleaning.staged_clean_counted(materialize(scan_csv(spark, path, multi_line=True)))
    with _loading(spark, "csv_star", target) as wh:
        staged_star.load(rows, wh, (1, n, n) if n else None)
    return staged_star.described_facts(wh)


def row_star_load(spark: SparkSession, source_dir: str, mode: str = "replace", target: Warehouse | None = None) -> DataFrame:
    """Row star written to the warehouse (lines, dimensions, fact last); returns the fact.

    ``mode`` is ``replace`` or ``append``; ``target`` as in ``staged_star_load``.
    """
    with _loading(spark, "row_star", target, add=mode == "append") as wh:
        row_star.load(cleaning.strict_clean(_cells(spark, source_dir)), wh, mode)
    return wh.read("factanimal")


# --- row star ------------------------------------------------------------------


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.strict_clean(_cells(spark, source_dir))


def row_dim_animal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row-star animal dimension: each animal's first complete line."""
    return row_star.dim_animal(_lines(spark, source_dir))


def row_dim_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row-star time dimension: one row per complete line."""
    return row_star.dim_time(_lines(spark, source_dir))


def row_dim_outcome(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row-star outcome dimension: one row per complete line."""
    return row_star.dim_outcome(_lines(spark, source_dir))


def flat_animals_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct animals per type in the row star's animal dimension."""
    return row_star.animals_by_type(row_dim_animal(spark, source_dir))


def flat_multi_outcome_animals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Animals with more than one distinct outcome type in the row star."""
    return row_star.multi_outcome_animals(_lines(spark, source_dir))


def flat_top_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five busiest month names of the row star, years pooled."""
    return row_star.top_months(_lines(spark, source_dir))


def flat_outcomes_by_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row-star outcomes per distinct outcome time, in time order."""
    return row_star.outcomes_by_time(_lines(spark, source_dir))


def flat_adoption_share(
    spark: SparkSession, source_dir: str, as_of: _dt.date = REPORT_AS_OF, label: str = "Adoption"
) -> DataFrame:
    """Row-star adoptions per age band with each band's percentage."""
    lines = _lines(spark, source_dir)
    return row_star.adoption_share(lines, row_star.dim_animal(lines), as_of, label)


def flat_cat_adoption_share(
    spark: SparkSession, source_dir: str, as_of: _dt.date = REPORT_AS_OF, label: str = "Adoption"
) -> DataFrame:
    """Row-star cat adoptions per age band with each band's percentage of cat adoptions."""
    lines = _lines(spark, source_dir)
    return row_star.adoption_share(lines, row_star.dim_animal(lines), as_of, label, animal_type="Cat")


# --- feed and daily star -------------------------------------------------------


def _feed(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, source_dir, "feed_pages"), read_table(spark, source_dir, "feed_records")


def _run_date(pages: DataFrame, run_date: _dt.date | str | None) -> _dt.date:
    if run_date is None:
        return feed.latest_run_date(pages)
    return _dt.date.fromisoformat(run_date) if isinstance(run_date, str) else run_date


def _snapshots(spark: SparkSession) -> Versions:
    """Stored feed snapshots, one entry per run date."""
    return Versions(spark, f"{warehouse_dir(spark)}/feed_snapshots")


def _published(spark: SparkSession) -> Versions:
    """Published daily stars, one entry per run date."""
    return Versions(spark, f"{warehouse_dir(spark)}/daily_star")


def _clean_run(spark: SparkSession, source_dir: str, run_date) -> tuple[DataFrame, int]:
    pages, records = _feed(spark, source_dir)
    rows, n = feed.extract_run(pages, records, _run_date(pages, run_date))
    return cleaning.feed_clean(rows), n


def feed_record_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every feed record's JSON body projected onto the eleven fields."""
    return feed.project_records(read_table(spark, source_dir, "feed_records"))


def feed_page_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests, failures and delivery of every page of every extract run."""
    pages, records = _feed(spark, source_dir)
    return feed.page_status(pages, records)


def run_date_check(spark: SparkSession, source_dir: str, zone: str = "US/Mountain") -> DataFrame:
    """Whether each run's date is the local date (in ``zone``) of its first page request."""
    pages = read_table(spark, source_dir, "feed_pages")
    session_zone = spark.conf.get("spark.sql.session.timeZone")
    first = pages.groupBy("run_date").agg(F.min("requested_at").alias("first_request"))
    local = first.withColumn("local_date", local_date("first_request", zone, session_zone))
    return local.withColumn("matches", F.coalesce(F.col("local_date") == F.col("run_date"), F.lit(False)))


def _store_snapshot(spark: SparkSession, rows: DataFrame, day: _dt.date) -> None:
    """Make ``rows`` the snapshot of one run date; those of other dates stay."""
    snapshots = _snapshots(spark)
    folder = snapshots.new_folder()
    daily_star.write_snapshot(rows, folder)
    snapshots.publish([folder], day.isoformat())


def _stored_snapshot(spark: SparkSession, day: _dt.date) -> DataFrame:
    """The snapshot of one run date; fails when there is none."""
    folders = _snapshots(spark).folders(day.isoformat())
    if not folders:
        raise FileNotFoundError(f"no feed snapshot stored for run date {day}")
    return daily_star.read_snapshot(spark, folders[0], day)


def feed_extract_snapshot(
    spark: SparkSession, source_dir: str, run_date: _dt.date | str | None = None, root: str | None = None, keep_rows: bool = True
) -> DataFrame:
    """Extract one run of the feed and store it as that date's snapshot; returns the extracted rows.

    With ``root``, the snapshot goes below that folder and not to the one
    place where the daily jobs look for it; other dates there stay.  Without
    ``keep_rows``, only the snapshot is stored, and reading the returned rows
    extracts the run again.

    The rows are the projected records as extracted; reading the stored
    snapshot back (``snapshot_read``) applies the null-token rule of the
    original reader on top.
    """
    pages, records = _feed(spark, source_dir)
    day = _run_date(pages, run_date)
    rows = feed.extract(pages, records, day)
    if keep_rows:
        rows = materialize(rows)
    if root:
        daily_star.write_snapshot(rows, root)
    else:
        _store_snapshot(spark, rows, day)
    return rows


def snapshot_read(spark: SparkSession, source_dir: str, run_date: _dt.date | str | None = None) -> DataFrame:
    """One run date's snapshot as stored: the run is extracted and stored, then read back."""
    pages, records = _feed(spark, source_dir)
    day = _run_date(pages, run_date)
    _store_snapshot(spark, feed.extract(pages, records, day), day)
    return _stored_snapshot(spark, day)


def feed_clean(spark: SparkSession, source_dir: str, run_date: _dt.date | str | None = None) -> DataFrame:
    """Typed, cleaned records of one extract run."""
    return _clean_run(spark, source_dir, run_date)[0]


def _daily(spark: SparkSession, source_dir: str, run_date) -> daily_star.DailyStar:
    """One run's daily star; the cleaned records and each table are stored once as they are built,
    since the fact reads all three dimensions and the checks read every table."""
    clean, n = _clean_run(spark, source_dir, run_date)
    return daily_star.build(materialize(clean), n, keep=materialize)


def _daily_dimension(spark: SparkSession, source_dir: str, run_date, build) -> DataFrame:
    clean, n = _clean_run(spark, source_dir, run_date)
    return build(clean, n)


def daily_dim_animal(spark: SparkSession, source_dir: str, run_date: _dt.date | str | None = None) -> DataFrame:
    """Daily-star animal dimension of one run."""
    return _daily_dimension(spark, source_dir, run_date, daily_star.dim_animal)


def daily_dim_date(spark: SparkSession, source_dir: str, run_date: _dt.date | str | None = None) -> DataFrame:
    """Daily-star date dimension of one run."""
    return _daily_dimension(spark, source_dir, run_date, daily_star.dim_date)


def daily_dim_outcome(spark: SparkSession, source_dir: str, run_date: _dt.date | str | None = None) -> DataFrame:
    """Daily-star outcome dimension of one run, the null outcome included."""
    return _daily_dimension(spark, source_dir, run_date, daily_star.dim_outcome)


def daily_fact(spark: SparkSession, source_dir: str, run_date: _dt.date | str | None = None) -> DataFrame:
    """Daily-star fact of one run: each record with its three dimension keys."""
    return _daily(spark, source_dir, run_date).fact


def star_integrity_check(spark: SparkSession, source_dir: str, run_date: _dt.date | str | None = None) -> DataFrame:
    """Key, required-column and reference violations of one run's daily star."""
    return daily_star.integrity(_daily(spark, source_dir, run_date))


def daily_star_transform(spark: SparkSession, source_dir: str, run_date: _dt.date | str | None = None) -> DataFrame:
    """Build one run's daily star from its stored snapshot and publish it; returns the fact.

    The snapshot is extracted first, as the refresh's earlier step does.
    """
    return _extracted_star(spark, source_dir, run_date).fact


def _extracted_star(spark: SparkSession, source_dir: str, run_date: _dt.date | str | None) -> daily_star.DailyStar:
    day = _run_date(read_table(spark, source_dir, "feed_pages"), run_date)
    feed_extract_snapshot(spark, source_dir, day, keep_rows=False)
    return transform_snapshot(spark, day)


def transform_snapshot(spark: SparkSession, day: _dt.date) -> daily_star.DailyStar:
    """Publish the daily star of a stored snapshot, in place of an earlier one for the date; fails when there is no snapshot."""
    clean = materialize(cleaning.feed_clean(_stored_snapshot(spark, day)))
    published = _published(spark)
    folder = published.new_folder()
    star = daily_star.build_and_publish(spark, clean, folder)
    published.publish([folder], day.isoformat())
    return star


def published_star(spark: SparkSession, run_date: _dt.date | str | None = None) -> daily_star.DailyStar:
    """The published daily star of one run date, the latest by default."""
    stars = _published(spark).entries()
    day = str(run_date) if run_date else max(stars, default=None)
    if day not in stars:
        raise FileNotFoundError(f"no daily star published for {day or 'any run date'}")
    return daily_star.read_published(spark, stars[day][0])


def published_star_read(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish every run's daily star in date order and read all of them back from their one place."""
    pages = read_table(spark, source_dir, "feed_pages")
    days = sorted(r.run_date for r in pages.select("run_date").distinct().collect())
    for day in days:
        _extracted_star(spark, source_dir, day)
    latest = max(_published(spark).entries(), default=None)
    stars = [daily_star.described(published_star(spark, day), day, day.isoformat() == latest) for day in days]
    return reduce(DataFrame.unionAll, stars) if stars else spark.createDataFrame([], daily_star.DESCRIBED)


def daily_star_table_load(
    spark: SparkSession, source_dir: str, run_date: _dt.date | str | None = None, target: Warehouse | None = None
) -> DataFrame:
    """Load one run's published daily star into typed warehouse tables; rows loaded per table.

    The run is extracted and published first, as the refresh's earlier steps
    do.  ``target`` picks where the tables go (Parquet folders, catalog or JDBC).
    """
    star = _extracted_star(spark, source_dir, run_date)
    with _loading(spark, "daily_tables", target) as tables:
        return daily_star.load_tables(spark, star, tables)


def daily_star_refresh(
    spark: SparkSession, source_dir: str, run_date: _dt.date | str | None = None, target: Warehouse | None = None
) -> DataFrame:
    """Full refresh of one run date: snapshot, publish, load; returns the loaded fact rows.

    Every step replaces its result as a whole, so a rerun, also after a stop
    at any step, leaves what one complete run does.
    """
    return _load_star(spark, _extracted_star(spark, source_dir, run_date), target)


def _load_star(spark: SparkSession, star: daily_star.DailyStar, target: Warehouse | None) -> DataFrame:
    with _loading(spark, "daily_tables", target) as tables:
        daily_star.load_tables(spark, star, tables)
    return tables.read("outcomesfact")


def live_feed_refresh(
    spark: SparkSession,
    ask: live_feed.Ask,
    run_date: _dt.date | str,
    limit: int = 50000,
    pause: float = 2.0,
    target: Warehouse | None = None,
) -> DataFrame:
    """Full refresh of one run date from the live feed; returns the loaded fact rows.

    ``ask`` requests pages, for example ``live_feed.http_pages(address)``;
    refused requests are repeated after ``pause`` seconds or more.
    Pages received are kept until the snapshot is stored, so a run that was
    stopped or refused goes on with the pages it lacks.  A page that keeps
    failing fails the job before snapshot, star or tables change.
    """
    day = _dt.date.fromisoformat(run_date) if isinstance(run_date, str) else run_date
    started = Versions(spark, f"{warehouse_dir(spark)}/live_pages")
    entry = f"{day}/{limit}"
    if not started.folders(entry):
        started.publish([started.new_folder()], entry)
    pages, records = live_feed.extract(spark, ask, started.folders(entry)[0], day, limit, pause=pause)
    _store_snapshot(spark, feed.extract(pages, records, day), day)
    # The next run for this date asks for all pages anew.
    started.publish([], entry)
    return _load_star(spark, transform_snapshot(spark, day), target)


def warehouse_schema_create(
    spark: SparkSession, source_dir: str, run_date: _dt.date | str | None = None, target: Warehouse | None = None
) -> DataFrame:
    """Create the daily star's typed tables, load one run twice, and report the columns as stored."""
    star = _extracted_star(spark, source_dir, run_date)
    # Published files hold quoted line breaks, so one task reads each; parse them once for both loads.
    star = daily_star.DailyStar(*[materialize(table) for table in star.tables().values()])
    with _loading(spark, "daily_tables", target) as tables:
        for _ in range(2):
            daily_star.load_tables(spark, star, tables)
    return daily_star.stored_columns(tables)


# --- profiles ------------------------------------------------------------------


def monthly_outcome_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcomes per month and outcome type with each type's share of the month."""
    return profiles.monthly_outcome_mix(_lines_unkeyed(spark, source_dir))


def outcome_mix_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcomes per animal type and outcome type with shares within the animal type."""
    return profiles.outcome_mix_by_type(_lines_unkeyed(spark, source_dir))


def animal_outcome_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per animal: outcome count, distinct types, first and last time, latest outcome."""
    return profiles.animal_outcome_history(_lines_unkeyed(spark, source_dir), "src_line")


def outcome_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of one outcome type following another for the same animal."""
    return profiles.outcome_transitions(_lines_unkeyed(spark, source_dir), "src_line")


def outcome_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days between consecutive outcomes of the same animal, per outcome-type pair."""
    return profiles.outcome_intervals(_lines_unkeyed(spark, source_dir), "src_line")


def adoption_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per animal type, adoptions followed by another outcome of the animal within 30 days."""
    return profiles.adoption_returns(_lines_unkeyed(spark, source_dir), order_col="src_line")


def adoption_returns_by_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Adoption returns within 30 days per animal type and age band at adoption."""
    return profiles.adoption_returns_by_band(_lines_unkeyed(spark, source_dir), order_col="src_line")


def breed_adoption_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Adoption share per animal type and main breed, ranked within the type."""
    return profiles.breed_adoption_rates(_lines_unkeyed(spark, source_dir))


def daily_outcomes_by_type_running(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcomes per day and type with each type's running total."""
    return profiles.daily_outcomes_by_type_running(_lines_unkeyed(spark, source_dir))


def approx_animals_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct animals per animal type."""
    return profiles.approx_animals_by_type(_cells(spark, source_dir))


def approx_monthly_distinct_animals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct animals per calendar month."""
    return profiles.approx_monthly_distinct_animals(_lines_unkeyed(spark, source_dir))


def approx_age_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of age at outcome per animal type."""
    return profiles.approx_age_quantiles(_lines_unkeyed(spark, source_dir))


def export_lateness_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export lines per lateness in days behind the latest earlier line."""
    return profiles.export_lateness_profile(_cells(spark, source_dir))


def duplicate_event_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of export lines repeating each other in every cell."""
    return profiles.duplicate_event_report(_cells(spark, source_dir))


def export_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export cells that would stop a load or distort its reports."""
    return export_quality.export_quality_report(_cells(spark, source_dir), read_table(spark, source_dir, "outcome_codes"))


def first_seen_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense keys of distinct (animal type, breed) pairs by first appearance."""
    return profiles.first_seen_keys(_cells(spark, source_dir))


def outcome_code_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every export line's outcome label with its numeric code."""
    return reconcile.outcome_code_map(_cells(spark, source_dir), read_table(spark, source_dir, "outcome_codes"))


# --- stays ---------------------------------------------------------------------


def _stays(spark: SparkSession, source_dir: str, *details: str) -> DataFrame:
    intakes = null_tokens_to_null(read_table(spark, source_dir, "intake_events"), stays.INTAKE_TEXT_COLUMNS)
    return stays.shelter_stays(intakes, _lines_unkeyed(spark, source_dir), *details)


def shelter_stays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every intake with the outcome that ended the stay, if there is one."""
    return _stays(spark, source_dir)


def intake_to_outcome_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from intake to outcome per animal type and outcome type."""
    return stays.intake_to_outcome_days(shelter_stays(spark, source_dir))


def outcome_chance_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance of each kind of outcome by each day after intake, per animal type."""
    return stays.outcome_chance_by_day(shelter_stays(spark, source_dir))


def daily_shelter_census(spark: SparkSession, source_dir: str) -> DataFrame:
    """Animals in care at the end of each day per animal type, with arrivals and departures."""
    return stays.daily_census(materialize(stays.daily_movements(shelter_stays(spark, source_dir))))


# --- comparisons ---------------------------------------------------------------


def _two_latest_runs(records: DataFrame) -> tuple[_dt.date, _dt.date]:
    runs = [r[0] for r in records.select("run_date").distinct().orderBy(F.col("run_date").desc()).limit(2).collect()]
    if len(runs) < 2:
        raise ValueError("comparing runs needs at least two extract runs")
    return runs[1], runs[0]


def snapshot_diff(spark: SparkSession, source_dir: str, first_run=None, second_run=None) -> DataFrame:
    """Events added, removed or changed between two feed runs (default: the two latest)."""
    records = read_table(spark, source_dir, "feed_records")
    if first_run is None or second_run is None:
        first_run, second_run = _two_latest_runs(records)
    return reconcile.snapshot_diff(feed.project_records(records), first_run, second_run)


def feed_export_reconcile(spark: SparkSession, source_dir: str, run_date: _dt.date | str | None = None) -> DataFrame:
    """For each event of one feed run, how many export lines record it."""
    return reconcile.feed_export_reconcile(feed_clean(spark, source_dir, run_date), _lines_unkeyed(spark, source_dir))


def outcome_event_master(spark: SparkSession, source_dir: str, run_date: _dt.date | str | None = None) -> DataFrame:
    """Every outcome event of one feed run, the export and earlier staging rows, with its best known values."""
    return event_master.event_master([
        event_master.from_feed(feed_clean(spark, source_dir, run_date)),
        event_master.from_staging(_lines_unkeyed(spark, source_dir), "src_line"),
        event_master.from_staging(read_table(spark, source_dir, "staged_history"), "temp_key"),
    ])


def apply_run_to_history(spark: SparkSession, source_dir: str, run_date: _dt.date | str) -> None:
    """Bring the stored history of animal descriptions up to one feed run.

    The run's entry holds the versions that it ended and those current after
    it, so applying a run again replaces what it did the first time.  Runs
    are applied in date order; after a correction, apply the later ones again.
    """
    history = Versions(spark, f"{warehouse_dir(spark)}/animal_history")
    day = str(run_date)
    before = max((d for d in history.entries() if d < day), default=None)
    current = spark.read.parquet(f"{history.folders(before)[0]}/current") if before else spark.createDataFrame([], animal_history.VERSION)
    changes = materialize(animal_history.compared(current, animal_history.descriptions(feed_clean(spark, source_dir, run_date))))
    folder = history.new_folder()
    animal_history.ended(changes, run_date).write.parquet(f"{folder}/ended")
    animal_history.current(changes, run_date).write.parquet(f"{folder}/current")
    history.publish([folder], day)


def animal_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each animal's description over all feed runs, applied one after the other."""
    days = sorted(r.run_date for r in read_table(spark, source_dir, "feed_pages").select("run_date").distinct().collect())
    for day in days:
        apply_run_to_history(spark, source_dir, day)
    runs = Versions(spark, f"{warehouse_dir(spark)}/animal_history").entries()
    parts = [f"{folders[0]}/ended" for folders in runs.values()] + [f"{runs[day][0]}/current" for day in [max(runs, default=None)] if day]
    return spark.read.schema(animal_history.VERSION).parquet(*parts) if parts else spark.createDataFrame([], animal_history.VERSION)


# --- the accumulated staging table ---------------------------------------------

# Load time stamped on staging rows by the packaged staging jobs.
LOAD_TIME = _dt.datetime(2024, 7, 1)


def staged_append_load(spark: SparkSession, source_dir: str, load_time: _dt.datetime = LOAD_TIME) -> DataFrame:
    """Append the cleaned export to the staging table of earlier loads with continuing keys; returns the table."""
    with _loading(spark, "staging") as wh:
        wh.replace(read_table(spark, source_dir, "staged_history"), "temp_table")
        wh.append(staging.appended_rows(wh.read("temp_table"), _staging(spark, source_dir), load_time), "temp_table")
    return wh.read("temp_table")


def staged_upsert(spark: SparkSession, source_dir: str, load_time: _dt.datetime = LOAD_TIME) -> DataFrame:
    """Merge the cleaned export into the staging table by event key; returns the table.

    The staging table is kept partitioned by a hash bucket of the event key,
    so a merge rewrites only the buckets its source keys fall in.  It starts
    from the staging rows of earlier loads.
    """
    versions = Versions(spark, f"{warehouse_dir(spark)}/merged_staging")
    folder = versions.new_folder()
    staging.write_bucketed(read_table(spark, source_dir, "staged_history"), folder)
    cleaned, bounds = _staging_counted(spark, source_dir)
    staging.merge_into(spark, folder, cleaned, load_time, bounds)
    versions.publish([folder])
    return staging.read_bucketed(spark, folder).select(*schemas.STAGING_LOADED.fieldNames())


def _history(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "staged_history").select(*schemas.STAGING_COLUMNS)


def history_star_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staged star built over the accumulated staging table; writes dimensions, then the fact."""
    with _loading(spark, "history_star") as wh:
        staged_star.load(_history(spark, source_dir), wh)
    return wh.read("outcomesfact")


# --- streams -------------------------------------------------------------------


def _stream_dirs(spark: SparkSession, name: str, source: str) -> tuple[str, str]:
    """Table folder and checkpoint folder of one stream over one source.

    Each source path gets folders of its own, so a rerun over the same
    source resumes its stream (and finds nothing new) instead of mixing
    sources in one checkpoint.
    """
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{warehouse_dir(spark)}/streams/{name}/{tag}", f"{checkpoint_root(spark)}/streams/{name}/{tag}"


def _table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def export_stream_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the export into the staging table batch by batch; returns the staging table."""
    source = _table_path(source_dir, "outcome_export")
    table, ckpt = _stream_dirs(spark, "export_staging", source)
    stream = loads.read_stream(spark, source, schemas.EXPORT, max_files_per_trigger=1)
    loads.run(stream, loads.staging_batch_writer(table), ckpt)
    return loads.staged_table(spark, table)


def stream_daily_outcome_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the export into outcomes per event day with a running total; returns the table."""
    source = _table_path(source_dir, "outcome_export")
    table, ckpt = _stream_dirs(spark, "daily_counts", source)
    stream = loads.read_stream(spark, source, schemas.EXPORT)
    loads.run(loads.daily_counts_stream(stream), loads.daily_counts_writer(table), ckpt, output_mode="complete")
    return spark.read.parquet(table)


def stream_animals_in_care(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream intakes and outcomes into a current table of each animal's last event; returns the animals in care."""
    intakes, export = _table_path(source_dir, "intake_events"), _table_path(source_dir, "outcome_export")
    table, ckpt = _stream_dirs(spark, "animals_in_care", intakes)
    came = loads.read_stream(spark, intakes, schemas.INTAKES, max_files_per_trigger=1)
    left = loads.read_stream(spark, export, schemas.EXPORT, max_files_per_trigger=1)
    came = null_tokens_to_null(came, stays.INTAKE_TEXT_COLUMNS)
    left = null_tokens_to_null(left, schemas.EXPORT_TEXT_COLUMNS)
    loads.run(stays.care_events(came, left), loads.last_event_writer(table), ckpt)
    return stays.in_care(loads.read_table(spark, table, stays.LAST_EVENT))


def feed_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream feed records into a current table with the latest record per event; returns it."""
    source = _table_path(source_dir, "feed_records")
    table, ckpt = _stream_dirs(spark, "feed_current", source)
    record_schema = "run_date date, page_offset bigint, page_pos int, body string"
    stream = loads.read_stream(spark, source, record_schema, max_files_per_trigger=1)
    loads.run(stream, loads.current_table_writer(table, table + "_quarantine"), ckpt)
    return loads.current_table(spark, table)


# --- model -----------------------------------------------------------------------


def adoption_propensity_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability of adoption for held-out export lines, from a model of the other lines."""
    model_path = f"{warehouse_dir(spark)}/models/adoption_propensity"
    return propensity.score_held_out(cleaning.staged_rows(_cells(spark, source_dir)), model_path)


def stay_length_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days that held-out intakes are likely to stay in care, from a model of the other stays."""
    known = stay_length.at_intake(_stays(spark, source_dir, *stay_length.INTAKE_DETAILS), holdout_every=5)
    model = stay_length.fit(known, f"{warehouse_dir(spark)}/models/stay_length")
    return stay_length.predict(known.where("held"), model)
