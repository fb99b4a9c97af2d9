"""Date and time expressions: parsing, calendar age bands and local dates.

With ANSI mode on, a value that does not fit its format fails the job.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month-first, 12-hour outcome time of the export, e.g. ``01/05/2023 12:30:00 AM``.
# Single-letter fields accept both padded and unpadded input.
MDY_TIMESTAMP = "M/d/yyyy h:m:s a"
# Month-first birth date of the export, e.g. ``12/31/2013``.
MDY_DATE = "M/d/yyyy"
ISO_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def checked(parsed: Column, raw: Column, what: str) -> Column:
    """``parsed``, failing the job when non-null text gave null.

    ANSI mode already fails on such values; this keeps the rule when a
    session runs without it.
    """
    message = F.concat(F.lit(f"cannot parse {what}: '"), raw, F.lit("'"))
    return F.when(raw.isNotNull() & parsed.isNull(), F.raise_error(message)).otherwise(parsed)


def parse_mdy_timestamp(c: str | Column) -> Column:
    """Month/day/year 12-hour text to a timestamp without zone; bad text fails the job."""
    raw = _col(c)
    return checked(F.to_timestamp_ntz(raw, F.lit(MDY_TIMESTAMP)), raw, "month/day/year time")


def parse_mdy_date(c: str | Column) -> Column:
    """Month/day/year text to a date; bad text fails the job."""
    raw = _col(c)
    return checked(F.to_date(raw, MDY_DATE), raw, "month/day/year date")


def parse_iso_timestamp(c: str | Column) -> Column:
    """ISO 8601 date, with or without a time, to a timestamp; a zone, a year alone or other text fails."""
    raw = _col(c)
    return checked(F.when(raw.rlike(ISO_DATE_TIME), raw.cast("timestamp_ntz")), raw, "ISO date-time")


# Layouts tried, in order, for date-times given without a stated format.
AUTO_TIMESTAMP_FORMATS = (
    "yyyy-MM-dd'T'HH:mm:ss.SSS",
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd",
    "M/d/yyyy h:mm:ss a",
    "M/d/yyyy H:mm:ss",
    "M/d/yyyy",
)


def parse_timestamp_auto(c: str | Column, formats: tuple[str, ...] = AUTO_TIMESTAMP_FORMATS) -> Column:
    """A date-time with no stated format: the first of ``formats`` that fits; none fitting fails the job."""
    raw = _col(c)
    tries = [F.try_to_timestamp(raw, F.lit(f)).cast("timestamp_ntz") for f in formats]
    return checked(F.coalesce(*tries), raw, "date-time")


def parse_iso_date(c: str | Column) -> Column:
    """The calendar date of an ISO 8601 date-time."""
    return F.to_date(parse_iso_timestamp(c))


def _as_date(as_of: str | _dt.date | Column | None) -> Column:
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def calendar_age_360(dob: str | Column, as_of: str | _dt.date | Column | None = None) -> Column:
    """Age from ``dob`` to ``as_of`` as a day count with 30-day months and 360-day years.

    Fields are subtracted one by one; when the day of ``as_of`` is before the
    day of birth, a month is borrowed with the length of the birth month.
    This is the value an interval comparison of a calendar age against whole
    years looks at: ``< 360`` is under one year, ``<= 3600`` is at most ten.
    """
    d = _col(dob)
    a = _as_date(as_of)
    base = (
        F.lit(360) * (F.year(a) - F.year(d))
        + F.lit(30) * (F.month(a) - F.month(d))
        + (F.dayofmonth(a) - F.dayofmonth(d))
    )
    borrow = F.when(F.dayofmonth(a) < F.dayofmonth(d), F.dayofmonth(F.last_day(d)) - F.lit(30)).otherwise(F.lit(0))
    return base + borrow


def age_band(dob: str | Column, as_of: str | _dt.date | Column | None = None) -> Column:
    """``Kittens`` under one year, ``Adults`` one to ten years inclusive,
    ``Seniors`` above, ``Unknown`` for a missing birth date.  Future births
    are ``Kittens``."""
    d = _col(dob)
    age = calendar_age_360(d, as_of)
    return (
        F.when(d.isNull(), F.lit("Unknown"))
        .when(age < 360, F.lit("Kittens"))
        .when(age <= 3600, F.lit("Adults"))
        .otherwise(F.lit("Seniors"))
    )


def local_date(instant: str | Column, zone: str, session_zone: str) -> Column:
    """Calendar date of an instant in ``zone`` (daylight saving applied).

    ``session_zone`` is the session time zone, in which Spark renders
    instants as wall-clock time before the zone conversion.
    """
    wall = _col(instant).cast("timestamp_ntz")
    return F.to_date(F.convert_timezone(F.lit(session_zone), F.lit(zone), wall))
