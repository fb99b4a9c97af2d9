"""Column functions and column-set operators on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from outcome_mart.functions import age_band, calendar_age_360, missing_to_null, outcome_code_literal, split_word
from outcome_mart.functions.dates import local_date, parse_timestamp_auto
from outcome_mart.operators.columns import drop_columns, normalize_names, rename_columns


def test_null_tokens_are_exact(spark):
    # Made-up cells: tokens, near-misses with a space or other case, and plain text.
    df = spark.createDataFrame([("N/A",), (" N/A",), ("Null",), ("",), (None,), ("nan",), ("ok",)], "c string")
    assert [r[0] for r in df.select(missing_to_null("c")).collect()] == [None, " N/A", "Null", None, None, None, "ok"]


def test_split_word_missing_and_extra(spark):
    df = spark.createDataFrame([("Jan 2023",), ("Unknown",), (None,)], "c string")
    got = df.select(split_word("c", 0, "c").alias("a"), split_word("c", 1, "c").alias("b")).collect()
    assert [tuple(r) for r in got] == [("Jan", "2023"), ("Unknown", None), (None, None)]
    with pytest.raises(Exception, match="more than 2 words"):
        spark.createDataFrame([("a b c",)], "c string").select(split_word("c", 0, "c")).collect()


@pytest.mark.parametrize(
    "dob,band",
    [
        (dt.date(2013, 12, 31), "Adults"),
        (dt.date(2013, 12, 30), "Seniors"),
        (dt.date(2023, 1, 2), "Kittens"),
        (dt.date(2023, 1, 1), "Adults"),
        (dt.date(2024, 6, 1), "Kittens"),
        (None, "Unknown"),
    ],
)
def test_age_band_edges(spark, dob, band):
    df = spark.createDataFrame([(dob,)], "dob date")
    assert df.select(age_band("dob", "2023-12-31")).first()[0] == band


def test_calendar_age_borrows_birth_month_days(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 31),)], "dob date")
    # 2023-01-31 to 2023-03-01: 30*2 + (1 - 31) + (31 - 30) = 31
    assert df.select(calendar_age_360("dob", "2023-03-01")).first()[0] == 31


def test_local_date_in_mountain_time(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 7, 2, 5, 30),), (dt.datetime(2024, 1, 2, 6, 30),)], "t timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    got = [r[0] for r in df.select(local_date("t", "US/Mountain", zone)).collect()]
    assert got == [dt.date(2024, 7, 1), dt.date(2024, 1, 1)]


def test_outcome_code_literal(spark):
    df = spark.createDataFrame([("Adoption",), ("N/A",), ("adoption",), (None,)], "c string")
    assert [r[0] for r in df.select(outcome_code_literal("c")).collect()] == [2, 10, None, None]


def test_parse_timestamp_auto(spark):
    # Made-up times in several layouts, and one that fits none.
    df = spark.createDataFrame([("2024-07-01T10:11:12.000",), ("01/05/2023 12:30:00 PM",), ("2020-02-29",), (None,)], "c string")
    got = [r[0] for r in df.select(parse_timestamp_auto("c")).collect()]
    assert got == [dt.datetime(2024, 7, 1, 10, 11, 12), dt.datetime(2023, 1, 5, 12, 30), dt.datetime(2020, 2, 29), None]
    with pytest.raises(Exception):
        spark.createDataFrame([("not a time",)], "c string").select(parse_timestamp_auto("c")).collect()


def test_column_operators(spark):
    df = spark.createDataFrame([(1, "a")], "`Animal ID` long, `Date of Birth` string")
    assert normalize_names(df).columns == ["animal_id", "date_of_birth"]
    assert rename_columns(normalize_names(df), {"animal_id": "id", "nope": "x"}).columns == ["id", "date_of_birth"]
    with pytest.raises(ValueError):
        drop_columns(df, ["missing"])
    assert drop_columns(df, ["Animal ID"]).columns == ["Date of Birth"]
    assert df.select(F.lit(1)).count() == 1
