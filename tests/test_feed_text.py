"""Exact text of feed records, and dates that must fail; all bodies are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from outcome_mart.functions.dates import parse_iso_timestamp, parse_mdy_timestamp
from outcome_mart.sources.feed import project_records


def _fields(spark, body):
    return project_records(spark.createDataFrame([(body,)], "body string")).first()


def test_numbers_and_booleans_keep_their_text(spark):
    row = _fields(spark, '\n {"animal_id": 1.10, "name": "a: 5, \\"b\\": 7", "breed": 1e5, "color": true, "x": [1, 2]}')
    assert (row.animal_id, row.name, row.breed, row.color) == ("1.10", 'a: 5, "b": 7', "1e5", "true")


@pytest.mark.parametrize("body", ['{"name": "a"} junk', "{'name': 'a'}", "[1]", "text"])
def test_other_than_an_object_fails(spark, body):
    with pytest.raises(Exception):
        _fields(spark, body)


def test_unpadded_times_parse_and_partial_or_zoned_dates_fail(spark):
    one = spark.range(1)
    assert str(one.select(parse_mdy_timestamp(F.lit("1/5/2023 9:5:3 AM"))).first()[0]) == "2023-01-05 09:05:03"
    for text in ("2024", "2024-01-01T00:00:00+05:00"):
        with pytest.raises(Exception):
            one.select(parse_iso_timestamp(F.lit(text))).collect()
