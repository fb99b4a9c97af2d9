"""Length of stay: better than the median, and blind to whatever happens after the intake."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from comparing import data_dir
from outcome_mart import jobs
from outcome_mart.plans import stay_length

STAY = (
    "intake_id long, animal_id string, animal_type string, intake_type string, intake_at timestamp_ntz, status string, "
    "stay_days int, intake_condition string, age_upon_intake string"
)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_beats_the_median_of_the_learning_stays(spark, scale):
    source = data_dir(scale)
    stays = jobs.shelter_stays(spark, source).toPandas()
    held = stays[stays.intake_id % 5 == 0]
    found = jobs.stay_length_model(spark, source).toPandas()
    assert sorted(found.intake_id) == sorted(held.intake_id)
    assert (found.predicted_days >= 0).all()
    learned = stays[(stays.intake_id % 5 != 0) & (stays.status == "closed")].stay_days.median()
    closed = held[held.status == "closed"].merge(found, on="intake_id")
    error = (closed.stay_days - closed.predicted_days).abs().mean()
    assert error <= 0.9 * (closed.stay_days - learned).abs().mean()


def _made_up_stays():
    """Stays made up for the test: cats stay ten times as long as dogs; some cells are missing."""
    start = dt.datetime(2020, 1, 1)
    for i in range(1, 201):
        cat = i % 2 == 0
        came = start + dt.timedelta(days=30 * i)
        yield i, f"A{i % 7}", "Cat" if cat else "Dog", None if i % 11 == 0 else "Stray", came, "closed", 30 if cat else 3, "Normal", [None, "", "2 years", "many"][i % 4]


def test_later_events_change_no_prediction(spark):
    rows = list(_made_up_stays())
    everything = stay_length.at_intake(spark.createDataFrame(rows, STAY), 5)
    model = stay_length.fit(everything, tempfile.mkdtemp(prefix="stay-length-") + "/model")
    early = stay_length.at_intake(spark.createDataFrame(rows[:100], STAY), 5)
    predicted = {r[0]: r[1] for r in stay_length.predict(everything, model).collect()}
    assert {r[0]: r[1] for r in stay_length.predict(early, model).collect()} == {i: predicted[i] for i in range(1, 101)}
    assert 20 < predicted[10] < 40 and predicted[5] < 6


def test_held_out_lengths_do_not_reach_the_model(spark):
    rows = spark.createDataFrame(list(_made_up_stays()), STAY)
    longer = rows.withColumn("stay_days", F.when(F.col("intake_id") % 5 == 0, 999).otherwise(F.col("stay_days")))
    features = [stay_length.at_intake(r, 5).where("not held").orderBy("intake_id").collect() for r in (rows, longer)]
    assert features[0] == features[1]


def test_no_stays(spark):
    none = stay_length.at_intake(spark.createDataFrame([], STAY), 5)
    model = stay_length.fit(none, tempfile.mkdtemp(prefix="stay-length-") + "/model")
    assert model is None and stay_length.predict(none, model).collect() == []
