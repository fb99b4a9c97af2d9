"""Published versions: whole for readers, side by side by entry, and safe with several writers."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from outcome_mart.sources.versions import Versions


def _write(spark, versions, n):
    folder = versions.new_folder()
    spark.range(n).write.parquet(f"{folder}/numbers")
    return folder


def test_readers_get_the_last_published_version(spark, tmp_path):
    place = Versions(spark, f"{tmp_path}/place")
    assert place.folders() == [] and place.entries() == {}
    place.publish([_write(spark, place, 3)])
    before = spark.read.parquet(f"{place.folders()[0]}/numbers")
    _write(spark, place, 4)  # a load that stopped before it was published
    assert before.count() == 3 and len(place.folders()) == 1
    place.publish([_write(spark, place, 5)])
    place.publish([_write(spark, place, 6)], "other")
    assert spark.read.parquet(f"{place.folders()[0]}/numbers").count() == 5 and before.count() == 3
    assert set(place.entries()) == {"", "other"}


def test_writers_at_the_same_time_lose_nothing(spark, tmp_path):
    place = f"{tmp_path}/place"

    def publish(i):
        versions = Versions(spark, place)
        versions.publish([versions.new_folder()], str(i))

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(publish, range(12)))
    assert set(Versions(spark, place).entries()) == {str(i) for i in range(12)}


def test_a_version_built_on_an_outdated_one_is_refused(spark, tmp_path):
    place = Versions(spark, f"{tmp_path}/place")
    base = place.folders()
    place.publish([place.new_folder()])
    with pytest.raises(RuntimeError, match="run this one again"):
        place.publish([*base, place.new_folder()], expected=base)
