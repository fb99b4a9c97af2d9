"""The live feed: read to its end, resumed after a stop, and harmless when it fails.  All records are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from outcome_mart import jobs
from outcome_mart.session import WAREHOUSE_CONF
from outcome_mart.sources.http import record_texts

DAY = dt.date(2024, 7, 2)


def _feed(folder, n, statuses=()):
    """A feed of ``n`` records that answers the first requests for each page with ``statuses``; it logs requests in ``folder``."""
    folder.mkdir(exist_ok=True)
    record = '{"animal_id": "A%d", "animal_type": "Cat", "datetime": "2024-05-0%dT10:00:00.000", "monthyear": "2024-05-01T00:00:00.000", "breed": 1.10}'
    folder, statuses = str(folder), list(statuses)

    def ask(limit, offset):
        with open(f"{folder}/{offset}", "a") as log:
            log.write(".")
            before = log.tell() - 1
        if before < len(statuses):
            return statuses[before], '{"error": "busy"}'
        return 200, " [" + " ,\n".join(record % (i, 1 + i % 9) for i in range(offset, min(n, offset + limit))) + "] "

    return ask


def _asked(folder):
    return {int(name): os.path.getsize(folder / name) for name in os.listdir(folder)}


@pytest.fixture
def place(spark, tmp_path):
    before = spark.conf.get(WAREHOUSE_CONF)
    spark.conf.set(WAREHOUSE_CONF, f"{tmp_path}/warehouse")
    yield tmp_path
    spark.conf.set(WAREHOUSE_CONF, before)


def test_record_texts():
    assert record_texts(' [ {"a": 1.10} ,"x,]", 1e5,[2, 3]] ') == ['{"a": 1.10}', '"x,]"', "1e5", "[2, 3]"] and record_texts("[ ]") == []
    for broken in ("", "{}", "[1", "[1,]", "[1 2]"):
        with pytest.raises(ValueError):
            record_texts(broken)


def test_any_page_limit_gives_the_same_facts(spark, place):
    results = []
    for limit in (1000, 10, 7):
        fact = jobs.live_feed_refresh(spark, _feed(place / f"feed{limit}", 40, [429, 503]), DAY, limit, pause=0)
        results.append(sorted(tuple(r) for r in fact.collect()))
    assert results[0] == results[1] == results[2] and len(results[0]) == 40
    star = jobs.published_star(spark)
    assert star.animal.count() == 40 and {r.breed for r in star.animal.collect()} == {"1.10"}
    assert _asked(place / "feed10")[0] == 3


def test_a_failed_run_changes_nothing_and_is_resumed(spark, place):
    jobs.live_feed_refresh(spark, _feed(place / "first", 3), DAY, 10, pause=0)
    good, folder = _feed(place / "second", 35), str(place / "second")

    def broken(limit, offset):
        return (503, "down") if offset == 20 else good(limit, offset)

    with pytest.raises(OSError, match="offset 20 .* status 503"):
        jobs.live_feed_refresh(spark, broken, DAY, 10, pause=0)
    assert jobs.published_star(spark).fact.count() == 3
    assert jobs.live_feed_refresh(spark, good, DAY, 10, pause=0).count() == 35
    # Pages that had arrived were not asked for again.
    assert set(_asked(place / "second").values()) == {1} and os.path.isdir(folder)
