"""Sources and sinks round trips, key properties and integrity checks."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from comparing import data_dir
from golden import ROWS, write_export
from outcome_mart import jobs, schemas
from outcome_mart.operators import checks
from outcome_mart.operators.keys import dense_rank_key, first_seen_key
from outcome_mart.plans import daily_star
from outcome_mart.sources.export import export_cells, read_table, scan_csv
from outcome_mart.sources.files import read_csv, write_csv
from outcome_mart.sources.http import read_csv_urls, read_paged_feed
from outcome_mart.sources.warehouse import Warehouse


def test_scan_csv_reads_spreadsheet_dialect(spark):
    folder = tempfile.mkdtemp(prefix="csv-in-")
    path = os.path.join(folder, "export.csv")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(",".join(schemas.EXPORT_CSV_HEADERS) + "\n")
        for r in ROWS:
            fh.write(",".join('"' + v.replace('"', '""') + '"' if ("," in v or '"' in v) else v for v in r) + "\n")
    got = scan_csv(spark, path).orderBy("src_line").collect()
    assert [r.src_line for r in got] == list(range(12))
    assert got[9].name == 'Big "Bo"' and got[5].breed == "Collie, Rough"
    assert got[1].name is None and got[7].outcome_type is None


def test_csv_round_trip_keeps_text(spark):
    # Made-up awkward values: commas, quotes, line breaks, padding and Unicode.
    values = [(0, 'a, "b"', " padded "), (1, "line\nbreak", "Ünïcode é"), (2, "", None), (3, "N/A", "nan")]
    df = spark.createDataFrame(values, "k long, a string, b string")
    out = tempfile.mkdtemp(prefix="csv-out-") + "/t"
    write_csv(df, out, order_by=["k"])
    back = read_csv(spark, out, df.schema).orderBy("k").collect()
    assert [tuple(r) for r in back] == [(0, 'a, "b"', " padded "), (1, "line\nbreak", "Ünïcode é"), (2, None, None), (3, None, None)]


def test_clean_export_file_is_in_row_order(spark):
    source = data_dir("sf0.001")
    jobs.clean_export(spark, source)
    from outcome_mart.session import warehouse_dir

    folder = warehouse_dir(spark) + "/exports/clean_export"
    numbers = []
    for part in sorted(glob.glob(folder.replace("file:", "") + "/part-*.csv")):
        text = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(part)
        numbers += [int(r.row_number) for r in text.select("row_number").collect()]
    assert numbers == list(range(1200))


def test_csv_urls_and_paged_feed_sources(spark):
    folder = tempfile.mkdtemp(prefix="http-")
    urls = []
    for i, chunk in enumerate((ROWS[:5], ROWS[5:])):
        path = os.path.join(folder, f"part{i}.csv")
        with open(path, "w", encoding="utf-8", newline="") as fh:
            import csv

            w = csv.writer(fh)
            w.writerow(schemas.EXPORT_CSV_HEADERS)
            w.writerows(chunk)
        urls.append("file://" + path)
    got = read_csv_urls(spark, urls).orderBy("src_line").collect()
    assert [r.animal_id for r in got] == [r[0] for r in ROWS] and [r.src_line for r in got] == list(range(12))
    # Made-up feed pages of two records each, served from files.
    pages = {0: [{"animal_id": "A1"}, {"animal_id": "A2"}], 2: [{"animal_id": "A3", "x": 1}], 4: [], 6: [], 8: []}
    for offset, records in pages.items():
        with open(os.path.join(folder, f"page-{offset}.json"), "w") as fh:
            json.dump(records, fh)
    template = "file://" + folder + "/page-{offset}.json"
    feed = read_paged_feed(spark, template, limit=2).orderBy("page_offset", "page_pos").collect()
    assert [(r.page_offset, r.page_pos, json.loads(r.body)["animal_id"]) for r in feed] == [(0, 0, "A1"), (0, 1, "A2"), (2, 0, "A3")]
    with open(os.path.join(folder, "page-4.json"), "w") as fh:
        json.dump([{"animal_id": "A4"}], fh)
    # The end moves with the feed.
    assert read_paged_feed(spark, template, limit=2).count() == 4


@pytest.mark.parametrize("kind", ["path", "catalog", "jdbc"])
def test_warehouse_targets_round_trip(spark, scratch, kind):
    df = spark.createDataFrame([(1, "a", dt.date(2020, 1, 1)), (2, None, None)], "k long, s string, d date")
    location = {
        "path": os.path.join(scratch, "wh-target"),
        "catalog": "default",
        "jdbc": "jdbc:derby:memory:outcome_tests;create=true",
    }[kind]
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"} if kind == "jdbc" else {}
    wh = Warehouse(spark, location, kind, props)
    name = f"round_trip_{kind}"
    assert wh.replace(df, name) == 2
    assert wh.append(df.select("s", "k"), name) == 2
    assert sorted(r.k for r in wh.read(name).collect()) == [1, 1, 2, 2]
    assert wh.replace(df, name) == 2 and wh.read(name).count() == 2
    with pytest.raises(ValueError):
        wh.append(df.withColumn("extra", F.lit(1)), name)


@pytest.mark.parametrize("partitions", [1, 7])
def test_dense_keys_do_not_depend_on_partitioning(spark, partitions):
    df = spark.range(0, 5000).select((F.col("id") * 3 + 11).alias("pos"), (F.col("id") % 13).alias("g")).repartition(partitions)
    keyed = dense_rank_key(df, ["pos"], "k", rows_per_bucket=300).collect()
    assert sorted((r.pos, r.k) for r in keyed) == [(i * 3 + 11, i + 1) for i in range(5000)]
    first = first_seen_key(df, ["g"], "pos", "gk", rows_per_bucket=2).orderBy("gk").collect()
    assert [r.g for r in first] == list(range(13)) and [r.gk for r in first] == list(range(1, 14))


def test_integrity_reports_planted_violations(spark):
    animal = spark.createDataFrame([(1, "Cat"), (1, "Dog"), (None, "Cat"), (3, None)], "animal_key long, animal_type string")
    fact = spark.createDataFrame([(1, 1), (2, 9), (3, None)], "outcome_id long, animal_key long")
    found = checks.union_all(
        [
            checks.check_unique(animal, "animaldimension", "animal_key"),
            checks.check_not_null(animal, "animaldimension", ["animal_key", "animal_type"]),
            checks.check_foreign_key(fact, "outcomesfact", "animal_key", animal, "animal_key"),
        ]
    )
    rows = {(r.check_name, r.column_name, r.bad_value, r.n_rows) for r in found.collect()}
    assert rows == {
        ("unique", "animal_key", "1", 2),
        ("not_null", "animal_key", None, 1),
        ("not_null", "animal_type", None, 1),
        ("foreign_key", "animal_key", "9", 1),
    }
    with pytest.raises(ValueError, match="integrity check failed"):
        checks.raise_on_violations(found)


def test_daily_refresh_is_repeatable(spark, scratch):
    from outcome_mart.session import WAREHOUSE_CONF

    spark.conf.set(WAREHOUSE_CONF, os.path.join(scratch, "refresh-twice"))
    source = data_dir("sf0.001")
    first = sorted(tuple(r) for r in jobs.daily_star_refresh(spark, source, "2024-07-02").collect())
    root = os.path.join(scratch, "refresh-twice", "own")
    jobs.feed_extract_snapshot(spark, source, "2024-07-01", root)
    older = sorted(tuple(r) for r in daily_star.read_snapshot(spark, root, dt.date(2024, 7, 1)).collect())
    published = jobs.daily_star_transform(spark, source, "2024-07-02")
    again = sorted(tuple(r) for r in jobs.daily_star_refresh(spark, source, "2024-07-02").collect())
    assert published.count() == len(first)  # still readable after a later run
    assert first == again and len(first) > 0
    still = sorted(tuple(r) for r in daily_star.read_snapshot(spark, root, dt.date(2024, 7, 1)).collect())
    assert older == still
    loaded = jobs.daily_star_table_load(spark, source, "2024-07-02").collect()
    assert {r.table_name for r in loaded} == {"animaldimension", "datedimension", "outcomedimension", "outcomesfact"}


def test_row_star_append_mode_adds_rows(spark, scratch):
    from outcome_mart.session import WAREHOUSE_CONF

    spark.conf.set(WAREHOUSE_CONF, os.path.join(scratch, "append-mode"))
    golden = write_export()
    assert jobs.row_star_load(spark, golden).count() == 8
    assert jobs.row_star_load(spark, golden, mode="append").count() == 16
    assert jobs.row_star_load(spark, golden).count() == 8


def test_star_load_into_a_jdbc_database(spark):
    golden = write_export()
    target = Warehouse(spark, "jdbc:derby:memory:outcome_star;create=true", "jdbc", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    facts = jobs.staged_star_load(spark, golden, target=target)
    assert facts.count() == 13
    assert target.read("timingdimension").count() == 8
