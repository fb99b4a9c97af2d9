"""Keys over many buckets and line numbers of CSV files: the input is read once, and lines are not shuffled."""

from __future__ import annotations

import contextlib
import io

import pytest

from outcome_mart import schemas
from outcome_mart.operators.keys import first_seen_key, prefix_sum
from outcome_mart.sources.export import scan_csv


def _plan(df) -> str:
    printed = io.StringIO()
    with contextlib.redirect_stdout(printed):
        df.explain("simple")
    return printed.getvalue()


@pytest.fixture()
def rows(spark, tmp_path):
    made = [(i, None if i % 5 == 0 else f"k{i * 7 % 11}", i % 3) for i in range(60)]
    spark.createDataFrame(made, "o long, k string, v long").write.parquet(f"{tmp_path}/rows")
    return made, spark.read.parquet(f"{tmp_path}/rows")


def test_sums_over_many_buckets_read_their_input_once(rows):
    made, table = rows
    summed = prefix_sum(table, "o", "v", "s", (0, 59, 60), rows_per_bucket=7)
    assert "FileScan" not in _plan(summed)
    assert {r.o: r.s for r in summed.collect()} == {o: sum(v for p, _, v in made if p < o) for o, _, _ in made}


def test_first_seen_tuples_are_grouped_once(rows):
    made, table = rows
    keyed = first_seen_key(table, ["k"], "o", "key", (0, 59, 60), rows_per_bucket=7)
    assert "FileScan" not in _plan(keyed)
    assert {r.k: r.key for r in keyed.collect()} == {k: i for i, k in enumerate(dict.fromkeys(k for _, k, _ in made), 1)}


def test_csv_lines_are_numbered_without_a_shuffle(spark, tmp_path):
    header = ",".join(schemas.EXPORT_CSV_HEADERS)
    for part, names in enumerate((["A", "B"], ["C"], [])):
        lines = "".join(f"{name}{',x' * (len(schemas.EXPORT_CSV_HEADERS) - 1)}\n" for name in names)
        (tmp_path / f"part-{part}.csv").write_text(f"{header}\n{lines}")
    got = scan_csv(spark, str(tmp_path), multi_line=True)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "SortMergeJoin" not in _plan(got)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sorted((r.src_line, r.animal_id) for r in got.collect()) == [(0, "A"), (1, "B"), (2, "C")]
