"""Operators on ids at both ends of the range, and in sessions that have loaded tables before."""

from __future__ import annotations

from outcome_mart.llm import line_runs, urls
from outcome_mart.sources.warehouse import Warehouse


def test_lines_of_documents_with_very_distant_ids(spark):
    ids = [-(2**63), -5, 0, 7, 2**62, 2**63 - 1]
    docs = spark.createDataFrame([(i, "a line that all of them share\nmine") for i in ids], "doc_id long, text string")
    kept = {r.doc_id: (r.text, r.n_dropped) for r in line_runs.drop_repeated_lines(docs).collect()}
    assert kept == {i: ("mine", 1) for i in ids[:-1]} | {ids[-1]: ("a line that all of them share\nmine", 0)}


def test_url_filter_after_a_table_load(spark, tmp_path):
    Warehouse(spark, str(tmp_path)).replace(spark.range(3), "numbers")
    model = urls.train(spark.createDataFrame(urls.LABELLED_URLS, "url string, label int"))
    pages = spark.createDataFrame([(1, "http://best-casino.example/slots"), (2, "https://library.example/en/1"), (3, None)], "page_id long, url string")
    found = {r.page_id: r.verdict for r in urls.judge(pages, model, [], []).collect()}
    assert found[1] == "block" and found[2] == "allow" and len(found) == 3
