"""Sources that fetch over HTTP on the executors: CSV files by URL, and the paged JSON feed.

Both are Python data sources (``pyspark.sql.datasource``) with one input
partition per request, so fetching runs in parallel on the executors and
nothing passes through the driver.  The fetch itself is ``urllib``, which
also reads ``file://`` addresses; a failed request is retried a few times
and then fails the task (and, after Spark's task retries, the job).

Register before use.  Registration pickles this module by value, so the
Python workers need no copy of the package to run the readers; their code
refers only to the standard library and to plain values copied here::

    register_sources(spark)
    spark.read.format("outcome_csv_urls").option("urls", "\\n".join(urls)).load()
    spark.read.format("outcome_paged_json").option("url_template", t).option("limit", 50000).load()
"""

from __future__ import annotations

import csv
import io
import json
import re
import sys
import time
import urllib.request

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from outcome_mart import schemas

# Plain copies, so the pickled readers carry the values, not the module.
CSV_HEADERS = list(schemas.EXPORT_CSV_HEADERS)
TEXT_COLUMNS = list(schemas.EXPORT_TEXT_COLUMNS)
RETRIES = 3
BACKOFF_SECONDS = 2.0


def fetch(url: str, timeout: float = 60.0) -> bytes:
    """GET ``url`` with retries; raises after the last failed attempt."""
    last: Exception | None = None
    for attempt in range(RETRIES):
        try:
            with urllib.request.urlopen(url, timeout=timeout) as response:
                status = getattr(response, "status", 200)
                if status is not None and status >= 400:
                    raise OSError(f"HTTP {status} for {url}")
                return response.read()
        except Exception as err:  # network errors and HTTP errors alike
            last = err
            time.sleep(BACKOFF_SECONDS * (attempt + 1) if attempt + 1 < RETRIES else 0)
    raise OSError(f"fetching {url} failed after {RETRIES} attempts: {last}")


def record_texts(page: str) -> list[str]:
    """The elements of a JSON array as they are written, so that 1.10 stays 1.10."""
    after_blanks = lambda at: re.compile(r"[ \t\r\n]*").match(page, at).end()
    at = after_blanks(0)
    if page[at : at + 1] != "[":
        raise ValueError(f"page is not a JSON array: {page[:200]}")
    at, records = after_blanks(at + 1), []
    if page[at : at + 1] == "]":
        return records
    while True:
        _, end = json.JSONDecoder().raw_decode(page, at)
        records.append(page[at:end])
        at = after_blanks(end)
        if page[at : at + 1] == "]":
            return records
        if page[at : at + 1] != ",":
            raise ValueError(f"page breaks off after record {len(records)}")
        at = after_blanks(at + 1)


class _Part(InputPartition):
    def __init__(self, index: int, value):
        self.index = index
        self.value = value


# --- CSV files by URL ------------------------------------------------------------


class CsvUrlReader(DataSourceReader):
    def __init__(self, options):
        self.urls = [u for u in options.get("urls", "").splitlines() if u.strip()]
        self.encoding = options.get("encoding", "utf-8")

    def partitions(self):
        return [_Part(i, u) for i, u in enumerate(self.urls)]

    def read(self, partition):
        text = fetch(partition.value).decode(self.encoding)
        rows = csv.reader(io.StringIO(text, newline=""))
        header = next(rows, None)
        if header is None:
            return
        positions = [header.index(h) if h in header else None for h in CSV_HEADERS]
        for line_no, row in enumerate(rows):
            cells = [row[p] if p is not None and p < len(row) else None for p in positions]
            yield (partition.value, partition.index, line_no, *cells)


class CsvUrlSource(DataSource):
    """Export CSV files, one fetch per address; cells are text, columns bound by header name."""

    @classmethod
    def name(cls):
        return "outcome_csv_urls"

    def schema(self):
        cols = ", ".join(f"{c} string" for c in TEXT_COLUMNS)
        return f"source_url string, url_index int, line_no bigint, {cols}"

    def reader(self, schema):
        return CsvUrlReader(self.options)


# --- the paged JSON feed -----------------------------------------------------------


class PagedJsonReader(DataSourceReader):
    """One partition per page, up to the end of the feed.

    ``url_template`` takes ``{limit}``, ``{offset}`` and ``{order}``.  The
    end is found by asking for one record at offsets that double each time,
    so a feed of any length takes few requests before its pages are read.
    """

    def __init__(self, options):
        self.template = options["url_template"]
        self.limit = int(options.get("limit", "50000"))
        self.order = options.get("order", "animal_id")

    def partitions(self):
        end = self.limit
        while self._records(1, end):
            end *= 2
        return [_Part(i, offset) for i, offset in enumerate(range(0, end, self.limit))]

    def _records(self, limit: int, offset: int) -> list[str]:
        return record_texts(fetch(self.template.format(limit=limit, offset=offset, order=self.order)).decode("utf-8") or "[]")

    def read(self, partition):
        offset = partition.value
        for pos, record in enumerate(self._records(self.limit, offset)):
            yield (offset, pos, record)


class PagedJsonSource(DataSource):
    """Records of a paged JSON feed as ``(page_offset, page_pos, body)``, like ``feed_records``."""

    @classmethod
    def name(cls):
        return "outcome_paged_json"

    def schema(self):
        return "page_offset bigint, page_pos int, body string"

    def reader(self, schema):
        return PagedJsonReader(self.options)


def register_sources(spark: SparkSession) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(CsvUrlSource)
    spark.dataSource.register(PagedJsonSource)


def read_csv_urls(spark: SparkSession, urls: list[str]) -> DataFrame:
    """Export CSV files fetched from ``urls``, one partition each, into one table.

    Null tokens become null, as in ``export.scan_csv``; ``src_line`` numbers
    the lines in address order, then file order.  The fetched rows are
    stored once (``session.materialize``), so numbering them does not fetch
    every address a second time.
    """
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from outcome_mart.session import materialize
    from outcome_mart.sources.export import null_tokens_to_null

    register_sources(spark)
    raw = materialize(spark.read.format("outcome_csv_urls").option("urls", "\n".join(urls)).load())
    per_url = raw.groupBy("url_index").agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("url_index").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_url.select("url_index", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("off"))
    lines = raw.join(offsets, "url_index").withColumn("src_line", (F.col("off") + F.col("line_no")).cast("long"))
    cells = lines.select("source_url", "src_line", *schemas.EXPORT_TEXT_COLUMNS)
    return null_tokens_to_null(cells, schemas.EXPORT_TEXT_COLUMNS)


def read_paged_feed(spark: SparkSession, url_template: str, limit: int = 50000, order: str = "animal_id") -> DataFrame:
    """Records of the paged feed, fetched page by page on the executors."""
    register_sources(spark)
    return (
        spark.read.format("outcome_paged_json")
        .option("url_template", url_template)
        .option("limit", str(limit))
        .option("order", order)
        .load()
    )
