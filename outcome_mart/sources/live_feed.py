"""The live paged feed: requests page after page until the feed ends, and can be resumed.

Tasks request the pages of a wave side by side, and each wave is twice as
long as the one before.  Every answered page is stored with its records' own
JSON text.  Pages that the feed refused, because it is busy or throttled, are
asked for again after a pause.  An extract that stops leaves its pages in the
store, and the next one asks only for the others.
"""

from __future__ import annotations

import datetime as _dt
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from outcome_mart.sources.http import record_texts

# Requests one page by (limit, offset); returns the HTTP status and the text of the answer.
Ask = Callable[[int, int], tuple[int, str]]

OK = 200
REQUEST = "page_offset bigint, requested_at timestamp, http_status int, error_body string, records array<string>"
LONGEST_WAVE = 1024


def http_pages(address: str, order: str = "animal_id", timeout: float = 60.0) -> Ask:
    """Requests to ``address``, which takes ``{limit}``, ``{offset}`` and ``{order}``."""

    def ask(limit: int, offset: int) -> tuple[int, str]:
        try:
            with urllib.request.urlopen(address.format(limit=limit, offset=offset, order=order), timeout=timeout) as answer:
                return getattr(answer, "status", None) or OK, answer.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")
        except OSError as err:
            return 0, str(err)

    return ask


def _request(ask: Ask, limit: int, tries: int, pause: float) -> Callable:
    """Every request made for each offset, up to the first that succeeds."""

    def run(rows: Iterator) -> Iterator:
        import pandas as pd

        for frame in rows:
            for offset in frame["page_offset"]:
                for attempt in range(tries):
                    time.sleep(pause * attempt)
                    asked = _dt.datetime.now(_dt.timezone.utc)
                    status, text = ask(limit, int(offset))
                    records = record_texts(text) if status == OK else None
                    yield pd.DataFrame([[offset, asked, status, None if status == OK else text, records]], columns=[f.name for f in schema.fields])
                    if status == OK:
                        break

    schema = T.StructType.fromDDL(REQUEST)
    return run


def extract(
    spark: SparkSession, ask: Ask, store: str, run_date: _dt.date, limit: int = 50000, tries: int = 4, pause: float = 2.0
) -> tuple[DataFrame, DataFrame]:
    """All pages of the feed as a page log and records, like ``feed_pages`` and ``feed_records``.

    ``store`` keeps the answers between runs; its pages must be of the same
    ``limit``.  The feed ends at its first empty page.  Raises when a page
    fails ``tries`` times; what has arrived stays in ``store``.
    """
    try:
        known = spark.read.schema(REQUEST).parquet(store)
        done = {r[0] for r in known.where(F.col("http_status") == OK).select("page_offset").collect()}
    except AnalysisException:  # a new extract
        done = set()
    ended, position, wave = None, 0, 1
    while ended is None:
        offsets = [limit * i for i in range(position, position + wave)]
        missing = [(o,) for o in offsets if o not in done]
        if missing:
            asked = spark.createDataFrame(missing, "page_offset long").repartition(len(missing), "page_offset")
            asked.mapInPandas(_request(ask, limit, tries, pause), REQUEST).write.mode("append").parquet(store)
        answers = spark.read.schema(REQUEST).parquet(store).where(F.col("page_offset").between(offsets[0], offsets[-1]))
        pages = answers.groupBy("page_offset").agg(F.max(F.col("http_status") == OK).alias("ok"), F.max(F.size("records")).alias("n"), F.max("http_status").alias("status"))
        by_offset = {r.page_offset: r for r in pages.collect()}
        for offset in offsets:
            if not by_offset[offset].ok:
                raise OSError(f"the feed refused the page at offset {offset} {tries} times, last with status {by_offset[offset].status}")
            if by_offset[offset].n == 0:
                ended = offset
                break
        position, wave = position + wave, min(2 * wave, LONGEST_WAVE)
    requests = spark.read.schema(REQUEST).parquet(store).where(F.col("page_offset") <= ended)
    day = F.lit(run_date).alias("run_date")
    log = requests.select(F.monotonically_increasing_id().alias("fetch_id"), day, "page_offset", "requested_at", "http_status", F.greatest(F.size("records"), F.lit(0)).alias("record_count"))
    records = requests.where(F.col("http_status") == OK).select(day, "page_offset", F.posexplode("records").alias("page_pos", "body"))
    return log, records
