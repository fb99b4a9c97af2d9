"""CSV files written and read back with their text intact.

Spark's CSV defaults differ from a spreadsheet's: it trims spaces on write
and escapes quotes with a backslash.  These helpers write RFC 4180 CSV
(doubled quotes, spaces kept, header line) and read it back with the same
dialect, so commas, quotes, line breaks, padding and Unicode survive; an
empty string or a null token reads back as null, as the original reader did.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from outcome_mart.functions.text import NULL_TOKENS
from outcome_mart.sources.export import null_tokens_to_null
from outcome_mart.sources.warehouse import typed

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(
    df: DataFrame,
    path: str,
    order_by: list[str] | None = None,
    partition_by: list[str] | None = None,
    mode: str = "overwrite",
) -> None:
    """Write ``df`` as CSV with a header.

    ``order_by`` sorts globally first, so the part files hold the rows in
    that order (part-00000 first).  ``partition_by`` writes one folder per
    value; with dynamic partition overwrite, replacing only those values.
    """
    if order_by:
        df = df.orderBy(*order_by)
    writer = df.write.mode(mode).options(**CSV_OPTIONS)
    if partition_by:
        # Replace only the partition values being written, whatever the session default.
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    text_columns: list[str] | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV written by ``write_csv`` into ``schema``.

    Columns bind by header name.  Text columns get the null-token rule; other
    columns are cast to their declared type, and a value that does not fit
    fails the job.  ``multi_line`` accepts quoted line breaks (each file is
    then read by one task, so write many part files).
    """
    as_text = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    raw = (
        spark.read.options(**CSV_OPTIONS)
        .option("multiLine", str(multi_line).lower())
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .schema(as_text)
        .csv(path)
    )
    texts = text_columns if text_columns is not None else [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return typed(null_tokens_to_null(raw, texts, NULL_TOKENS), schema)
