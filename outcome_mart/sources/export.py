"""The outcome export: as a table of text cells or as CSV files.

Both readers return the same shape: ``src_line`` (the line's position in the
export, which defines file order) followed by the twelve text columns, with
null tokens already turned into null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outcome_mart import schemas
from outcome_mart.functions.text import NULL_TOKENS, missing_to_null
from outcome_mart.operators.columns import normalized_name


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One table of a folder holding ``<name>.parquet`` files or folders."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def null_tokens_to_null(df: DataFrame, columns: list[str] | None = None, tokens=NULL_TOKENS) -> DataFrame:
    """Turn cells exactly equal to a null token into null; other text is unchanged."""
    columns = columns if columns is not None else [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    wanted = set(columns)
    return df.select(*[missing_to_null(c, tokens).alias(c) if c in wanted else F.col(c) for c in df.columns])


def export_cells(export: DataFrame) -> DataFrame:
    """Export lines with the twelve text cells read as the original CSV reader does."""
    return null_tokens_to_null(export.select("src_line", *schemas.EXPORT_TEXT_COLUMNS), schemas.EXPORT_TEXT_COLUMNS)


def scan_csv(
    spark: SparkSession,
    path: str,
    headers: list[str] | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read export CSV files with a header into the export shape.

    Cells are read as text (no inference) with doubled quotes as escapes, as
    a spreadsheet export writes them, then null tokens become null.  Columns
    bind by header name, normalised (``Date of Birth`` -> ``date_of_birth``), in
    the order of the first file's header unless ``headers`` states it; a file
    with another header fails the job.
    ``src_line`` is the line's rank in file order: file path, then the byte
    offset of its split, then its position in the split.  Offsets come from
    the line counts of the splits; the scan is deterministic, so both uses of
    it see the same splits and positions.
    ``multi_line`` allows quoted line breaks but stops files being split.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
    headers = headers or reader.csv(path).columns
    raw = (
        reader.option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .schema(schemas.struct(*[(h, schemas.S) for h in headers]))
        .csv(path)
    )
    names = [normalized_name(h) for h in headers]
    missing = [c for c in schemas.EXPORT_TEXT_COLUMNS if c not in names]
    if missing:
        raise ValueError(f"export headers {headers} lack columns {missing}")
    by_name = dict(zip(names, headers))
    renamed = raw.select(
        F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__pos"),
        *[F.col(f"`{by_name[c]}`").alias(c) for c in schemas.EXPORT_TEXT_COLUMNS],
    )
    # Running line count over the per-split table (one row per file split).
    w_files = Window.orderBy("__file", "__block")
    per_split = renamed.groupBy("__file", "__block").agg(F.count(F.lit(1)).alias("__n"), F.min("__pos").alias("__p0"))
    offsets = per_split.select(
        "__file",
        "__block",
        "__p0",
        F.coalesce(F.sum("__n").over(w_files.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__off"),
    )
    # One row per file split, which Spark's driver lists anyway: the lines themselves stay where they are read.
    lines = renamed.join(F.broadcast(offsets), ["__file", "__block"]).withColumn(
        "src_line", (F.col("__off") + F.col("__pos") - F.col("__p0")).cast("long")
    )
    return null_tokens_to_null(lines.select("src_line", *schemas.EXPORT_TEXT_COLUMNS), schemas.EXPORT_TEXT_COLUMNS)
