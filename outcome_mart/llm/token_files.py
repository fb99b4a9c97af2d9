"""Documents and their token counts in flat token files.

A flat token file is a sequence of fixed-width little-endian token ids, with
an end-of-document id after every document and no index.  Files are cut into
blocks that tasks scan on their own: one vectorised comparison finds all
end-of-document ids of a block.  A document may begin blocks earlier, so a
prefix scan over the blocks - one row each - carries the number of documents
and the last end seen so far across block boundaries.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outcome_mart.llm.storage import stored

BLOCK_TOKENS = 16 << 20


def _scan(separator: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                # Spark writes file:/x where others want file:///x.
                files, path = fs.FileSystem.from_uri(re.sub("^file:/(?!/)", "file:///", block["path"]))
                with files.open_input_file(path) as file:
                    data = file.read_at(block["n"] * width, block["begin"] * width)
                ends = np.flatnonzero(np.frombuffer(data, f"<u{width}") == separator) + block["begin"]
                row = [block["path"]], [block["begin"]], [block["begin"] + block["n"]], [ends.tolist()]
                types = pa.string(), pa.int64(), pa.int64(), pa.list_(pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(row, types)], ["path", "begin", "stop", "ends"])

    return run


def count_tokens(spark: SparkSession, path: str, separator: int, width: int = 2) -> DataFrame:
    """One row per document in the token files below ``path``.

    ``width`` is the bytes of a token id.  Returns ``path``, ``document``
    (from 0 in its file), ``start`` (its first token), ``n_tokens`` without
    the separator, and ``ended``, false for tokens after a file's last
    separator.  Two separators in a row enclose a document without tokens;
    an empty file has no documents.  A file that ends within a token id is
    read up to its last whole one.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "length")
    tokens = F.floor(F.col("length") / width)
    begins = F.explode(F.sequence(F.lit(0).cast("long"), tokens - 1, F.lit(BLOCK_TOKENS).cast("long")))
    blocks = files.where(tokens > 0).select("path", tokens.alias("tokens"), begins.alias("begin"))
    blocks = blocks.select("path", "begin", F.least(F.col("tokens") - F.col("begin"), F.lit(BLOCK_TOKENS)).alias("n"))
    # A task for each block, wherever the file list was read.
    dealt = blocks.repartition(max(blocks.count(), 1), "path", "begin")
    scanned = stored(dealt.mapInArrow(_scan(separator, width), "path string, begin bigint, stop bigint, ends array<bigint>"), "document-ends")

    summary = scanned.select("path", "begin", "stop", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("last"))
    earlier = Window.partitionBy("path").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("path").orderBy("begin").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carried = summary.select(
        "path", "begin",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("documents"),
        (F.coalesce(F.max("last").over(earlier), F.lit(-1)) + 1).alias("open"),
        F.max("stop").over(whole).alias("size"),
        F.coalesce(F.max("last").over(whole) + 1, F.lit(0)).alias("rest"),
        F.sum("n").over(whole).alias("total"),
    )
    previous = F.concat(F.array(F.lit(None).cast("long")), "ends")
    ends = scanned.select("path", "begin", F.posexplode(F.slice(F.arrays_zip("ends", previous.alias("previous")), F.lit(1), F.size("ends"))).alias("at", "found"))
    ends = ends.select("path", "begin", "at", F.col("found.ends").alias("end"), F.col("found.previous").alias("previous"))
    start = F.coalesce(F.col("previous") + 1, F.col("open"))
    complete = ends.join(carried, ["path", "begin"]).select(
        "path", (F.col("documents") + F.col("at")).alias("document"), start.alias("start"), (F.col("end") - start).alias("n_tokens"), F.lit(True).alias("ended")
    )
    left_over = carried.where("begin = 0 and rest < size").select(
        "path", F.col("total").alias("document"), F.col("rest").alias("start"), (F.col("size") - F.col("rest")).alias("n_tokens"), F.lit(False).alias("ended")
    )
    return complete.unionAll(left_over)
