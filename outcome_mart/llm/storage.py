"""Intermediate tables in the folder all executors share.

A stored table cuts lineage: a lost executor costs the tasks it ran, not the
plan before the table.  ``release`` removes what this process has stored,
once the results that read it are written.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from outcome_mart.session import checkpoint_root

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Paths that this process has stored and not released.
made: list[str] = []


def new_path(spark: SparkSession, name: str) -> str:
    """A path below the shared folder that no other run uses."""
    path = f"{checkpoint_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"
    made.append(path)
    return path


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query run inside as soon as that query ends.

    For results that are collected or written, and read from there later.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and return the rows read back."""
    path = new_path(df.sparkSession, name)
    with brief_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release(spark: SparkSession, since: int = 0, keep: str | None = None) -> None:
    """Delete the tables that this process stored, from number ``since`` on and but for ``keep``.

    Results that read them must be written by then.
    """
    conf = spark._jsc.hadoopConfiguration()
    for path in [p for p in made[since:] if p != keep]:
        made.remove(path)
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(conf).delete(folder, True)
