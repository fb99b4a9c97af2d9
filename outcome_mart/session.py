"""Spark session settings the pipelines rely on, and shared-storage locations.

Two settings matter for correct results: ANSI mode (bad casts and unparsable
dates fail the job instead of silently becoming null) and a fixed session
time zone (instants in the feed's request log are turned into local dates).
"""

from __future__ import annotations

import re
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "outcome_mart.warehouse.dir"

BASE_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "outcome_mart",
    shuffle_partitions: int = 8,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the pipelines expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(BASE_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _spark_warehouse(spark: SparkSession) -> str | None:
    """This package's folder in Spark's own warehouse; None where only one machine of a cluster sees that.

    A warehouse that nobody has set is ``spark-warehouse`` where Spark was
    started, on the disk of that machine.
    """
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    place = urlsplit(base)
    started_in = spark._jvm.java.lang.System.getProperty("user.dir").rstrip("/")
    unset = place.scheme in ("", "file") and unquote(place.path) == f"{started_in}/spark-warehouse"
    on_one_machine = re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master)
    return f"{base}/outcome_mart" if on_one_machine or not unset else None


def _unshared(setting: str) -> ValueError:
    return ValueError(f"set {setting} or spark.sql.warehouse.dir to a folder that the driver and all executors share")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and streaming progress.

    It is the path in ``spark.checkpoint.dir`` itself, the same in every
    session, so a restarted stream finds its progress.  Without the setting
    it is a folder in the warehouse.
    """
    if named := spark.conf.get("spark.checkpoint.dir", None):
        return named.rstrip("/")
    if warehouse := _spark_warehouse(spark):
        return f"{warehouse}/_checkpoints"
    raise _unshared("spark.checkpoint.dir")


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for the tables this package writes: ``outcome_mart.warehouse.dir``.

    Without the setting it is a folder in Spark's warehouse.  On a cluster
    where that is not set either, it is one in ``spark.checkpoint.dir``,
    which all machines share.
    """
    if named := spark.conf.get(WAREHOUSE_CONF, None):
        return named.rstrip("/")
    if warehouse := _spark_warehouse(spark):
        return warehouse
    if shared := spark.conf.get("spark.checkpoint.dir", None):
        return f"{shared.rstrip('/')}/outcome_mart"
    raise _unshared(WAREHOUSE_CONF)


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and continue from the stored rows.

    Used where one intermediate result feeds several outputs (a cleaned
    extract feeding four star tables): later plans read the stored rows
    instead of re-running the plan, and a lost executor recomputes nothing
    upstream.  The checkpoint is reliable (shared storage), never
    executor-local.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)
