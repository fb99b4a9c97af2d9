"""Warehouse tables: create, replace, append and count what was loaded.

A ``Warehouse`` names where tables live:

* ``path``     Parquet folders below a root URI (any Hadoop file system); tables can also hold
               the rows that earlier loads wrote below the folders ``earlier``, which stay as they are;
* ``catalog``  tables of a catalog database (``saveAsTable``);
* ``jdbc``     tables of a JDBC database, with connection properties from the caller.

Spark writers do the connection handling.  Parquet and catalog tables do
not enforce keys or ``NOT NULL``, so loaders run ``operators.checks`` before
writing.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException


@dataclass
class Warehouse:
    spark: SparkSession
    location: str
    kind: str = "path"
    properties: dict[str, str] = field(default_factory=dict)
    earlier: list[str] = field(default_factory=list)
    _written: dict[str, str] = field(default_factory=dict, repr=False)

    def _path(self, name: str) -> str:
        return f"{self.location.rstrip('/')}/{name}"

    def _paths(self, name: str) -> list[str]:
        """All folders with rows of a table: those of earlier loads, unless replaced, and its own once written."""
        before = [] if self._written.get(name) == "overwrite" else [f"{folder}/{name}" for folder in self.earlier]
        return [*before, self._path(name)] if name in self._written or not self.earlier else before

    def _qualified(self, name: str) -> str:
        return f"{self.location}.{name}" if self.location else name

    def exists(self, name: str) -> bool:
        if self.kind == "catalog":
            return self.spark.catalog.tableExists(self._qualified(name))
        missing = AnalysisException if self.kind == "path" else Exception
        try:
            self.read(name).schema
            return True
        except missing:
            return False

    def read(self, name: str) -> DataFrame:
        if self.kind == "path":
            return self.spark.read.parquet(*self._paths(name))
        if self.kind == "catalog":
            return self.spark.table(self._qualified(name))
        return self.spark.read.jdbc(self.location, name, properties=self.properties)

    def _writer(self, df: DataFrame, mode: str):
        return df.write.mode(mode)

    def _write(self, df: DataFrame, name: str, mode: str) -> None:
        if self.kind == "path":
            self._writer(df, mode).parquet(self._path(name))
            if mode == "overwrite" or name not in self._written:
                self._written[name] = mode
        elif self.kind == "catalog":
            self._writer(df, mode).saveAsTable(self._qualified(name))
        else:
            df.write.jdbc(self.location, name, mode=mode, properties=self.properties)

    def create_if_absent(self, name: str, schema: T.StructType) -> None:
        """Create an empty table with ``schema`` unless the table exists."""
        if not self.exists(name):
            self._write(self.spark.createDataFrame([], schema), name, "overwrite")

    def replace(self, df: DataFrame, name: str) -> int:
        """Replace the table's schema and rows; returns the rows written."""
        return self._counted_write(df, name, "overwrite")

    def refill(self, df: DataFrame, name: str) -> int:
        """Replace the rows of an existing table and keep its declared columns; returns the rows written."""
        rows = typed(df, self.read(name).schema)
        if self.kind == "path":
            return self.replace(rows, name)
        obs = Observation(f"rows_{name}")
        counted = rows.observe(obs, F.count(F.lit(1)).alias("rows"))
        if self.kind == "catalog":
            counted.write.insertInto(self._qualified(name), overwrite=True)
        else:
            counted.write.option("truncate", "true").jdbc(self.location, name, mode="overwrite", properties=self.properties)
        return int(obs.get["rows"])

    def append(self, df: DataFrame, name: str) -> int:
        """Append by column name, creating the table if absent; returns the rows written."""
        if self.exists(name):
            target = self.read(name).schema
            missing = [f.name for f in target.fields if f.name not in df.columns]
            extra = [c for c in df.columns if c not in target.fieldNames()]
            if extra:
                raise ValueError(f"columns {extra} are not in table {name}")
            df = df.select(
                *[
                    (F.lit(None).cast(f.dataType) if f.name in missing else F.col(f.name).cast(f.dataType)).alias(f.name)
                    for f in target.fields
                ]
            )
        return self._counted_write(df, name, "append")

    def _counted_write(self, df: DataFrame, name: str, mode: str) -> int:
        obs = Observation(f"rows_{name}")
        self._write(df.observe(obs, F.count(F.lit(1)).alias("rows")), name, mode)
        return int(obs.get["rows"])


def typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name, cast to its types (ANSI: bad values fail)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
