"""Column-set operators: pick, drop, rename and normalise column names.

Spark's ``drop`` silently ignores unknown names; ``drop_columns`` rejects
them, since a misspelt column there is a bug.  ``rename_columns`` follows
the opposite rule on purpose: a mapping may name columns a given input
lacks.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame


def select_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pick and reorder columns."""
    return df.select(*cols)


def drop_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Remove columns; a name the input does not have is an error."""
    unknown = [c for c in cols if c not in df.columns]
    if unknown:
        raise ValueError(f"cannot drop unknown columns {unknown}; columns are {df.columns}")
    return df.drop(*cols)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename by mapping; names the input does not have are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def normalized_name(name: str) -> str:
    """Lower case with every space turned into ``_`` (``Date of Birth`` -> ``date_of_birth``)."""
    return re.sub(" ", "_", name.lower())


def normalize_names(df: DataFrame) -> DataFrame:
    """All column names lower-cased, spaces turned into ``_``."""
    return df.toDF(*[normalized_name(c) for c in df.columns])
