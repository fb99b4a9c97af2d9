"""Text cleaning expressions: null tokens, defaults and word splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values the original CSV reader (pandas defaults) reads as missing.
# Matching is exact: case and surrounding spaces count.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c: str | Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Null when the cell is null or exactly one of ``tokens``; else the text unchanged."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def nullif_any(c: str | Column, values: list[str] | tuple[str, ...]) -> Column:
    """Null when the whole cell equals one of ``values`` (a sentinel such as ``Unknown``)."""
    c = _col(c)
    return F.when(~c.isin(*values), c)


def fill_missing(c: str | Column, default: str) -> Column:
    """``default`` where the value is null."""
    return F.coalesce(_col(c), F.lit(default))


def split_word(c: str | Column, index: int, what: str, max_words: int = 2) -> Column:
    """Word ``index`` (0-based) of the text split on one space.

    A null text or a missing word gives null.  More than ``max_words`` words
    fail the job, naming the value, because the split has no column for them.
    """
    c = _col(c)
    parts = F.split(c, " ")
    too_many = F.size(parts) > F.lit(max_words)
    message = F.concat(F.lit(f"{what}: more than {max_words} words in '"), c, F.lit("'"))
    return F.when(too_many, F.raise_error(message)).otherwise(F.get(parts, index))
