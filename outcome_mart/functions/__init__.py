"""Column-to-column functions.  All are built-in Spark expressions, so they
stay inside whole-stage code generation."""

from outcome_mart.functions.codes import OUTCOME_CODES, outcome_code_literal
from outcome_mart.functions.dates import (
    MDY_DATE,
    MDY_TIMESTAMP,
    age_band,
    calendar_age_360,
    local_date,
    parse_iso_date,
    parse_iso_timestamp,
    parse_mdy_date,
    parse_mdy_timestamp,
)
from outcome_mart.functions.text import (
    NULL_TOKENS,
    fill_missing,
    missing_to_null,
    nullif_any,
    split_word,
)

__all__ = [
    "MDY_DATE",
    "MDY_TIMESTAMP",
    "NULL_TOKENS",
    "OUTCOME_CODES",
    "age_band",
    "calendar_age_360",
    "fill_missing",
    "local_date",
    "missing_to_null",
    "nullif_any",
    "outcome_code_literal",
    "parse_iso_date",
    "parse_iso_timestamp",
    "parse_mdy_date",
    "parse_mdy_timestamp",
    "split_word",
]
