"""Fixed numeric codes of the outcome labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outcome label to code, codes 1 to 11 in order; the same map as the
# ``outcome_codes`` table.
OUTCOME_CODES = {
    "Rto-Adopt": 1,
    "Adoption": 2,
    "Euthanasia": 3,
    "Transfer": 4,
    "Return to Owner": 5,
    "Died": 6,
    "Disposal": 7,
    "Missing": 8,
    "Relocate": 9,
    "N/A": 10,
    "Stolen": 11,
}


def outcome_code_literal(label: str | Column) -> Column:
    """Code of a label from the built-in map; null for an unknown or null label.

    For jobs that have no ``outcome_codes`` table at hand.
    """
    c = F.col(label) if isinstance(label, str) else label
    pairs = []
    for k, v in OUTCOME_CODES.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), c)
