"""Lookups of dimension keys by natural key, with either null rule.

SQL equality never matches null; the daily star's lookups match null with
null.  ``lookup`` does both: with ``null_safe`` the conditions are ``<=>``,
which Spark still plans as an equi-join (shuffled or broadcast), not as a
nested loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(
    left: DataFrame,
    right: DataFrame,
    keys: list[str] | dict[str, str],
    null_safe: bool = False,
    how: str = "inner",
) -> DataFrame:
    """Join ``right`` to ``left`` on natural keys; the right side's key columns are dropped.

    ``keys`` is a list of shared column names or a mapping from left name to
    right name.  Every other right column is carried over.  Both inputs may
    descend from the same DataFrame; the right side is renamed first so the
    two never collide.
    """
    pairs = dict(zip(keys, keys)) if isinstance(keys, list) else dict(keys)
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in pairs.values() else F.col(c) for c in right.columns])
    conds = []
    for lk, rk in pairs.items():
        lc, rc = left[lk], renamed[f"__r_{rk}"]
        conds.append(lc.eqNullSafe(rc) if null_safe else lc == rc)
    joined = left.join(renamed, conds, how)
    return joined.drop(*[f"__r_{rk}" for rk in pairs.values()])

