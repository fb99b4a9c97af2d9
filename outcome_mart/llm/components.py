"""Connected components of a link table, by star contraction.

Every round replaces links by links to smaller neighbours (the
"large-star" and "small-star" steps), which leaves one star per component
after a number of rounds that grows with the logarithm of the longest
chain.  Only minima per node are shuffled, never a node's whole
neighbourhood, so a node with very many links stays cheap.  All joins are
merge joins: broadcast ones would gather the nodes in the driver, several
times a round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outcome_mart.llm.storage import stored


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of every node to its least neighbour."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if larger else both.where("b < a")
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = (both.where("b > a") if larger else near).join(least.hint("merge"), "a").select(F.col("b").alias("b"), F.col("least").alias("a"))
    if not larger:
        moved = moved.unionAll(least.select(F.col("a").alias("b"), F.col("least").alias("a")))
    return moved.where("a <> b").select("a", "b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Least reachable node for every node that has links.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats and
    links of a node to itself do not matter, and rows with a null are
    ignored.  Returns (``node``, ``component``), a component's least node
    included; no links give no rows.
    """
    links = stored(
        links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(), "links"
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        links = stored(_star(_star(links, larger=True), larger=False), "links")
    ends = links.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return ends.unionAll(links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
