"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A document's fingerprint has a bit set where more than half of its word
shingles' XXH64 hashes have it set, so similar texts get fingerprints that
differ in few bits.  Fingerprints within ``max_distance`` bits are linked,
and documents connected by links form one group.

Only distinct fingerprints are compared.  A BK-tree keys each child by its
Hamming distance to the parent, so a search follows only edges whose key
lies within the radius.  One tree over all fingerprints would grow with the
corpus, so trees are sharded: cut into ``max_distance + 3`` blocks, two
linked fingerprints agree in at least three of them, and each choice of
three blocks with their bits names a shard.  Every link is therefore found
inside some shard.  A shard with more than ``TREE_SIZE`` fingerprints is
dealt over several trees, and each pair of trees is searched by itself.
Each search reports links that join its groups, not every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outcome_mart.llm.components import components
from outcome_mart.llm.storage import stored
from outcome_mart.llm.words import NOT_BLANK

TREE_SIZE = 1000
SHARES = 1000
HASHES_AT_ONCE = 1 << 16
_hash = partial(xxhash.xxh64_intdigest, seed=42)


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a UTF-8 text; 0 for a text without words."""
    words = (text or b"").translate(NOT_BLANK).split()
    if not words:
        return 0
    joined = b" ".join(words)
    stop = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    start = np.append(0, stop[:-1] + 1)
    size = min(shingle_words, len(words))
    ends, total = stop[size - 1 :], np.zeros(64, np.int64)
    for at in range(0, len(ends), HASHES_AT_ONCE):
        spans = zip(start[at : at + HASHES_AT_ONCE].tolist(), ends[at : at + HASHES_AT_ONCE].tolist())
        hashes = np.array([_hash(joined[a:b]) for a, b in spans], "<u8")
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(total * 2 > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a long holding the 64 bits) of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(text.as_py(), shingle_words) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], np.array(values, np.uint64).view(np.int64)], ["doc_id", "fingerprint"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.mapInArrow(run, "doc_id bigint, fingerprint bigint")


class BKTree:
    """A metric tree over 64-bit values under the Hamming distance."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node = self.root
        while distance := (node[0] ^ value).bit_count():
            if distance not in node[1]:
                node[1][distance] = (value, {})
                return
            node = node[1][distance]

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Values of the tree at most ``radius`` bits away."""
        todo = [self.root] if self.root else []
        while todo:
            at, children = todo.pop()
            distance = (at ^ value).bit_count()
            if distance <= radius:
                yield at
            todo += [node for edge, node in children.items() if abs(edge - distance) <= radius]


def _links(left: list[int], right: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect the groups among ``left``, or between ``left`` and ``right`` if there is a right side."""
    group: dict[int, int] = {}

    def find(x: int) -> int:
        while (above := group.setdefault(x, x)) != x:
            group[x] = group[above]
            x = above
        return x

    tree = BKTree()
    for value in left if right else ():
        tree.add(value)
    for value in right or left:
        for near in tree.within(value, radius):
            if find(near) != find(value):
                group[find(near)] = find(value)
                yield near, value
        if not right:
            tree.add(value)


def _shards(bits: Column, max_distance: int) -> Column:
    """Names of a fingerprint's shards: which three blocks, and the bits in them."""
    n = max_distance + 3
    edges = [64 * i // n for i in range(n + 1)]
    blocks = [F.shiftrightunsigned(bits, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(edges, edges[1:])]
    return F.array(*[F.xxhash64(F.lit(i), *chosen) for i, chosen in enumerate(combinations(blocks, 3))])


def links(distinct: DataFrame, max_distance: int = 4) -> DataFrame:
    """Links ``a``, ``b`` that connect the groups of near ``fingerprint`` values."""
    sharded = distinct.select("fingerprint", F.explode(_shards(F.col("fingerprint"), max_distance)).alias("shard"))
    shared = sharded.groupBy("shard").agg(F.count("*").alias("n")).where("n > 1")
    trees = F.ceil(F.col("n") / TREE_SIZE).cast("int")
    # Every fingerprint has many shards, which Spark's size estimate leaves out; the hint keeps it from sending them all to the driver.
    dealt = sharded.join(shared.hint("merge"), "shard").select("shard", "fingerprint", trees.alias("trees"))
    own = F.pmod(F.xxhash64(F.lit("tree"), "fingerprint"), F.col("trees")).cast("int")
    pairs = dealt.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("trees") - 1)))
    left, right = F.least("own", "other"), F.greatest("own", "other")
    cells = pairs.groupBy("shard", left.alias("left"), right.alias("right")).agg(
        F.collect_list(F.when(F.col("own") == left, F.col("fingerprint"))).alias("first"),
        F.collect_list(F.when(F.col("own") != left, F.col("fingerprint"))).alias("second"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                link
                for cell in batch.to_pylist()
                if cell["left"] == cell["right"] or cell["second"]
                for link in _links(*([x % (1 << 64) for x in cell[side]] for side in ("first", "second")), max_distance)
            ]
            ends = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    return cells.select("left", "right", "first", "second").mapInArrow(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Group the near-duplicates among ``docs`` (doc_id, text).

    Returns ``doc_id``, ``fingerprint`` (long) and ``component_id``, the
    least ``doc_id`` of the group, for every row.  Words are runs of
    anything but ASCII white space, with A-Z lower-cased; a text with fewer
    words than a shingle is one shingle.  Null and empty texts have the
    fingerprint 0 and so form a group.  Repeated rows stay repeated, and a
    null ``doc_id`` never names a group that has another id.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    least = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least"), F.count("*").alias("n"))
    groups = components(links(least.select("fingerprint"), max_distance)).withColumnRenamed("node", "fingerprint")
    linked = least.join(groups.hint("merge"), "fingerprint")
    named = linked.groupBy("component").agg(F.min("least").alias("component_id"))
    of_linked = groups.join(named.hint("merge"), "component").select("fingerprint", "component_id")
    labels = least.join(of_linked.hint("merge"), "fingerprint", "left").select(
        "fingerprint", "n", F.coalesce("component_id", "least").alias("component_id")
    )
    labels = stored(labels, "groups")
    # At most SHARES fingerprints can hold more than one in SHARES documents each.  Those few are
    # broadcast, so that their documents stay where they are; the others meet their labels in a shuffle.
    common = F.col("n") > marked.count() / SHARES
    few, others = F.broadcast(labels.where(common).drop("n")), labels.where(~common).drop("n").hint("merge")
    found = marked.join(few, "fingerprint").unionByName(marked.join(few, "fingerprint", "left_anti").join(others, "fingerprint"))
    return found.select("doc_id", "fingerprint", "component_id")
