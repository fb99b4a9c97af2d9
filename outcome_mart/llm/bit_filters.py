"""Filters of fixed size that tell which hashes a table may hold."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outcome_mart.llm.storage import brief_shuffles

#: Logarithm of a filter's usual number of bits: 8 MB in the driver and in every Python worker.
FILTER_BITS = 26
#: The same for filters of rows, which keep most texts out of a join: 2 MB.
ROW_FILTER_BITS = 24


def bit_filter(hashed: DataFrame, log_bits: int = FILTER_BITS) -> np.ndarray:
    """One bit for every hash in ``key``; their number is fixed, whatever the table."""
    slot = F.shiftrightunsigned("key", 70 - log_bits).alias("slot")
    bit = F.shiftrightunsigned("key", 64 - log_bits).bitwiseAND(F.lit(63)).cast("int")
    found = hashed.select(slot, F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("bit")).groupBy("slot").agg(F.bit_or("bit").alias("bits"))
    with brief_shuffles(hashed.sparkSession):
        found = found.toArrow()
    bits = np.zeros(1 << log_bits - 6, np.uint64)
    bits[np.asarray(found["slot"])] = np.asarray(found["bits"]).view(np.uint64)
    return bits


def passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key's bit is set: always for those in the table, by accident for a few others."""
    log_bits = (64 * len(bits)).bit_length() - 1
    slot, bit = keys >> np.uint64(70 - log_bits), keys >> np.uint64(64 - log_bits) & np.uint64(63)
    return (bits[slot] >> bit & np.uint64(1)).astype(bool)


def may_be_in(hashed: DataFrame) -> Callable[[Column], Column]:
    """A condition on hashes: true for all in ``key`` of ``hashed``, and by accident for a few others."""
    bits = hashed.sparkSession.sparkContext.broadcast(bit_filter(hashed, ROW_FILTER_BITS))

    @F.arrow_udf("boolean")
    def found(keys: pa.Array) -> pa.Array:
        return pa.array(passes(bits.value, np.asarray(keys).view(np.uint64)))

    return found


def without(rows: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """``rows`` whose hash in ``key`` is not in ``dropped``; only those that may be dropped are shuffled."""
    doubtful = may_be_in(dropped.select(F.col(key).alias("key")))(F.col(key))
    return rows.where(~doubtful).unionByName(rows.where(doubtful).join(dropped, key, "left_anti").select(*rows.columns))
