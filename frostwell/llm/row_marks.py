"""Sort out the few rows of a large table that a change concerns, without moving the others."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Size of the bitmap of marks, a power of two: 2 MB in at most 262,144 rows, whatever the number of marks.
MARK_BITS = 1 << 24


def split_marked(rows: DataFrame, key: str, marks: DataFrame, mark: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``key`` (long) may be among the ``mark`` values of ``marks``, and those whose key is surely not.

    Marks are hashed into a bitmap of fixed size, which every task gets. Rows that only share a
    bit with a mark come with the marked ones, so these must still be joined to the marks; far beyond ten million
    marks most rows do.
    """

    def bit(column: str) -> tuple[Column, Column]:
        place = f"pmod(xxhash64({column}), {MARK_BITS})"
        return F.expr(f"cast({place} div 64 as int)"), F.expr(f"shiftleft(1L, cast({place} % 64 as int))")

    slot, mask = bit(mark)
    bitmap = marks.groupBy(slot.alias("_slot")).agg(F.bit_or(mask).alias("_bits"))
    slot, mask = bit(key)
    found = rows.join(F.broadcast(bitmap), slot == F.col("_slot"), "left")
    marked = F.coalesce(F.col("_bits").bitwiseAND(mask) != 0, F.lit(False))
    return found.where(marked).select(*rows.columns), found.where(~marked).select(*rows.columns)


def hash_bitmap(marks: DataFrame, column: str) -> Broadcast:
    """A bitmap of the hashes in ``column`` (long) for tasks that look up hashes of their own with ``may_be_marked``."""
    place = f"pmod({column}, {MARK_BITS})"
    slots = marks.groupBy(F.expr(f"cast({place} div 64 as int)")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast({place} % 64 as int))")))
    bitmap = np.zeros(MARK_BITS // 64, np.int64)
    for slot, bits in slots.collect():  # at most MARK_BITS / 64 rows
        bitmap[slot] = bits
    return marks.sparkSession.sparkContext.broadcast(bitmap.view(np.uint64))


def may_be_marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each hash (unsigned 64 bits) whether it may be among the marks."""
    places = hashes & np.uint64(64 * len(bitmap) - 1)
    return (bitmap[places >> np.uint64(6)] >> (places & np.uint64(63)) & np.uint64(1)).astype(bool)
