"""A small set filter that every task can hold, however large the set."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bounds of the table. A fuller table lets more foreign values pass and never
#: refuses one of its own.
MIN_BITS, MAX_BITS = 1 << 16, 1 << 25


def bit_table(values: DataFrame, column: str) -> np.ndarray:
    """A table with a bit set for each value of a column of well-mixed 64-bit
    hashes."""
    bits = MIN_BITS
    rows = values.count()
    while bits < min(MAX_BITS, 32 * rows):
        bits *= 2
    place = F.shiftright(F.col(column).bitwiseAND(F.lit(bits - 1)), 6).alias("place")
    own_bit = F.expr(f"shiftleft(1L, cast(`{column}` & 63 as int))")
    table = np.zeros(bits // 64, np.int64)
    for at, word in values.groupBy(place).agg(F.bit_or(own_bit)).collect():
        table[at] = word
    return table.view(np.uint64)


def may_hold(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """False where a value is certainly not in the set."""
    values = values.view(np.uint64)
    word = table[(values & np.uint64(64 * len(table) - 1)) >> np.uint64(6)]
    return ((word >> (values & np.uint64(63))) & np.uint64(1)).astype(bool)
