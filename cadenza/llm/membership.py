"""A filter of fixed size for "is this number wanted?", to drop rows before a shuffle."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The filter has so many bits, whatever it holds: one megabyte.
FILTER_BITS = 23


def wanted_filter(ids: DataFrame) -> np.ndarray:
    """The filter for a single column of 64-bit hashes.

    It passes every wanted number and, by chance, some others: the more numbers
    it holds, the more rows it lets through, and a join must still follow.
    """
    place = F.col(ids.columns[0]).bitwiseAND((1 << FILTER_BITS) - 1)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int"))
    words = ids.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    held = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    held[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return held


def passes(held: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which of ``ids`` the filter lets through."""
    place = ids & ((1 << FILTER_BITS) - 1)
    return (held[place >> 6] >> (place & 63)) & 1 == 1
