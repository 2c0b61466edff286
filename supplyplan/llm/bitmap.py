"""A bitmap of fixed size that tells all tasks which keys matter.

It never misses a key that was put in. A key that was not may look as if it were, the
more often the fuller the bitmap is, so what passes must be checked where it counts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the bitmap (16 MB), as a power of two.
BITMAP_BITS = 27


def marked(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the 64-bit ``keys`` may have been put in."""
    bit = keys.view(np.uint64) & np.uint64((1 << BITMAP_BITS) - 1)
    return (bitmap[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) > 0


def key_bitmap(rows: DataFrame, key: str) -> np.ndarray:
    """A bit for each value of the long column ``key``. The driver receives 2^21 numbers at most."""
    bit = F.col(key).bitwiseAND(F.lit((1 << BITMAP_BITS) - 1))
    found = rows.select(F.shiftright(bit, 6).alias("at"), F.call_function(
        "shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(F.lit(63)).cast("int")).alias("bit")).groupBy("at").agg(
        F.bit_or("bit").alias("bits")).toArrow()
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), np.uint64)
    bitmap[found.column("at").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return bitmap
