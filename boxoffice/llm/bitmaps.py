"""Bit filters of a fixed size, gathered from a column of bit numbers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits that one row of Spark's bitmap aggregate covers.
_PER_ROW = 32768


def collect_bits(df: DataFrame, column: str, bits: int) -> np.ndarray:
    """A filter of ``bits`` bits (a multiple of 32768) with the bits named in ``column`` set.

    Bits are set in the tasks; what reaches Spark's driver is ``bits / 8`` bytes at
    most, whatever ``df`` holds.
    """
    rows = df.groupBy(F.expr(f"{column} div {_PER_ROW}").alias("part")) \
        .agg(F.bitmap_construct_agg(F.pmod(column, F.lit(_PER_ROW)).cast("bigint")).alias("bitmap"))
    filled = np.zeros(bits // 8, np.uint8)
    for part, bitmap in rows.collect():
        start = part * _PER_ROW // 8
        filled[start:start + len(bitmap)] = np.frombuffer(bitmap, np.uint8)
    return filled


def bits_set(filled: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether each bit of ``at`` is set."""
    return (filled[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
