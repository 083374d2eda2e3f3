"""Bitmaps of a fixed size that tell tasks which rows may matter.

A bitmap is safe to send to every task whatever the corpus measures.  The more
values it holds the more rows pass it needlessly, so an exact join follows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bitmap_of(df: DataFrame, value: Column, bits: int) -> np.ndarray:
    """Mark every 64-bit `value` at its remainder modulo `bits`, a multiple of 32,768."""
    place = F.pmod(value, F.lit(bits)) + 1
    rows = (
        df.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("map"))
        .collect()
    )
    out = np.zeros(bits // 8, np.uint8)
    for row in rows:
        if row["bucket"]:
            out[(row["bucket"] - 1) * 4096 : row["bucket"] * 4096] = np.frombuffer(row["map"], np.uint8)
    return out


def marked(bitmap: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of the signed 64-bit values the bitmap may hold."""
    place = values % (8 * len(bitmap))
    return (bitmap[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
