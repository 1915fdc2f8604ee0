"""Bit filters: sets of hashes in a bounded amount of memory.

A value is never missed, but a few others may seem to be in the set.  A filter has
some sixteen bits per value up to a fixed size, so it can be broadcast whatever the
size of the data; beyond that, it lets more of the others through.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_BITS, MOST_BITS = 1 << 12, 1 << 28  # at most 32 MB


def bit_filter(rows: DataFrame, column: str, most_bits: int = MOST_BITS) -> np.ndarray:
    """The filter of a column of longs, put together by Spark word by word."""
    bits = min(most_bits, max(LEAST_BITS, 1 << (16 * rows.count()).bit_length()))
    bit = F.pmod(F.col(column), F.lit(bits))
    words = rows.select(F.floor(bit / 64).cast("int").alias("word"), F.expr(f"shiftleft(1L, cast(pmod(`{column}`, {bits}) % 64 as int))").alias("bit"))
    found = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    out = np.zeros(bits // 64, dtype=np.int64)
    out[found["word"].to_numpy()] = found["bits"].to_numpy()
    return out


def holds(filled: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which unsigned 64-bit ``values`` may be in the set."""
    bit = values.view(np.int64) % (64 * len(filled))
    return (filled[bit >> 6] >> (bit & 63)) & 1 == 1
