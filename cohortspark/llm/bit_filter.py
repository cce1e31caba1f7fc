"""A filter of fixed size for hashes: it lets all wanted ones pass and few others.

It is safe to send to every executor whatever it was built from, since its size
doesn't depend on that.  What passes still needs an exact join.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 24  # 2^24 bits are 2 MiB


def bit_filter(rows: DataFrame, hashed: Column) -> Broadcast:
    """Filter for the 64-bit hashes in a column, by their leading bits."""
    places = rows.select(F.shiftrightunsigned(hashed, 64 - BITS).cast("int").alias("place")).distinct()
    at = places.toArrow()["place"].to_numpy().astype("int64")  # at most one row per bit
    bits = np.zeros(1 << (BITS - 3), "uint8")
    np.bitwise_or.at(bits, at >> 3, (1 << (at & 7)).astype("uint8"))
    return rows.sparkSession.sparkContext.broadcast(bits.tobytes())


def passes(keep: Broadcast, hashes: np.ndarray) -> np.ndarray:
    """Which of the hashes (uint64) the filter lets pass."""
    at = (hashes >> np.uint64(64 - BITS)).astype("int64")
    return np.frombuffer(keep.value, "uint8")[at >> 3] >> (at & 7).astype("uint8") & 1 == 1
