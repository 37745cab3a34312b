"""A bit map that tells tasks which keys may be in a large table.

Its size is fixed, so it can be sent to every executor whatever the table's size.
A clear bit means that the key is absent; a set bit may be another key's, so what
passes is still matched exactly later.
"""

import numpy as np
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26


def place(key: Column) -> Column:
    """The bit of a bigint key."""
    return F.pmod(F.xxhash64(key), F.lit(BITS))


def bit_map(places: DataFrame) -> Broadcast:
    """The map of the bits in the only column of ``places``: 8 MB, sent to all executors."""
    bit = F.col(places.columns[0])
    one = F.call_function("shiftleft", F.lit(1).cast("bigint"), (bit % 64).cast("int"))
    words = places.groupBy(F.shiftright(bit, 6).alias("word")).agg(F.bit_or(one).alias("bits")).toArrow()
    out = np.zeros(BITS // 64, np.int64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy()
    return places.sparkSession.sparkContext.broadcast(out.view(np.uint8))


def has(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which of ``places`` are set."""
    places = places.astype(np.int64, copy=False)
    return (bits[places >> 3] >> (places & 7).astype(np.uint8)) & 1 > 0
