"""A filter of fixed size that tells which of many hashed values may be in a set.

A scan that needs only some rows of a large table asks the filter first, so few
others leave the scan, and an exact join settles the rest. The filter is a
Bloom filter: it never misses a member, and the more values it holds, the more
others it lets pass.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 26  # 2^26 bits are 8 MB, whatever the set's size
PROBES = (0, 19, 38)  # where in a hash the places of its bits are read


def membership_filter(hashes: DataFrame, column: str) -> np.ndarray:
    """The filter over a column of 64-bit hashes, as 2^20 words of 64 bits.

    Spark sets the bits of each word, so the driver receives at most 2^20 words."""
    places = [f"shiftrightunsigned({column}, {p}) & {(1 << BITS) - 1}" for p in PROBES]
    place = hashes.where(F.col(column).isNotNull()).select(F.expr(f"explode(array({', '.join(places)}))").alias("place"))
    words = place.groupBy(F.expr("shiftright(place, 6)").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, int(place & 63)))").alias("bits")
    )
    found = words.toArrow()
    out = np.zeros(1 << (BITS - 6), np.uint64)
    out[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return out


def may_contain(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each 64-bit hash, whether the set may hold it."""
    hashes = hashes.view(np.uint64)

    def is_set(probe: int) -> np.ndarray:
        place = (hashes >> np.uint64(probe)) & np.uint64((1 << BITS) - 1)
        return (words[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1

    return reduce(np.logical_and, map(is_set, PROBES))


def likely_members(rows: DataFrame, column: str, members: DataFrame, member: str) -> DataFrame:
    """The rows whose 64-bit hash in ``column`` may be among those of ``members``.

    No member is lost, and few other rows stay, so an exact join of what is left
    shuffles little."""
    words = rows.sparkSession.sparkContext.broadcast(membership_filter(members, member))

    @F.pandas_udf("boolean")
    def known(hashes: pd.Series) -> pd.Series:
        return pd.Series(may_contain(words.value, hashes.to_numpy()))

    return rows.where(known(column))
