"""A small filter that spares rows without a partner the way to a join.

One bit per hash value says whether a key may be there. About one absent key
in 7 passes with 10 million keys, and most do with 200 million, so the filter
only saves a later join work and never replaces it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter; it is sent to the tasks as 2^20 words of 64 bits at most, however many keys it holds.
BITS = 1 << 26


def _words(keys: DataFrame, hashed: Column) -> DataFrame:
    """(_at, _bits): the words of the filter that aren't 0."""
    places = keys.select(F.pmod(hashed, F.lit(BITS)).alias("_place"))
    return places.groupBy(F.expr("_place div 64").alias("_at")).agg(F.expr("bit_or(shiftleft(1L, cast(_place % 64 as int)))").alias("_bits"))


def likely_in(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The rows whose `key` is in the same column of `keys`, and some others. Rows with a null key may go."""
    hashed = F.xxhash64(F.col(key).cast("long"))
    placed = rows.withColumn("_place", F.pmod(hashed, F.lit(BITS))).join(F.broadcast(_words(keys, hashed)), F.expr("_place div 64 = _at"))
    return placed.filter("shiftright(_bits, cast(_place % 64 as int)) & 1 = 1").select(rows.columns)


def filter_words(keys: DataFrame, hashed: str) -> np.ndarray:
    """The filter over a column of evenly spread hashes, for `may_hold`; 8 MB."""
    found = _words(keys, F.col(hashed)).toArrow()
    words = np.zeros(BITS // 64, np.int64)
    words[found["_at"].to_numpy()] = found["_bits"].to_numpy()
    return words


def may_hold(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the 64-bit hashes may be in the filter; false is certain."""
    place = hashes & (BITS - 1)
    return (words[place >> 6] >> (place & 63)) & 1 == 1
