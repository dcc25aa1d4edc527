"""Bitmaps of 64-bit keys: built by Spark, tested in tasks before rows are shuffled."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bits of a filter at least and at most, as powers of two; the largest takes 64 MB.
LEAST, MOST = 16, 29
#: Bits for each key, as a power of two, while the filter is below its largest size.
SPARE = 6

_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


def _turn(x: np.ndarray, by: int) -> np.ndarray:
    return x << np.uint64(by) | x >> np.uint64(64 - by)


def key_hash(key: np.ndarray) -> np.ndarray:
    """What Spark's ``xxhash64`` gives for a column of longs."""
    x = np.uint64(42 + 8) + _P5 ^ _turn(key.view(np.uint64) * _P2, 31) * _P1
    x = _turn(x, 27) * _P1 + _P4
    x = (x ^ x >> np.uint64(33)) * _P2
    x = (x ^ x >> np.uint64(29)) * _P3
    return x ^ x >> np.uint64(32)


def filter_of(spark: SparkSession, keys: DataFrame, count: int, most: int | None = None) -> Broadcast:
    """A bitmap of the ``key`` column, a long, for all tasks.

    It is sized by ``count``, the number of keys, up to 2 ** ``most`` bits, so
    what travels is bounded.  A fuller bitmap lets more other keys pass; it
    never rejects one of its own.
    """
    bits = min(max(count.bit_length() + SPARE, LEAST), MOST if most is None else most)
    place = F.shiftrightunsigned(F.xxhash64(F.col("key").cast("long")), 64 - bits)
    rows = keys.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")).toArrow()
    words = np.zeros(max(1 << bits - 6, 1), np.uint64)
    words[rows.column("word").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return spark.sparkContext.broadcast(words)


def passes(bitmap: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Whether each key may be one that the bitmap was made of; all of those may."""
    place = key_hash(key) >> np.uint64(64 - (64 * len(bitmap)).bit_length() + 1)
    return (bitmap[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
