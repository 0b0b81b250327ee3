"""Bounded bit sets of keys, for dropping rows early that cannot find a partner in a later join.

A bit set has a fixed size whatever the number of keys, so it may be broadcast. It never drops a row
whose key was marked; rows that pass by chance are dropped by the join that follows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a set: at most 2**23 / 64 rows of 16 bytes, 2 MB, are broadcast or read by the driver.
BITS = 1 << 23


def _marks(slots: DataFrame) -> DataFrame:
    """``(word, bits)``: 64 slots to a row. ``slots`` has the column ``slot``."""
    return (slots.filter(F.col("slot").isNotNull()).select(
        F.shiftright("slot", 6).alias("word"),
        F.expr("shiftleft(1L, cast(slot & 63 as int))").alias("bit"))
        .groupBy("word").agg(F.bit_or("bit").alias("bits")))


def _slot(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BITS))


def possible(rows: DataFrame, key: str, wanted: DataFrame, name: str = "possible") -> DataFrame:
    """``rows`` with a column ``name``: false where ``key`` is sure not to occur in ``wanted``.

    ``wanted`` has one column. A NULL key is not possible.
    """
    marks = _marks(wanted.select(_slot(F.col(wanted.columns[0])).alias("slot")))
    marks = marks.select(F.col("word").alias("__word"), F.col("bits").alias("__bits"))
    joined = rows.withColumn("__slot", _slot(F.col(key))).join(F.broadcast(marks), F.shiftright("__slot", 6) == F.col("__word"), "left")
    found = F.expr("coalesce((shiftright(__bits, cast(__slot & 63 as int)) & 1) = 1, false)") & F.col(key).isNotNull()
    return joined.select(*(F.col(f"`{c}`") for c in rows.columns), found.alias(name))


def keep_possible(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """Rows whose ``key`` may occur in the only column of ``wanted``; others are sure not to."""
    return possible(rows, key, wanted, "__possible").filter("__possible").drop("__possible")


def without(rows: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """``rows`` whose ``key`` is not in the only column of ``dropped``.

    Most rows are sure not to be in it and stay where they are; only the others are shuffled.
    """
    told = possible(rows, key, dropped, "__possible")
    doubtful = told.filter("__possible").join(dropped.toDF(key), key, "left_anti").select(told.columns)
    return told.filter("not __possible").union(doubtful).drop("__possible")


def bit_array(hashes: DataFrame) -> np.ndarray:
    """A boolean array of ``BITS`` slots, marked by the low bits of the only column of 64-bit hashes."""
    slots = hashes.select(F.col(hashes.columns[0]).bitwiseAND(F.lit(BITS - 1)).alias("slot"))
    marks = _marks(slots).toArrow()
    words = np.zeros(BITS // 64, np.int64)
    words[marks.column("word").to_numpy()] = marks.column("bits").to_numpy()
    return np.unpackbits(words.view(np.uint8), bitorder="little").view(bool)


def marked(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which 64-bit hashes have their slot set in a :func:`bit_array`."""
    return bits[(hashes & np.uint64(BITS - 1)).astype(np.int64)]
