"""Deduplication: keep one row per key under a total ordering.

``row_number() = 1`` over a key window is planned by Spark as a *window group limit*: each map task
keeps only its best row per key before the shuffle, so a key with very many deliveries sends at most
one row per input partition across the network instead of all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asc_nulls_last(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first row under ``order`` (give every sort column a direction)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rank", F.row_number().over(w)).filter(F.col("__rank") == 1).drop("__rank")


def mark_latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str) -> DataFrame:
    """All rows, with a boolean ``name`` that is true for the one that :func:`latest_per_key` keeps.

    The best row of each key and input partition is found first; only these meet, so that a key with very many
    rows is not ranked in one task.
    """
    first = F.row_number().over(Window.partitionBy(*keys, "__part").orderBy(*order)) == 1
    local = df.withColumn("__part", F.spark_partition_id()).withColumn("__first", first)
    across = Window.partitionBy(*keys, F.when(~F.col("__first"), F.col("__part"))).orderBy(*order)
    return local.withColumn(name, F.col("__first") & (F.row_number().over(across) == 1)).drop("__part", "__first")


def with_key_counts(df: DataFrame, source: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Attach the number of ``source`` rows per key (an aggregate joined back on the key)."""
    counts = source.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias(name))
    return df.join(counts, list(keys), "left")


def drop_exact_duplicates(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows identical in every (given) column kept once."""
    return df.dropDuplicates(list(columns) if columns else None)
