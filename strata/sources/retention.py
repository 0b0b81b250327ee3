"""Retention: keep only data no older than a number of days before a pinned instant.

Rows are filtered on their timestamp, which Spark pushes into the Parquet scan (and prunes whole
partitions when the data is laid out by ingestion date). To remove expired data from storage the
retained rows are written as a new table version; the caller then points readers at it. Files that
came from elsewhere are never deleted by this library.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def retention_cutoff(as_of: dt.datetime, days: int) -> dt.datetime:
    return as_of - dt.timedelta(days=days)


def within_retention(df: DataFrame, ts_col: str, days: int, as_of: dt.datetime) -> DataFrame:
    """Rows whose ``ts_col`` is at or after ``as_of - days`` (a row without a timestamp is expired)."""
    return df.filter(F.col(ts_col) >= F.lit(retention_cutoff(as_of, days)).cast("timestamp"))


def write_retained(df: DataFrame, ts_col: str, days: int, as_of: dt.datetime, target: str,
                   partition_by: list[str] | None = None) -> str:
    """Write the retained rows to ``target`` (a new version of the table) and return it."""
    writer = within_retention(df, ts_col, days, as_of).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target
