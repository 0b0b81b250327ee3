"""CSV export of validated entities to landing folders, and reading exports back.

Files are written as ``<root>/<entity>/<entity>_<yymmdd>_<hhmm>.csv`` from the run instant. Spark writes
one part file per task, so that name is a folder of part files; readers take the whole folder. Values
are written verbatim: '"' quoting with doubled quotes, no whitespace trimming, NULL as an unquoted
empty field and the empty string as ``""``, so a read-back gives the same rows.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WRITE_OPTIONS = {
    "header": "true",
    # Full microsecond precision, so timestamps survive a read-back unchanged.
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "nullValue": "\u0000",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def export_name(entity: str, as_of: dt.datetime) -> str:
    """``<entity>/<entity>_<yymmdd>_<hhmm>.csv`` for the run instant."""
    return f"{entity}/{entity}_{as_of:%y%m%d}_{as_of:%H%M}.csv"


def write_entity_csv(df: DataFrame, root: str, entity: str, as_of: dt.datetime) -> str:
    """Write one entity as headered UTF-8 CSV under ``root`` and return the written path."""
    path = os.path.join(root, export_name(entity, as_of))
    df.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)
    return path


def read_entity_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an exported entity back with its columns and header."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
