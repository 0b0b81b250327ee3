"""Reading the landing tables of a data folder.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``. Reads are lazy and declarative, so
Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

PATIENT_FEED = "patient_feed"
CLAIM_FEED = "claim_feed"
MEDICAL_EVENT_FEED = "medical_event_feed"
IDENTITY_RECORDS = "identity_records"
IDENTITY_LINKS = "identity_links"
JOB_RUNS = "job_runs"
LANDING_LINES = "landing_lines"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on whichever file system it names."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hadoop_path)
    return [status.getPath().getName() for status in found]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landing table; known tables are read with their declared schema (no footer inference)."""
    from strata.sources.schemas import TABLE_SCHEMAS

    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a file stream (new files under the table's path become micro-batches).

    The path is given as a glob so that a table stored as a single Parquet file also streams.
    """
    from strata.sources.schemas import TABLE_SCHEMAS

    path = table_path(data_dir, name)
    schema = TABLE_SCHEMAS.get(name) or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    glob = path[:-1] + "[" + path[-1] + "]"
    return reader.load(glob)
