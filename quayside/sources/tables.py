"""Reading the input tables by name from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``.

    The scan is lazy: projections and filters applied later are pushed into the
    Parquet reader by Catalyst, and ``spark.sql.files.maxPartitionBytes`` sets
    how it is split.
    """
    return spark.read.parquet(table_path(base_dir, name))


def stream_files(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Read a Parquet folder (or one Parquet file) as a file stream with its batch schema.

    The file stream source watches folders; a single file is watched through
    its folder with a name filter.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        reader = reader.option("pathGlobFilter", os.path.basename(local))
        path = os.path.dirname(local)
    return reader.parquet(path)

