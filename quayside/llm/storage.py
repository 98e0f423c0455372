"""Intermediate tables and files in the folder that all executors share."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from quayside.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back: later steps neither repeat its work nor depend on executors that held it."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Tables for part of a job, which are deleted as soon as nothing needs them."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: dict[int, str] = {}

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Like :func:`stored`."""
        path = new_run_dir(self.spark, name)
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(table)] = path
        return table

    def drop(self, table: DataFrame) -> None:
        """Delete the files of a table that this object stored."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.paths.pop(id(table)))
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def create_file(uri: str):
    """A new file for writing bytes at a local path or a URI of a shared store (hdfs, s3, gs, file)."""
    store, path = fs.FileSystem.from_uri(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    return store.open_output_stream(path, compression=None)


def open_file(uri: str):
    """A file for reading bytes at any position."""
    store, path = fs.FileSystem.from_uri(uri)
    return store.open_input_file(path)
