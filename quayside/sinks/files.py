"""File sinks: partitioned JSON, JSON lines in hourly folders, time-bucketed Parquet and Avro.

Each writer is the batch form of a streaming file sink: on a stream the same
column preparation feeds ``writeStream`` with a checkpoint, and the file
sink's commit log makes a restarted query neither lose nor repeat files.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.functions.time import utc_format
from quayside.session import ship_package
from quayside.sinks.delivery import open_folder

#: Spark's Avro data source, addressed by class so it works without the short name.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


def time_bucket_columns(df: DataFrame, time_col: str) -> DataFrame:
    """Add zero-padded ``year``, ``month``, ``day``, ``hour`` text columns in UTC."""
    return df.select(
        "*",
        utc_format(time_col, "yyyy").alias("year"),
        utc_format(time_col, "MM").alias("month"),
        utc_format(time_col, "dd").alias("day"),
        utc_format(time_col, "HH").alias("hour"),
    )


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], fmt: str = "json",
                      mode: str = "append", options: dict | None = None) -> None:
    """Write ``df`` under ``path`` partitioned by the ``by`` columns.

    Rows are clustered on the partition columns with a rebalance hint: adaptive
    execution keeps a folder's rows together (few files per folder) but splits
    a folder that holds a large share of the rows over several tasks, and
    merges small ones. A plain hash repartition would put every row of a hot
    folder (one outcome, one hour, one sensor) into a single task.
    """
    writer = df.hint("rebalance", *by).write.mode(mode).partitionBy(*by).format(fmt)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(path)


def read_partitioned(spark: SparkSession, path: str, schema: StructType, fmt: str = "json",
                     options: dict | None = None) -> DataFrame:
    """Read files written by :func:`write_partitioned`.

    ``schema`` includes the partition columns, so their types are taken as
    given (``hour=03`` stays the text ``03``).
    """
    reader = spark.read.schema(schema).format(fmt)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(path)


def write_json_lines(df: DataFrame, path: str, bucket_col: str = "bucket", value_col: str = "value") -> None:
    """Write one text line per row into ``<bucket_col>=<value>`` folders."""
    write_partitioned(df.select(bucket_col, value_col), path, [bucket_col], fmt="text")


def mark_success(partitions: DataFrame, path: str) -> int:
    """Write an empty ``_SUCCESS`` file into folder ``path/<column>=<value>`` for each row of the one-column table.

    The executors write the files; returns their number.
    """
    ship_package(partitions.sparkSession)
    name = partitions.columns[0]

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = open_folder(path)
        for frame in frames:
            for folder in frame["folder"]:
                store.create_dir(f"{root}/{folder}", recursive=True)
                store.open_output_stream(f"{root}/{folder}/_SUCCESS").close()
            yield frame

    folders = partitions.select(F.concat(F.lit(f"{name}="), F.col(name).cast("string")).alias("folder"))
    return folders.mapInPandas(write, "folder string").count()


def land_and_read(spark: SparkSession, df: DataFrame, path: str, by: Sequence[str] = (),
                  fmt: str = "parquet") -> DataFrame:
    """Write ``df`` once under ``path`` (partitioned by ``by``) and return the rows read back.

    Jobs whose result also goes to a sink use this so that the sink is written
    exactly once and what callers read is what the sink holds.
    """
    if by:
        write_partitioned(df, path, list(by), fmt=fmt)
        schema = df.schema
        return read_partitioned(spark, path, schema, fmt=fmt).select(*df.columns)
    df.write.format(fmt).save(path)
    return spark.read.format(fmt).schema(df.schema).load(path)
