"""Partitioned tables on a shared file system: append, upsert and partition overwrite.

A table is a folder of Parquet files partitioned by identity columns. The
three write modes match what a lake table offers:

* ``append``: creates the table from the rows' schema when absent and adds
  rows; with ``id_cols`` it skips rows whose ids are already stored, so a
  restarted batch adds nothing twice;
* ``overwrite``: replaces only the partitions the batch writes (dynamic
  partition overwrite), leaving every other partition intact;
* ``upsert``: a row replaces the stored row with the same key. Rows carry an
  order column, and the latest by that order wins, so replaying old rows never
  moves a key backwards. Only partitions the batch touches are rewritten.

Where a catalog with ``MERGE INTO`` is available the upsert maps directly to
it; on plain Parquet the touched partitions are recomputed and overwritten.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.session import is_local_fs, local_path
from quayside.sinks.files import write_partitioned

MODES = ("append", "upsert", "overwrite")


def table_exists(spark: SparkSession, path: str) -> bool:
    if is_local_fs(path):
        return os.path.isdir(local_path(path)) and any(
            not n.startswith(("_", ".")) or n == "_SUCCESS" for n in os.listdir(local_path(path)))
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str], mode: str = "append",
                keys: Sequence[str] | None = None, order_by: Sequence[str] | None = None,
                id_cols: Sequence[str] | None = None) -> None:
    """Write a batch to the table at ``path``; see the module notes for the modes."""
    if mode not in MODES:
        raise ValueError(f"unknown write mode {mode!r}; expected one of {MODES}")
    spark = df.sparkSession
    if mode == "append":
        _append(spark, df, path, partition_by, id_cols)
    elif mode == "overwrite":
        _overwrite_partitions(df, path, partition_by)
    else:
        if not keys or not order_by:
            raise ValueError("upsert needs keys and order_by")
        missing = [p for p in partition_by if p not in keys]
        if missing:
            raise ValueError(f"upsert keys must include the partition columns {missing}")
        _upsert(spark, df, path, partition_by, list(keys), list(order_by))


def _append(spark: SparkSession, df: DataFrame, path: str, partition_by: Sequence[str],
            id_cols: Sequence[str] | None) -> None:
    if id_cols and table_exists(spark, path):
        stored = spark.read.parquet(path)
        if partition_by:
            # A stored copy of a row sits in the same partition as the row, so
            # only the partitions this batch writes are read (the semi-join
            # lets the scan prune the others).
            touched = df.select(*partition_by).distinct()
            stored = stored.join(touched, list(partition_by), "left_semi")
        df = df.join(stored.select(*id_cols), list(id_cols), "left_anti")
    write_partitioned(df, path, partition_by, fmt="parquet")


def _overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    write_partitioned(df, path, partition_by, fmt="parquet", mode="overwrite",
                      options={"partitionOverwriteMode": "dynamic"})


def latest_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order_by``; a partial aggregate."""
    cols = df.columns
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order_by]))
    return df.groupBy(*keys).agg(best.alias("_row")).select("_row.*").select(*cols)


def _upsert(spark: SparkSession, df: DataFrame, path: str, partition_by: Sequence[str],
            keys: list[str], order_by: list[str]) -> None:
    batch = latest_by_key(df, keys, order_by)
    if table_exists(spark, path):
        stored = spark.read.parquet(path)
        touched = batch.select(*partition_by).distinct()
        # Only the stored rows of partitions this batch writes are read back;
        # the join on partition columns lets the scan prune the other folders.
        current = stored.join(touched, list(partition_by), "left_semi").select(*batch.columns)
        batch = latest_by_key(batch.unionByName(current), keys, order_by)
    # Reading and overwriting the same folder: cut the lineage first.
    batch = batch.checkpoint(eager=True)
    _overwrite_partitions(batch, path, partition_by)
