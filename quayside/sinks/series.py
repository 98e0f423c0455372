"""Rows to labelled time series, and ordered delivery to a time-series store.

A series is identified by its metric name and label set. A time-series store
rejects samples older than the newest one it holds for a series, so samples
must arrive in time order per series: rows are hash-partitioned on the series
key (all samples of a series land in one task) and sorted within partitions
by ``(series, ts_ms)`` before they are sent. A request that still fails after
``max_retries`` attempts is discarded and counted, not fatal.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, MapType, StringType, StructField, StructType

from quayside.session import ship_package


def to_series(df: DataFrame, metric: str, labels: dict[str, Column], ts_ms: Column, value: Column,
              keep: list[str] | None = None) -> DataFrame:
    """One single-sample series per row: ``metric``, ``labels`` map, ``ts_ms``, ``value``."""
    label_map = F.create_map(*[x for k, c in labels.items() for x in (F.lit(k), c)])
    return df.select(F.lit(metric).alias("metric"), label_map.alias("labels"), ts_ms.alias("ts_ms"),
                     value.alias("value"), *(keep or []))


def series_key(metric: Column, labels: Column) -> Column:
    """Stable text identity of a series: metric plus labels sorted by name."""
    return F.concat(metric, F.to_json(F.map_from_entries(F.array_sort(F.map_entries(labels)))))


def send_series(series: DataFrame, client_factory: Callable[[], object], batch_size: int = 500,
                max_retries: int = 100, pause_s: float = 0.01) -> DataFrame:
    """Send samples in time order per series; returns receipts with ``status`` SENT or DISCARDED.

    A request holds up to ``batch_size`` samples; ``opens_request`` marks the
    first of each. Retries wait ``pause_s``, doubled every time up to a second.
    """
    ship_package(series.sparkSession)
    keyed = series.withColumn("_series", series_key(F.col("metric"), F.col("labels")))
    body = F.to_json(F.struct("metric", "labels", "ts_ms", "value"))
    extra = [c for c in series.columns if c not in ("metric", "labels", "ts_ms", "value")]
    prepared = (keyed.repartition("_series").sortWithinPartitions("_series", "ts_ms")
                .select("_series", "ts_ms", body.alias("_body"), *extra))
    out_schema = StructType([f for f in prepared.schema.fields] + [StructField("status", StringType()),
                                                               StructField("opens_request", BooleanType())])

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        try:
            for frame in frames:
                for start in range(0, len(frame), batch_size):
                    chunk = frame.iloc[start:start + batch_size].copy()
                    status = "DISCARDED"
                    for attempt in range(max_retries + 1):
                        if attempt:
                            time.sleep(min(1.0, pause_s * 2 ** min(attempt - 1, 10)))
                        try:
                            client.send(chunk["_body"].tolist())
                            status = "SENT"
                            break
                        except Exception:
                            continue
                    chunk["status"] = status
                    chunk["opens_request"] = np.arange(len(chunk)) == 0
                    yield chunk
        finally:
            client.close()

    sent = prepared.mapInPandas(run, out_schema)
    doc = StructType([StructField("metric", StringType()),
                      StructField("labels", MapType(StringType(), StringType())),
                      StructField("ts_ms", LongType()), StructField("value", DoubleType())])
    parsed = sent.select(F.from_json("_body", doc).alias("_s"), *extra, "status", "opens_request")
    return parsed.select("_s.metric", "_s.labels", "_s.ts_ms", "_s.value", *extra, "status", "opens_request")


def send_counts(receipts: DataFrame) -> DataFrame:
    """Numbers of requests sent and discarded."""
    return receipts.where("opens_request").agg(F.count_if(F.col("status") == "SENT").alias("sent"),
                                               F.count_if(F.col("status") == "DISCARDED").alias("discarded"))
