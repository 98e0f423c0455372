"""Stream sources over envelope tables, with a start position fixed at first start.

A transport stream is read as an envelope: ``seq``, ``shard``,
``partition_key``, ``arrival_ts`` and ``payload``. Here the backend is a
folder of Parquet envelope files read with Spark's file stream source; a
broker connector (``format("kafka")`` or another installed source) plugs in
the same way and is projected to the same columns.

Start positions: ``TRIM_HORIZON`` (everything), ``LATEST`` (only rows
arriving after the first start) and ``AT_TIMESTAMP`` (rows with
``arrival_ts >= at``). The position applies only when the query has no saved
progress: it is resolved once and stored next to the checkpoint, and a
restarted query resumes from the checkpoint instead.
"""

from __future__ import annotations

import datetime as dt
import json
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.session import read_bytes, write_bytes
from quayside.sources.tables import stream_files

POSITIONS = ("TRIM_HORIZON", "LATEST", "AT_TIMESTAMP")


def _cutoff(start: str, at: dt.datetime | None, now: dt.datetime) -> tuple[str, dt.datetime | None]:
    if start not in POSITIONS:
        raise ValueError(f"unknown start position {start!r}; expected one of {POSITIONS}")
    if start == "AT_TIMESTAMP":
        if at is None:
            raise ValueError("AT_TIMESTAMP needs a timestamp")
        return ">=", at
    if start == "LATEST":
        return ">", now
    return "", None


def from_position(df: DataFrame, start: str = "TRIM_HORIZON", at: dt.datetime | None = None,
                  now: dt.datetime | None = None, time_col: str = "arrival_ts") -> DataFrame:
    """Rows of an envelope table from a start position (batch or stream)."""
    op, cut = _cutoff(start, at, now or dt.datetime.now(dt.timezone.utc))
    if op == ">=":
        return df.where(F.col(time_col) >= F.lit(cut))
    if op == ">":
        return df.where(F.col(time_col) > F.lit(cut))
    return df


def resolved_position(spark: SparkSession, checkpoint: str, start: str,
                      at: dt.datetime | None) -> tuple[str, dt.datetime | None]:
    """The start position saved with ``checkpoint``, saving this one on first start."""
    marker = f"{checkpoint.rstrip('/')}/start_position.json"
    saved = read_bytes(spark, marker)
    if saved is not None:
        doc = json.loads(saved.decode("utf-8"))
        return doc["start"], dt.datetime.fromisoformat(doc["at"]) if doc["at"] else None
    if start == "LATEST":
        at = dt.datetime.now(dt.timezone.utc)
    _cutoff(start, at, dt.datetime.now(dt.timezone.utc))
    doc = {"start": start, "at": at.isoformat() if at else None}
    write_bytes(spark, marker, json.dumps(doc).encode("utf-8"))
    return start, at


#: Envelope columns every stream source is projected to.
ENVELOPE_COLUMNS = ["seq", "shard", "partition_key", "arrival_ts", "payload"]


def read_stream(spark: SparkSession, path: str, checkpoint: str, start: str = "TRIM_HORIZON",
                at: dt.datetime | None = None, max_files: int | None = None, fmt: str = "parquet",
                project=None, **options) -> DataFrame:
    """Stream envelopes from a start position that is fixed at first start.

    With the default ``fmt`` the source is a folder of Parquet envelope files
    at ``path``. Any other installed streaming source plugs in by its format
    name: ``options`` go to the reader and ``project(df)`` maps its columns to
    the envelope (``seq``, ``shard``, ``partition_key``, ``arrival_ts``,
    ``payload``) before the start position applies.
    """
    start, at = resolved_position(spark, checkpoint, start, at)
    if fmt == "parquet":
        df = stream_files(spark, path, max_files)
    else:
        reader = spark.readStream.format(fmt)
        for k, v in options.items():
            reader = reader.option(k, v)
        df = reader.load(path) if path else reader.load()
        if project is None:
            raise ValueError("a non-file source needs project(df) to map its columns to the envelope")
        df = project(df).select(*ENVELOPE_COLUMNS)
    if start == "LATEST":
        return df.where(F.col("arrival_ts") > F.lit(at))
    return from_position(df, start, at)


#: Columns of a topic record, as Spark's Kafka source delivers them.
TOPIC_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


def read_topic(spark: SparkSession, topic: str, start: str = "earliest", start_ms: int | None = None,
               folder: str | None = None, checkpoint: str | None = None, **options) -> DataFrame:
    """Values of a topic from ``earliest``, ``latest`` or an epoch-millisecond timestamp.

    With the Kafka connector installed this is ``readStream.format("kafka")``
    with ``startingOffsets`` / ``startingTimestamp``; ``options`` pass through
    (bootstrap servers, security settings). Without it, ``folder`` names a
    folder of Parquet files with the Kafka source's columns, read as a stream
    and positioned by ``timestamp``. There, ``latest`` means records after the
    first start: the time of this call, or the one kept next to ``checkpoint``.
    """
    if folder is None:
        reader = spark.readStream.format("kafka").option("subscribe", topic)
        if start_ms is not None:
            reader = reader.option("startingTimestamp", str(start_ms))
        else:
            reader = reader.option("startingOffsets", start)
        for k, v in options.items():
            reader = reader.option(k, v)
        return reader.load().select(F.col("value").cast("string").alias("value"))
    df = stream_files(spark, folder)
    if start_ms is not None:
        df = df.where(F.col("timestamp") >= F.timestamp_millis(F.lit(start_ms)))
    elif start == "latest":
        now = dt.datetime.now(dt.timezone.utc)
        at = resolved_position(spark, checkpoint, "LATEST", None)[1] if checkpoint else now
        df = df.where(F.col("timestamp") > F.lit(at))
    return df.select(F.col("value").cast("string").alias("value"))
