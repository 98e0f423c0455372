"""Landing streams in partitioned files with exactly-once commits.

Spark's streaming file sink writes each micro-batch's files under a
temporary name and lists them in its commit log (``_spark_metadata``) only
when the batch commits; readers of the folder see committed files only, and
a restarted query skips batches already committed. Files therefore roll at
every trigger, and a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from quayside.functions.time import duration_ms, utc_format
from quayside.operators import payloads
from quayside.session import ship_package
from quayside.sinks import files
from quayside.streaming import runner


def land_partitioned(stream: DataFrame, path: str, checkpoint: str, by: Sequence[str], fmt: str = "parquet",
                     available_now: bool = True, every: str = "60 seconds",
                     options: dict | None = None) -> StreamingQuery:
    """Write a stream under ``path`` partitioned by ``by`` columns, committed per trigger."""
    return runner.start_to_files(stream, path, checkpoint, fmt=fmt, partition_by=list(by),
                                 available_now=available_now, every=every, options=options)


def land_hourly_json_lines(ticks: DataFrame, path: str, checkpoint: str, **kw) -> StreamingQuery:
    """Price ticks as JSON lines (event time in epoch ms) in ``bucket=yyyy-MM-dd--HH`` folders."""
    lines = ticks.select(
        utc_format("event_time", "yyyy-MM-dd--HH").alias("bucket"),
        payloads.to_json_text([F.unix_millis("event_time").alias("event_time"), F.col("ticker"),
                               F.col("price")]).alias("value"))
    return land_partitioned(lines, path, checkpoint, ["bucket"], fmt="text", **kw)


def land_time_buckets(records: DataFrame, time_col: str, path: str, checkpoint: str, fmt: str = "parquet",
                      **kw) -> StreamingQuery:
    """Records under ``year=/month=/day=/hour=`` folders of ``time_col`` (UTC)."""
    return land_partitioned(files.time_bucket_columns(records, time_col), path, checkpoint,
                            ["year", "month", "day", "hour"], fmt=fmt, **kw)


def ripe_partitions(rows: DataFrame, key: str, delay: str = "1 minute") -> DataFrame:
    """Each value of ``key`` once, when ``delay`` has passed since its first row came in.

    A partition's age is keyed state, so it goes on across restarts.
    """
    ship_package(rows.sparkSession)
    delay_ms = duration_ms(delay)

    def wait(value: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.update((state.get[0], True))
            yield pd.DataFrame({key: [value[0]]})
            return
        for _ in frames:
            pass
        now = state.getCurrentProcessingTimeMs()
        first, given = state.get if state.exists else (now, False)
        state.update((first, given))
        if not given:
            state.setTimeoutDuration(max(1, first + delay_ms - now))

    return rows.select(key).groupBy(key).applyInPandasWithState(
        wait, StructType([rows.schema[key]]), "first long, given boolean", "append", GroupStateTimeout.ProcessingTimeTimeout)


def commit_partitions(landed: DataFrame, path: str, checkpoint: str, key: str, delay: str = "1 minute",
                      every: str = "10 seconds") -> StreamingQuery:
    """Mark each partition under ``path`` with a ``_SUCCESS`` file, ``delay`` after its first rows were landed there.

    ``landed`` is a stream of the files of that folder, so that no marker comes
    before the rows. A marker is written once; after a failure it may be written
    again in the same place. The query runs until it is stopped, as partitions
    also ripen when no rows come in.
    """
    def mark(partitions: DataFrame, batch_id: int) -> None:
        files.mark_success(partitions, path)

    return runner.start_foreach_batch(ripe_partitions(landed, key, delay), mark, checkpoint, available_now=False, every=every)
