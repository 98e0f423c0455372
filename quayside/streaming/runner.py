"""Running streaming queries with a checkpoint, to a file sink or through ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_to_files(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                   partition_by: list[str] | None = None, available_now: bool = True,
                   every: str | None = None, output_mode: str = "append",
                   options: dict | None = None) -> StreamingQuery:
    """Start ``df`` into a file sink; the sink's commit log makes restarts exactly-once.

    ``available_now`` processes everything available and stops (a catch-up
    run); otherwise ``every`` sets a processing-time trigger.
    """
    w = df.writeStream.format(fmt).option("checkpointLocation", checkpoint).outputMode(output_mode)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=every or "10 seconds")
    return w.start(path)


def start_foreach_batch(df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                        available_now: bool = True, every: str | None = None,
                        output_mode: str = "append") -> StreamingQuery:
    """Start ``df`` with a ``foreachBatch`` function (several sinks, upserts, deliveries)."""
    w = df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).outputMode(output_mode)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=every or "10 seconds")
    return w.start()


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to finish, re-raising its failure."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))
