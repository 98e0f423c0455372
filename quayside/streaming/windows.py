"""Event-time window aggregates on streams, with watermarks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.windows import mean_half_up


def window_min_stream(df: DataFrame, key: str, value: str, time_col: str, size: str,
                      slide: str | None = None, delay: str = "10 seconds") -> DataFrame:
    """Minimum of ``value`` per key and window; append mode emits each window once, when closed.

    Rows arriving after the watermark has passed their window's end are
    dropped by the state store, as the batch replay in
    :mod:`quayside.operators.windows` computes.
    """
    w = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    return (df.withWatermark(time_col, delay).groupBy(F.col(key), w.alias("w"))
            .agg(F.min(value).alias("min_price"))
            .select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "min_price"))


def window_avg_stream(df: DataFrame, key: str, value: str, time_col: str, size: str,
                      slide: str | None = None, delay: str = "5 seconds") -> DataFrame:
    """Mean of ``value`` per key and window as ``decimal(6,2)`` (half up), emitted once per closed window."""
    w = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    return (df.withWatermark(time_col, delay).groupBy(F.col(key), w.alias("w"))
            .agg(mean_half_up(value).alias("avg_temperature"))
            .select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "avg_temperature"))


def room_summary_stream(readings: DataFrame, size: str = "60 seconds", delay: str = "10 seconds") -> DataFrame:
    """Mean temperature, sample count and latest sample per room and window, emitted once per closed window."""
    samples = readings.where(F.col("temperature").isNotNull()).withWatermark("measurement_time", delay)
    return (samples.groupBy("room", F.window("measurement_time", size).alias("w"))
            .agg(F.avg("temperature").cast("float").alias("temperature"),
                 F.count(F.lit(1)).cast("int").alias("sample_count"),
                 F.max("measurement_time").alias("last_sample_time"))
            .select("room", F.col("w.start").alias("minute"), "temperature", "sample_count", "last_sample_time"))


#: Branches of the stock window job: event time or arrival time, tumbling or sliding.
STOCK_BRANCHES = {
    "event_tumbling": ("event_time", "30 seconds", None),
    "event_sliding": ("event_time", "30 seconds", "5 seconds"),
    "proc_tumbling": ("arrival_ts", "30 seconds", None),
    "proc_sliding": ("arrival_ts", "30 seconds", "5 seconds"),
}


def run_stock_window_service(ticks: DataFrame, root: str, checkpoint_root: str, delay: str = "10 seconds",
                             available_now: bool = True, every: str = "10 seconds") -> list:
    """Start the four window-minimum branches over one replayable tick stream.

    Each branch is a stateful aggregation, so each runs as its own query with
    its own checkpoint and sink folder (``<root>/<branch>``); they share the
    source, not state. Arrival-time branches use the arrival time as event
    time, which never runs late. Returns the started queries.
    """
    from quayside.streaming import runner

    queries = []
    for name, (time_col, size, slide) in STOCK_BRANCHES.items():
        d = delay if time_col == "event_time" else "0 seconds"
        out = window_min_stream(ticks, "ticker", "price", time_col, size, slide, d)
        queries.append(runner.start_to_files(out, f"{root.rstrip('/')}/{name}",
                                             f"{checkpoint_root.rstrip('/')}/{name}",
                                             available_now=available_now, every=every))
    return queries
