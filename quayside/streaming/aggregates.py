"""Aggregates over aggregates on a stream: each closed window feeds the next aggregation of the same query.

Both are meant for append mode: a window is given once, when the watermark has
passed its end. Inputs hold each event once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.time import duration_ms
from quayside.operators import vehicles


def sensor_averages_stream(events: DataFrame, time_col: str = "arrival_ts", size: str = "10 seconds", delay: str = "10 seconds") -> DataFrame:
    """The streaming form of :func:`quayside.operators.vehicles.sensor_averages`."""
    items = vehicles.expand_items(events.withWatermark(time_col, delay), ["vin", time_col])
    per_item = items.groupBy("vin", F.window(time_col, size), "kind", "name").agg(F.sum("amount").alias("total"))
    per_window = per_item.groupBy("vin", F.window(F.window_time("window"), size)).agg(*vehicles.item_totals())
    return vehicles.with_averages(per_window, ["vin", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")])


def threshold_alarms_stream(samples: DataFrame, high: float = 80.0, low: float = 20.0, m: int = 5, n: int = 5,
                            period: str = "60 seconds", delay: str = "60 seconds") -> DataFrame:
    """The streaming form of a metric's roll-up and :func:`quayside.operators.metrics.threshold_alarms` on its averages.

    The last ``n`` periods are a window of their own that moves on by one period.
    """
    seconds = duration_ms(period) // 1000
    periods = samples.where("value IS NOT NULL").withWatermark("ts", delay).groupBy(
        "application", F.window("ts", period)).agg(F.avg("value").alias("load"))
    start = F.col("recent.end") - F.make_dt_interval(secs=F.lit(seconds))
    recent = periods.groupBy("application", F.window(F.window_time("window"), f"{n * seconds} seconds", period).alias("recent")).agg(
        F.count_if(F.col("load") > high).alias("out"), F.count_if(F.col("load") <= low).alias("in"), F.max("window.start").alias("last"))
    alarm = F.explode(F.array_compact(F.array(*(
        F.when(F.col(count) >= m, F.struct(F.lit(name).alias("alarm"), F.col(count).cast("int").alias("breaches")))
        for count, name in (("out", "SCALE_OUT"), ("in", "SCALE_IN"))))))
    return recent.where(F.col("last") == start).select("application", start.alias("period_start"), alarm.alias("a")).select(
        "application", "period_start", "a.*")
