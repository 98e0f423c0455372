"""Per-vehicle window aggregates over map-valued sensor readings and warning lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators import ordered


def _windowed(events: DataFrame, time_col: str, size: str) -> DataFrame:
    w = F.window(time_col, size)
    return events.withColumn("window_start", w.start).withColumn("window_end", w.end)


def sensor_averages(events: DataFrame, time_col: str = "arrival_ts", size: str = "10 seconds") -> DataFrame:
    """Per VIN and window: event count, map of per-key integer averages, distinct warnings.

    Each key's average is the integer sum of its values divided (truncating)
    by the number of events in the window, not by the events holding the key.
    Every event is expanded into items (one for the event itself, one per
    sensor reading, one per distinct warning light) and two aggregations
    finish the job: per ``(vin, window, item)`` with map-side combining, then
    per ``(vin, window)`` over those few rows. No window's events are
    buffered and nothing is joined.
    """
    keys = ["vin", "window_start", "window_end"]
    items = expand_items(_windowed(events, time_col, size), keys)
    per_item = items.groupBy(*keys, "kind", "name").agg(F.sum("amount").alias("total"))
    return with_averages(per_item.groupBy(*keys).agg(*item_totals()), keys)


def expand_items(events: DataFrame, keep: list) -> DataFrame:
    """One row for each event, each of its sensor readings and each of its distinct warning lights."""
    event_item = F.array(F.struct(F.lit("e").alias("kind"), F.lit("").alias("name"), F.lit(1).cast("long").alias("amount")))
    sensor_items = F.transform(
        F.map_entries(F.coalesce(F.col("sensor_data"), F.create_map().cast("map<string,bigint>"))),
        lambda kv: F.struct(F.lit("s").alias("kind"), kv["key"].alias("name"), kv["value"].alias("amount")))
    light_items = F.transform(
        F.array_distinct(F.array_compact(F.coalesce(F.col("warning_lights"), F.array().cast("array<string>")))),
        lambda x: F.struct(F.lit("w").alias("kind"), x.alias("name"), F.lit(0).cast("long").alias("amount")))
    return events.select(*keep, F.explode(F.concat(event_item, sensor_items, light_items)).alias("item")).select(*keep, "item.*")


def item_totals() -> list[Column]:
    """Aggregates over the totals per item of a window."""
    return [
        F.sum(F.when(F.col("kind") == "e", F.col("total"))).alias("events"),
        F.map_from_entries(F.collect_list(F.when(F.col("kind") == "s", F.struct("name", "total")))).alias("sums"),
        F.count_if(F.col("kind") == "w").cast("int").alias("distinct_warnings")]


def with_averages(windows: DataFrame, keep: list) -> DataFrame:
    """Sums per sensor divided by the number of events, cut to whole numbers."""
    average = F.transform_values("sums", lambda k, v: F.call_function("div", v, F.col("events")))
    return windows.select(*keep, "events", average.alias("average_sensor_data"), "distinct_warnings")


def distinct_warnings(events: DataFrame, time_col: str = "arrival_ts", size: str = "10 seconds") -> DataFrame:
    """Exact number of distinct warning lights per VIN and window (0 when none)."""
    w = _windowed(events, time_col, size)
    exploded = w.select("vin", "window_start", F.explode_outer("warning_lights").alias("light"))
    return exploded.groupBy("vin", "window_start").agg(F.count_distinct("light").cast("int").alias("distinct_warnings"))


#: Width of the time segments over which the events of a busy vehicle are spread.
SEGMENT_MS = 60_000


def warning_episodes(events: DataFrame) -> DataFrame:
    """Unbroken runs of a vehicle's events with a warning light on, per light.

    ``events`` has one row per event. Those without a list are left out, null
    entries are no light. An event begins an episode of the lights that the
    vehicle's previous event did not have, and ends one of those that the next
    does not have. Only these events are expanded into lights, and each end finds
    the latest beginning before it.
    """
    lights = F.array_distinct(F.array_compact("warning_lights"))
    width = ordered.segment_width(events.sparkSession, SEGMENT_MS)
    d = events.where(F.col("warning_lights").isNotNull()).select(
        "vin", "event_id", "event_ms", lights.alias("lights"), F.floor(F.col("event_ms") / width).alias("segment"))
    order = ["event_ms", "event_id"]
    d = ordered.scan_earlier(d, ["vin"], order, [("number", "sum", F.lit(1).cast("long")), ("before", "last", F.col("lights"))], "segment")
    following = F.struct("event_ms", "lights")
    d = ordered.scan_earlier(d, ["vin"], order, [("after", "last", following)], "segment", descending=True)

    none = F.array().cast("array<string>")
    first = F.array_except("lights", F.coalesce("before", none))
    last = F.array_except("lights", F.coalesce("after.lights", none))
    d = d.select("vin", "event_id", "event_ms", "segment", "number", F.col("after.event_ms").alias("off_ms"),
                 first.alias("first"), last.alias("last"), F.explode(F.array_union(first, last)).alias("light"))
    begin = F.when(F.array_contains("first", F.col("light")), F.struct("event_id", "event_ms", "number"))
    d = ordered.scan_earlier(d.withColumn("begin", begin), ["vin", "light"], order, [("earlier", "last", F.col("begin"))], "segment")
    begin = F.coalesce("begin", "earlier")
    return d.where(F.array_contains("last", F.col("light"))).select(
        "vin", "light", begin["event_id"].alias("first_event_id"), begin["event_ms"].alias("on_ms"),
        F.col("event_ms").alias("last_on_ms"), "off_ms", (F.col("number") - begin["number"] + 1).alias("events"))
