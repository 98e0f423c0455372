"""Jobs over the vehicle sensor event stream (``vehicle_events``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import vehicles
from quayside.sources.tables import read_table


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "vehicle_events")


def vehicle_sensor_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per vehicle and 10 s arrival-time window: sensor averages and distinct warnings."""
    ev = _events(spark, base_dir).dropDuplicates(["event_id"])
    out = vehicles.sensor_averages(ev)
    return out.select("vin", (F.unix_millis("window_end") - 1).alias("window_ms"), "events",
                      "average_sensor_data", "distinct_warnings")


def distinct_warning_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct warning lights per vehicle and 10 s arrival-time window."""
    return vehicles.distinct_warnings(_events(spark, base_dir))


def warning_light_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each warning light of a vehicle came on, how long it stayed on and when it went off."""
    return vehicles.warning_episodes(_events(spark, base_dir).dropDuplicates(["event_id"]))
