"""Finding failing sensors among several that measure the same room."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.time import floor_time

#: Values that a broken sensor reports instead of a temperature.
FAULTS = [Decimal("-99.99"), Decimal("9999.99")]


def usual_range(readings: DataFrame) -> DataFrame:
    """Per room the exact quartiles and, from them, the bounds of its usual temperatures.

    A quartile is the lowest reading that at least a quarter (three quarters) of
    the room's readings don't exceed. It comes from how often each temperature
    occurs, so no room's readings are gathered or sorted.
    """
    counts = readings.groupBy("room", "temperature").agg(F.count("*").alias("n"))
    room = Window.partitionBy("room")
    up_to = F.sum("n").over(room.orderBy("temperature"))
    counts = counts.select("room", "temperature", up_to.alias("up_to"), F.sum("n").over(room).alias("total"))

    def quartile(quarters: int) -> Column:
        return F.min(F.when(F.col("up_to") * 4 >= F.col("total") * quarters, F.col("temperature")))

    bounds = counts.groupBy("room").agg(quartile(1).alias("q1"), quartile(3).alias("q3"))
    reach = (F.col("q3") - F.col("q1")) * F.lit(Decimal("1.5"))
    return bounds.select(
        "room", (F.col("q1") - reach).cast("decimal(9,3)").alias("usual_low"), (F.col("q3") + reach).cast("decimal(9,3)").alias("usual_high"))


def room_anomalies(readings: DataFrame) -> DataFrame:
    """Per room and hour with readings outside the room's usual range: how many, and from which sensors.

    ``readings`` has one row per reading. Missing temperatures and fault values
    are left out. Rooms are told apart without regard to case and outer spaces.
    """
    usable = readings.where(F.col("temperature").isNotNull() & ~F.col("temperature").isin(FAULTS)).select(
        F.lower(F.trim("room")).alias("room"), "sensor_id", "temperature", floor_time("measurement_time", 3_600_000).alias("hour"))
    outside = ~F.col("temperature").between(F.col("usual_low"), F.col("usual_high"))
    return usable.join(usual_range(usable), "room").groupBy("room", "hour", "usual_low", "usual_high").agg(
        F.count("*").alias("readings"), F.count_if(outside).alias("outside"),
        F.sort_array(F.collect_set(F.when(outside, F.col("sensor_id")))).alias("sensors")).where("outside > 0").select(
        "room", "hour", "usual_low", "usual_high", "readings", "outside", "sensors")
