"""Fleet metric analytics: period roll-ups, M-of-N threshold alarms and capacity advice."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.time import duration_ms
from quayside.session import ship_package


def metric_rollup(samples: DataFrame, dims: Sequence[str] = ("application", "metric"),
                  period: str = "60 seconds") -> DataFrame:
    """Average, maximum, minimum, sum and count per dims and epoch-aligned period.

    Null values are ignored; periods exist only where a value exists.
    """
    d = samples.where(F.col("value").isNotNull()).withColumn("period_start", F.window("ts", period).start)
    return d.groupBy(*dims, "period_start").agg(
        F.avg("value").alias("avg_value"),
        F.max("value").alias("max_value"),
        F.min("value").alias("min_value"),
        F.sum("value").alias("sum_value"),
        F.count(F.lit(1)).alias("samples"),
    )


def threshold_alarms(periods: DataFrame, dims: Sequence[str] = ("application",), value: str = "avg_value",
                     high: float = 80.0, low: float = 20.0, m: int = 5, n: int = 5,
                     period: str = "60 seconds") -> DataFrame:
    """Alarm rows where at least ``m`` of the last ``n`` periods breach.

    The frame is a range over period start (itself and the ``n - 1`` periods
    before), so missing periods count as not breaching. High is ``> high``
    (``SCALE_OUT``), low is ``<= low`` (``SCALE_IN``).
    """
    step = duration_ms(period) // 1000
    w = Window.partitionBy(*dims).orderBy(F.unix_seconds("period_start")).rangeBetween(-(n - 1) * step, 0)
    d = periods.select(
        *dims, "period_start",
        F.count_if(F.col(value) > high).over(w).alias("_out"),
        F.count_if(F.col(value) <= low).over(w).alias("_in"),
    )
    out = d.where(F.col("_out") >= m).select(*dims, "period_start", F.lit("SCALE_OUT").alias("alarm"),
                                               F.col("_out").cast("int").alias("breaches"))
    inn = d.where(F.col("_in") >= m).select(*dims, "period_start", F.lit("SCALE_IN").alias("alarm"),
                                              F.col("_in").cast("int").alias("breaches"))
    return out.unionByName(inn)


def latest_alarm(alarms: DataFrame, key: str = "application") -> DataFrame:
    """Latest alarm per key: latest period, ``SCALE_OUT`` winning a tie."""
    rank = F.struct(F.col("period_start"), (F.col("alarm") == "SCALE_OUT").alias("out_first"))
    return alarms.groupBy(key).agg(F.max_by("alarm", rank).alias("alarm"))


def recommend_capacity(apps: DataFrame, out_factor: int = 2, in_factor: int = 2,
                       lo: int = 1, hi: int = 10, additive: bool = False) -> DataFrame:
    """Add ``capacity``, ``new_capacity`` and ``new_parallelism`` to applications with an ``alarm``.

    Capacity is ``ceil(parallelism / parallelism_per_kpu)``. Only running
    applications change: out multiplies and caps at ``hi``, in divides
    (truncating) and floors at ``lo``; nothing changes at or past the bound.
    With ``additive``, the factors are added and subtracted instead.
    """
    cap = F.ceil(F.col("parallelism") / F.col("parallelism_per_kpu")).cast("int")
    d = apps.withColumn("capacity", cap)
    c = F.col("capacity")
    more, less = (c + out_factor, c - in_factor) if additive else (c * out_factor, F.floor(c / in_factor))
    scaled = (
        F.when(c.isNull(), F.lit(None))
        .when((F.col("status") != "RUNNING") | F.col("alarm").isNull(), c)
        .when(F.col("alarm") == "SCALE_OUT", F.when(c >= hi, c).otherwise(F.least(more, F.lit(hi))))
        .when(F.col("alarm") == "SCALE_IN", F.when(c <= lo, c).otherwise(F.greatest(less, F.lit(lo))))
        .otherwise(c)
    )
    d = d.withColumn("new_capacity", scaled.cast("int"))
    return d.withColumn("new_parallelism", (F.col("new_capacity") * F.col("parallelism_per_kpu")).cast("int"))


def _changed_capacity(capacity: int, alarm: str, step: int, additive: bool, lo: int, hi: int) -> int:
    if alarm == "SCALE_OUT" and capacity < hi:
        return min(capacity + step if additive else capacity * step, hi)
    if alarm == "SCALE_IN" and capacity > lo:
        return max(capacity - step if additive else capacity // step, lo)
    return capacity


def _replay(step: int, additive: bool, lo: int, hi: int, pause_us: int):
    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Alarms come in order of application and time; one application's state is all that is kept."""
        current, capacity, ready = None, 0, 0
        for batch in batches:
            changes = []
            for alarm in batch.to_pylist():
                if alarm["application"] != current:
                    current, capacity, ready = alarm["application"], alarm["capacity"], alarm["at_us"]
                new = _changed_capacity(capacity, alarm["alarm"], step, additive, lo, hi)
                if alarm["at_us"] >= ready and new != capacity:
                    changes.append(alarm | {"capacity": capacity, "new_capacity": new})
                    capacity, ready = new, alarm["at_us"] + pause_us
            yield pa.RecordBatch.from_pylist(changes, pa.schema([*batch.schema, pa.field("new_capacity", pa.int32())]))

    return replay


def replay_scaling(alarms: DataFrame, applications: DataFrame, step: int = 2, additive: bool = True,
                   lo: int = 1, hi: int = 10, pause: str = "360 seconds") -> DataFrame:
    """Every change of capacity that ``alarms`` would have caused, one after the other.

    An application starts at ``ceil(parallelism / parallelism_per_kpu)``. A
    change adds or subtracts ``step`` (or multiplies and divides by it, unless
    ``additive``), within ``lo`` and ``hi``; alarms earlier than ``pause`` after
    it are passed over. Whether an alarm counts thus depends on the last one that
    did, so each application's alarms are read in order, as a stream within a
    task that remembers one capacity. Applications that don't run, or whose
    parallelism is unknown, take no part.
    """
    ship_package(alarms.sparkSession)
    running = applications.where("status = 'RUNNING' AND parallelism IS NOT NULL").select(
        "application", "parallelism_per_kpu", F.ceil(F.col("parallelism") / F.col("parallelism_per_kpu")).cast("int").alias("capacity"))
    due = alarms.join(running, "application").select(
        "application", F.unix_micros("period_start").alias("at_us"), "alarm", "capacity", "parallelism_per_kpu")
    ordered = due.repartition("application").sortWithinPartitions("application", "at_us", F.desc("alarm"))
    changes = ordered.mapInArrow(
        _replay(step, additive, lo, hi, duration_ms(pause) * 1000),
        "application string, at_us long, alarm string, capacity int, parallelism_per_kpu int, new_capacity int")
    return changes.select(
        "application", F.timestamp_micros("at_us").alias("period_start"), "alarm", "capacity", "new_capacity",
        (F.col("new_capacity") * F.col("parallelism_per_kpu")).alias("new_parallelism"))


def busy_hours(samples: DataFrame, above: float = 80.0) -> DataFrame:
    """First and last hour of the day (UTC) whose average over all days is above a limit, per application."""
    usable = samples.where(F.col("value").isNotNull() & ~F.isnan("value") & (F.abs("value") != float("inf")))
    hour = F.pmod(F.floor(F.unix_seconds("ts") / 3600), F.lit(24)).cast("int").alias("hour")
    busy = usable.groupBy("application", hour).agg(F.avg("value").alias("load")).where(F.col("load") > above)
    return busy.groupBy("application").agg(F.min("hour").alias("scale_up_hour"), F.max("hour").alias("scale_down_hour"))


def scaling_schedule(samples: DataFrame, applications: DataFrame, factor: int = 2, hi: int = 10) -> DataFrame:
    """When to scale each running application up and down every day, and between which capacities.

    The high period lasts from the first to the last busy hour, both included.
    Without a busy hour both hours are null and the capacity stays low.
    """
    low, high = F.col("low_kpu"), F.least(F.col("low_kpu") * factor, F.lit(hi))
    running = applications.where("status = 'RUNNING' AND parallelism IS NOT NULL").select(
        "application", F.ceil(F.col("parallelism") / F.col("parallelism_per_kpu")).cast("int").alias("low_kpu"))
    return running.join(busy_hours(samples), "application", "left").select(
        "application", "scale_up_hour", "scale_down_hour", "low_kpu",
        F.when(F.col("scale_up_hour").isNull() | (low >= hi), low).otherwise(high).cast("int").alias("high_kpu"))
