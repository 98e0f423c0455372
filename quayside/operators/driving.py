"""Driving-event detection on decoded vehicle telemetry.

Per drive, records are taken in arrival order (``arrival_ts``, then ``seq``)
and each record can raise, in this order:

* ``IDLE_ENGINE``: velocity 0 and an idle anchor at least ``idle_ms`` earlier;
  the anchor then moves to this record. The first zero of a run sets the
  anchor without an event; a non-zero velocity clears it. Silence emits
  nothing (there are no timers).
* ``RAPID_ACCELERATION`` / ``RAPID_DECELERATION``: velocity minus the previous
  record's velocity is ``>= delta`` / ``<= -delta``; elapsed time plays no
  part and the first record of a drive emits nothing.
* ``OVERSPEED``: velocity ``>= limit`` (inclusive).
* ``INVASION``: the ``invasion`` field is a non-empty JSON array or object.

Batch plan: decoded, slim records are de-duplicated with a map-side partial
aggregate, then hash-partitioned once on ``(drive_id, time segment)`` and
checkpointed; that partitioning carries the previous-record lookup and the
run detection (see :mod:`quayside.operators.ordered`), so a drive holding a
large share of all rows is still spread over every task. Idle anchors are a
recurrence over each idle run (a maximal stretch of zero-velocity records of
a drive). Each run is sorted by Spark (which spills) and read once, batch by
batch, with only the anchor kept between batches, so the work is linear and the
memory bounded however long a run is. Only zero-velocity rows take part.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quayside.functions.time import floor_time
from quayside.operators import ordered, telemetry
from quayside.session import ship_package

#: Event codes with the labels the driving-event messages carry.
EVENT_LABELS = {
    "IDLE_ENGINE": "공회전",
    "RAPID_ACCELERATION": "급가속",
    "RAPID_DECELERATION": "급감속",
    "OVERSPEED": "과속",
    "INVASION": "차선 이탈",
}

#: Order of events raised by one record.
EVENT_ORDER = ["IDLE_ENGINE", "RAPID_ACCELERATION", "RAPID_DECELERATION", "OVERSPEED", "INVASION"]

SEGMENT = "_segment"
ORDER = ["arrival_ts", "seq"]


def decoded_records(raw: DataFrame, segment_ms: int | None = None, key: str | None = "drive_id",
                    time_col: str = "arrival_ts") -> DataFrame:
    """Decodable telemetry, copies of a ``(shard, seq)`` removed, clustered by drive segment.

    Decoding happens before the shuffle so only the needed fields travel.
    """
    fields = ["velocity", "drive_id", "gnss_x", "gnss_y", "has_invasion"]
    # The record's time (the arrival time unless another clock is given) drives
    # order and event times; internally it is called arrival_ts.
    d = telemetry.decode_lenient(raw.select("shard", "seq", F.col(time_col).alias("arrival_ts"), "payload"),
                                 fields=fields)
    # De-duplicate before clustering: the partial aggregate collapses copies on
    # the map side, so even one record redelivered a huge number of times
    # reaches the shuffle at most once per input task.
    d = d.dropDuplicates(["shard", "seq"])
    width = segment_ms or ordered.segment_width(raw.sparkSession, 60_000)
    d = d.withColumn(SEGMENT, ordered.time_segment("arrival_ts", width))
    return ordered.cluster_segments(d, [key] if key else [], SEGMENT)


def with_history(records: DataFrame, key: str | None = "drive_id") -> DataFrame:
    """Add the previous record (velocity, position) and the last moving record before each row."""
    v = F.col("velocity")
    specs = [
        ("_prev", "last", F.struct(v.alias("velocity"), F.col("gnss_x"), F.col("gnss_y"), F.col("arrival_ts"))),
        ("_run", "last", F.when(v != 0, F.struct(F.col("arrival_ts"), F.col("seq")))),
    ]
    return ordered.scan_earlier(records, [key] if key else [], ORDER, specs, SEGMENT)


def _not_nan(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def speed_changes(hist: DataFrame, delta: float = 10.0) -> DataFrame:
    d = F.col("velocity") - F.col("_prev.velocity")
    return hist.select(
        "drive_id", "shard", "seq", F.col("arrival_ts").alias("event_ts"), "gnss_x", "gnss_y",
        d.alias("delta"),
    ).where(_not_nan(F.col("delta")) & (F.abs("delta") >= delta)).withColumn(
        "event_type",
        F.when(F.col("delta") >= delta, F.lit("RAPID_ACCELERATION")).otherwise(F.lit("RAPID_DECELERATION")),
    )


def idle_events(hist: DataFrame, idle_ms: int = 10_000, extra: list[str] | None = None,
                key: str | None = "drive_id") -> DataFrame:
    """Idle events from zero-velocity rows.

    Returns ``drive_id, shard, seq, event_ts, anchor_ts`` and the ``extra``
    columns of the emitting record.
    """
    extra = extra or []
    rid = F.concat_ws("|", F.col(key).cast("string") if key else F.lit("*"),
                      F.coalesce(F.unix_micros(F.col("_run.arrival_ts")).cast("string"), F.lit("start")),
                      F.coalesce(F.col("_run.seq").cast("string"), F.lit("")))
    zeros = hist.where(F.col("velocity") == 0).select(
        rid.alias("run"), F.unix_millis("arrival_ts").alias("ms"), "seq", "shard", "drive_id", *extra)
    ship_package(hist.sparkSession)
    runs = zeros.repartition("run").sortWithinPartitions("run", "ms", "seq", "shard")
    schema = StructType(zeros.schema.fields + [StructField("anchor_ms", LongType())])
    hits = runs.mapInArrow(lambda batches: idle_hits(batches, idle_ms), schema)
    return hits.select("drive_id", "shard", "seq", F.timestamp_millis("ms").alias("event_ts"),
                       F.timestamp_millis("anchor_ms").alias("anchor_ts"), *extra)


def idle_hits(batches: Iterable[pa.RecordBatch], idle_ms: int) -> Iterator[pa.RecordBatch]:
    """The emitting rows of runs sorted by ``run`` and ``ms``, each with the anchor it is measured from.

    The first record of a run is its anchor; a record at least ``idle_ms``
    later emits and becomes the next anchor. Each step is a binary search.
    """
    run = anchor = None
    for batch in batches:
        if not batch.num_rows:
            continue
        ms = batch.column("ms").to_numpy()
        ends = pc.run_end_encode(batch.column("run"))
        rows, anchors = [], []
        start = 0
        for name, end in zip(ends.values.to_pylist(), ends.run_ends.to_pylist()):
            if name != run:
                run, anchor = name, int(ms[start])
                start += 1
            row = start + int(np.searchsorted(ms[start:end], anchor + idle_ms))
            while row < end:
                rows.append(row)
                anchors.append(anchor)
                anchor = int(ms[row])
                row += 1 + int(np.searchsorted(ms[row + 1:end], anchor + idle_ms))
            start = end
        hits = batch.take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays([*hits.columns, pa.array(anchors, pa.int64())],
                                         names=[*batch.schema.names, "anchor_ms"])


def per_record_events(hist: DataFrame, delta: float = 10.0, limit: float = 50.0) -> DataFrame:
    """Acceleration, deceleration, overspeed and invasion events, exploded per record."""
    v = F.col("velocity")
    d = v - F.col("_prev.velocity")
    codes = F.array_compact(F.array(
        F.when(_not_nan(d) & (d >= delta), F.lit("RAPID_ACCELERATION")),
        F.when(_not_nan(d) & (d <= -delta), F.lit("RAPID_DECELERATION")),
        F.when(_not_nan(v) & (v >= limit), F.lit("OVERSPEED")),
        F.when(F.col("has_invasion"), F.lit("INVASION")),
    ))
    return hist.select(
        "drive_id", "shard", "seq", F.col("arrival_ts").alias("event_ts"), "gnss_x", "gnss_y",
        F.explode(codes).alias("event_type"),
    )


def label_of(code: Column) -> Column:
    mapping = F.create_map(*[F.lit(x) for kv in EVENT_LABELS.items() for x in kv])
    return mapping[code]


def detect_driving_events(
    raw: DataFrame,
    user_id: int = 1,
    idle_ms: int = 10_000,
    delta: float = 10.0,
    limit: float = 50.0,
    segment_ms: int | None = None,
    key: str | None = "drive_id",
    time_col: str = "arrival_ts",
) -> DataFrame:
    """All driving events of raw telemetry envelopes, one row per event.

    State (previous velocity, idle anchor) is kept per ``key``; ``key=None``
    shares one state across all records, as a single-key stream would.
    ``time_col`` names the clock that orders records and stamps events (the
    envelope's arrival time by default, which replays identically).

    The decoded records are checkpointed inside the ordered scan (a slim table
    of a few numeric columns), so the payloads are parsed and shuffled a
    single time; the idle fold and the per-record events both start from it.
    """
    hist = with_history(decoded_records(raw, segment_ms, key, time_col), key)
    idle = idle_events(hist, idle_ms, extra=["gnss_x", "gnss_y"], key=key).select(
        "drive_id", "shard", "seq", "event_ts", "gnss_x", "gnss_y", F.lit("IDLE_ENGINE").alias("event_type"))
    rest = per_record_events(hist, delta, limit)
    events = idle.unionByName(rest)
    return events.select(
        "drive_id", "shard", "seq", "event_ts", "event_type",
        label_of(F.col("event_type")).alias("label"),
        F.lit(user_id).cast("long").alias("user_id"),
        "gnss_x", "gnss_y",
    )


def detect_idle(raw: DataFrame, idle_ms: int = 10_000, segment_ms: int | None = None) -> DataFrame:
    hist = with_history(decoded_records(raw, segment_ms))
    return idle_events(hist, idle_ms).select("drive_id", "shard", "seq", "event_ts", "anchor_ts")


def detect_speed_change(raw: DataFrame, delta: float = 10.0, segment_ms: int | None = None) -> DataFrame:
    d = decoded_records(raw, segment_ms)
    hist = ordered.scan_earlier(d, ["drive_id"], ORDER,
                                [("_prev", "last", F.struct(F.col("velocity").alias("velocity")))], SEGMENT)
    return speed_changes(hist, delta).select("drive_id", "shard", "seq", "event_ts", "event_type", "delta")


def detect_overspeed(raw: DataFrame, limit: float = 50.0) -> DataFrame:
    """Records at or above ``limit``; stateless, so only copies need a shuffle."""
    d = telemetry.decode_lenient(raw.select("shard", "seq", "arrival_ts", "payload"), fields=["velocity", "drive_id"])
    d = d.where(_not_nan(F.col("velocity")) & (F.col("velocity") >= limit))
    return d.dropDuplicates(["shard", "seq"]).select(
        "drive_id", "shard", "seq", F.col("arrival_ts").alias("event_ts"), "velocity")


def detect_invasion(raw: DataFrame) -> DataFrame:
    """Records whose ``invasion`` is a non-empty JSON array or object."""
    d = telemetry.decode_lenient(raw.select("shard", "seq", "arrival_ts", "payload"), fields=["drive_id", "has_invasion"])
    d = d.where(F.col("has_invasion"))
    return d.dropDuplicates(["shard", "seq"]).select("drive_id", "shard", "seq", F.col("arrival_ts").alias("event_ts"))


def event_counts(events: DataFrame) -> DataFrame:
    """Events per drive, event type and UTC hour of the event time."""
    hour = floor_time("event_ts", 3_600_000)
    return events.groupBy("drive_id", "event_type", hour.alias("hour")).agg(F.count(F.lit(1)).alias("events"))


def trip_summary(raw: DataFrame, segment_ms: int | None = None) -> DataFrame:
    """Per drive: records, first and last arrival, top speed, distance and event counts.

    Distance is the sum of straight-line steps between consecutive GNSS
    positions in arrival order. Both the per-drive aggregates and the event
    counts come from the same checkpointed history, and each reduces to one
    row per drive before they are joined.
    """
    hist = with_history(decoded_records(raw, segment_ms))
    step = F.sqrt((F.col("gnss_x") - F.col("_prev.gnss_x")) ** 2 + (F.col("gnss_y") - F.col("_prev.gnss_y")) ** 2)
    trips = hist.groupBy("drive_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
        F.max(F.when(~F.isnan("velocity"), F.col("velocity"))).alias("max_velocity"),
        F.coalesce(F.sum(step), F.lit(0.0)).alias("distance"),
    )
    idle = idle_events(hist).select("drive_id", F.lit("IDLE_ENGINE").alias("event_type"))
    rest = per_record_events(hist).select("drive_id", "event_type")
    counts = idle.unionByName(rest).groupBy("drive_id").agg(
        F.count_if(F.col("event_type") == "IDLE_ENGINE").alias("idle_events"),
        F.count_if(F.col("event_type").isin("RAPID_ACCELERATION", "RAPID_DECELERATION")).alias("rapid_events"),
        F.count_if(F.col("event_type") == "OVERSPEED").alias("overspeed_events"),
        F.count_if(F.col("event_type") == "INVASION").alias("invasion_events"),
    )
    out = trips.join(counts, "drive_id", "left")
    return out.select(
        "drive_id", "records", "first_arrival", "last_arrival", "max_velocity", "distance",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("idle_events", "rapid_events", "overspeed_events", "invasion_events")])


def idle_time(raw: DataFrame, segment_ms: int | None = None) -> DataFrame:
    """Seconds spent idling per drive and UTC hour.

    A record with zero velocity starts an idle interval that lasts until the
    drive's next record; an interval over several hours counts in each with its
    part, so no hour holds more than 3,600 seconds. Intervals come from the
    previous-record scan, so the work stays spread over segments even for a
    very busy drive.
    """
    hour_ms = 3_600_000
    hist = with_history(decoded_records(raw, segment_ms))
    idle = hist.where(F.col("_prev.velocity") == 0).select(
        "drive_id", F.unix_millis(F.col("_prev.arrival_ts")).alias("since"), F.unix_millis("arrival_ts").alias("until"))
    first, last = (F.floor(ms / hour_ms) for ms in (F.col("since"), F.greatest(F.col("since"), F.col("until") - 1)))
    parts = idle.withColumn("start", F.explode(F.transform(F.sequence(first, last), lambda hour: hour * hour_ms)))
    seconds = (F.least("until", F.col("start") + hour_ms) - F.greatest("since", "start")) / 1000.0
    return parts.groupBy("drive_id", F.timestamp_millis("start").alias("hour")).agg(
        F.sum(seconds).alias("idle_seconds"), F.count(F.lit(1)).alias("idle_intervals"))
