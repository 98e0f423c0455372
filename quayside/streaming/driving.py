"""Driving-event detection on a stream, with per-drive state across micro-batches.

The batch form (:mod:`quayside.operators.driving`) sees all of a drive's
records at once. On a stream each micro-batch brings a few more, so the
detector keeps, per drive, the last velocity and the idle anchor in Spark's
state store (``applyInPandasWithState``). Records of a drive within a batch
are sorted by ``(arrival_ts, seq)``; across batches arrival order rules.
State is checkpointed with the query, so a restarted query resumes with the
same anchors and emits no event twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import (BooleanType, DoubleType, LongType, StringType, StructField, StructType,
                               TimestampType, IntegerType)

from quayside.operators import telemetry
from quayside.operators.driving import EVENT_LABELS
from quayside.session import ship_package

EVENT_SCHEMA = StructType([
    StructField("drive_id", LongType()),
    StructField("shard", IntegerType()),
    StructField("seq", LongType()),
    StructField("event_ts", TimestampType()),
    StructField("event_type", StringType()),
    StructField("label", StringType()),
    StructField("user_id", LongType()),
    StructField("gnss_x", DoubleType()),
    StructField("gnss_y", DoubleType()),
])

STATE_SCHEMA = StructType([
    StructField("has_last", BooleanType()),
    StructField("last_velocity", DoubleType()),
    StructField("anchor_ms", LongType()),
])


def detect_in_order(rows: pd.DataFrame, has_last: bool, last_velocity: float, anchor_ms: int | None,
                    idle_ms: int, delta: float, limit: float) -> tuple[list[tuple], tuple]:
    """Events of one drive's records, already sorted, given the carried state.

    Returns the events as ``(row index, event type)`` and the new state.
    """
    vel = rows["velocity"].to_numpy(dtype=float)
    ms = rows["_ms"].to_numpy(dtype=np.int64)
    inv = rows["has_invasion"].to_numpy(dtype=bool)
    prev = np.concatenate([[last_velocity if has_last else np.nan], vel[:-1]])
    change = vel - prev
    events: list[tuple] = []
    anchor = anchor_ms
    for i in range(len(vel)):
        v = vel[i]
        if v == 0:
            if anchor is None:
                anchor = int(ms[i])
            elif ms[i] - anchor >= idle_ms:
                events.append((i, "IDLE_ENGINE"))
                anchor = int(ms[i])
        else:
            anchor = None
        d = change[i]
        if not np.isnan(d):
            if d >= delta:
                events.append((i, "RAPID_ACCELERATION"))
            elif d <= -delta:
                events.append((i, "RAPID_DECELERATION"))
        if not np.isnan(v) and v >= limit:
            events.append((i, "OVERSPEED"))
        if inv[i]:
            events.append((i, "INVASION"))
    state = (True, float(vel[-1]), anchor) if len(vel) else (has_last, last_velocity, anchor_ms)
    return events, state


def _detector(user_id: int, idle_ms: int, delta: float, limit: float):
    def run(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(frames), ignore_index=True).sort_values(["_ms", "seq"], kind="stable")
        rows = rows.reset_index(drop=True)
        if state.exists:
            has_last, last_velocity, anchor_ms = state.get
        else:
            has_last, last_velocity, anchor_ms = False, float("nan"), None
        anchor_ms = None if anchor_ms is None or pd.isna(anchor_ms) else int(anchor_ms)
        events, new_state = detect_in_order(rows, bool(has_last), last_velocity, anchor_ms, idle_ms, delta, limit)
        state.update(new_state)
        if not events:
            return
        idx = [i for i, _ in events]
        picked = rows.iloc[idx]
        types = [t for _, t in events]
        yield pd.DataFrame({
            "drive_id": picked["drive_id"].to_numpy(),
            "shard": picked["shard"].to_numpy(),
            "seq": picked["seq"].to_numpy(),
            "event_ts": picked["arrival_ts"].to_numpy(),
            "event_type": types,
            "label": [EVENT_LABELS[t] for t in types],
            "user_id": user_id,
            "gnss_x": picked["gnss_x"].to_numpy(),
            "gnss_y": picked["gnss_y"].to_numpy(),
        })

    return run


def detect_driving_events_stream(raw: DataFrame, user_id: int = 1, idle_ms: int = 10_000, delta: float = 10.0,
                                 limit: float = 50.0, dedup_within: str = "10 minutes") -> DataFrame:
    """Driving events of a stream of telemetry envelopes (append mode).

    Redelivered copies are dropped within ``dedup_within`` of arrival time.
    """
    from pyspark.sql import functions as F

    ship_package(raw.sparkSession)
    d = telemetry.decode_lenient(raw.select("shard", "seq", "arrival_ts", "payload"),
                                 fields=["velocity", "drive_id", "gnss_x", "gnss_y", "has_invasion"])
    d = d.withWatermark("arrival_ts", dedup_within).dropDuplicatesWithinWatermark(["shard", "seq"])
    d = d.withColumn("_ms", F.unix_millis("arrival_ts"))
    return d.groupBy("drive_id").applyInPandasWithState(
        _detector(user_id, idle_ms, delta, limit), EVENT_SCHEMA, STATE_SCHEMA, "append",
        GroupStateTimeout.NoTimeout)


def run_driving_event_service(raw: DataFrame, checkpoint: str, quarantine_path: str,
                              client_factory, batch_size: int = 10, available_now: bool = True,
                              every: str = "10 seconds", user_id: int = 1):
    """The streaming driving-event service: quarantine, detect, and deliver one message per event.

    Two queries share the source: one lands undecodable envelopes in the
    quarantine folder, the other keeps per-drive state and sends every event
    as one queue message (JSON body, stable message id from shard, seq and
    event type) through ``client_factory`` in each micro-batch. Both resume
    from their checkpoints, so a restart neither loses nor repeats events:
    a replayed batch re-sends the same ids, which the queue de-duplicates.
    Returns the two started queries.
    """
    from pyspark.sql import functions as F

    from quayside.sinks import delivery
    from quayside.streaming import runner

    d = telemetry.with_variant(raw.select("shard", "seq", "arrival_ts", "payload"))
    bad = d.where(~telemetry.decodable(d)).select("shard", "seq", "arrival_ts", "payload")
    quarantine = runner.start_to_files(bad, quarantine_path, f"{checkpoint.rstrip('/')}/quarantine",
                                       available_now=available_now, every=every)
    events = detect_driving_events_stream(raw, user_id=user_id)
    body = F.to_json(F.struct("drive_id", "shard", "seq", "event_ts", "event_type", "label", "user_id",
                              "gnss_x", "gnss_y"), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
                                                    "timeZone": "UTC"})

    def send(batch: DataFrame, batch_id: int) -> None:
        msgs = batch.select(delivery.message_id("shard", "seq", "event_type").alias("message_id"),
                            body.alias("body"))
        delivery.deliver(msgs, "body", client_factory, batch_size).write.format("noop").mode("overwrite").save()

    sender = runner.start_foreach_batch(events, send, f"{checkpoint.rstrip('/')}/events",
                                        available_now=available_now, every=every)
    return quarantine, sender
