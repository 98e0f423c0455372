"""Jobs over the vehicle telemetry stream (``telemetry_records``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import collisions, driving, envelopes, payloads, telemetry
from quayside.session import new_run_dir
from quayside.sinks import delivery, files
from quayside.sources import streams
from quayside.sources.tables import read_table, stream_files, table_path
from quayside.streaming import runner


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "telemetry_records")


def deliver_driving_events(spark: SparkSession, base_dir: str, folder: str) -> DataFrame:
    """Detect driving events and deliver them under ``folder``; returns the events as landed.

    ``dead_letters`` holds the undecodable payloads, ``events`` the events, and
    ``messages`` one queue message per event: a JSON ``body`` and a ``message_id``
    that stays the same when the job is repeated.
    """
    raw = _raw(spark, base_dir)
    telemetry.quarantine(raw).write.parquet(f"{folder}/dead_letters")
    events = files.land_and_read(spark, driving.detect_driving_events(raw), f"{folder}/events")
    messages = events.select(
        delivery.message_id("shard", "seq", "event_type").alias("message_id"),
        payloads.to_json_text([F.col(name) for name in events.columns]).alias("body"))
    messages.write.parquet(f"{folder}/messages")
    return events


def driving_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Idle, acceleration, deceleration, overspeed and lane-departure events per drive, delivered as queue messages."""
    return deliver_driving_events(spark, base_dir, new_run_dir(spark, "driving_events"))


def driving_event_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fleet safety report: events per drive, event type and hour."""
    return driving.event_counts(driving.detect_driving_events(_raw(spark, base_dir)))


def idle_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Engine-idling events per drive: zero velocity held ten seconds past the last anchor."""
    return driving.detect_idle(_raw(spark, base_dir))


def speed_change_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rapid acceleration and deceleration: a change of 10 km/h or more from the previous record."""
    return driving.detect_speed_change(_raw(spark, base_dir))


def overspeed_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Telemetry records at or above 50 km/h."""
    return driving.detect_overspeed(_raw(spark, base_dir))


def lane_departure_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Telemetry records reporting a lane invasion (a non-empty JSON array or object)."""
    return driving.detect_invasion(_raw(spark, base_dir))


def drive_trip_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trip report per drive: records, time span, top speed, distance and driving-event counts."""
    return driving.trip_summary(_raw(spark, base_dir))


def idle_time_by_drive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fuel-waste report: seconds spent idling per drive and hour."""
    return driving.idle_time(_raw(spark, base_dir))


def quarantine_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Producer health: share of undecodable telemetry payloads per hour and shard."""
    return telemetry.quarantine_rates(_raw(spark, base_dir))


def telemetry_decode_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every payload decoded; an undecodable payload fails the job."""
    return telemetry.decode_strict(_raw(spark, base_dir))


def telemetry_decode_lenient(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decodable payloads; the undecodable ones are written to a dead-letter folder first.

    The dead letters are the (few) rows that fail the object check, written
    once under a fresh folder of the run; the decoded rows are returned lazily.
    """
    raw = _raw(spark, base_dir)
    telemetry.quarantine(raw).write.parquet(new_run_dir(spark, "telemetry_dead_letters"))
    return telemetry.decode_lenient(
        raw, fields=["velocity", "drive_id", "gnss_x", "gnss_y", "front_object", "invasion"])


def telemetry_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Undecodable telemetry records, written to a dead-letter table and read back from it."""
    return files.land_and_read(spark, telemetry.quarantine(_raw(spark, base_dir)), new_run_dir(spark, "dead_letters"))


def envelope_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Telemetry envelopes with redelivered copies removed."""
    return envelopes.dedup_records(_raw(spark, base_dir)).select("seq", "shard", "partition_key", "arrival_ts", "payload")


#: Default start of the positioned scan: 2026-05-04 01:00:00 UTC.
DEFAULT_SCAN_START = dt.datetime(2026, 5, 4, 1, 0, 0, tzinfo=dt.timezone.utc)


def stream_scan_from_position(spark: SparkSession, base_dir: str, start: str = "AT_TIMESTAMP",
                              at: dt.datetime | None = DEFAULT_SCAN_START) -> DataFrame:
    """Telemetry envelopes from a start position: oldest, latest, or a timestamp."""
    return streams.from_position(_raw(spark, base_dir), start, at).select(
        "seq", "shard", "partition_key", "arrival_ts", "payload")


def relay(spark: SparkSession, source: str, sink: str, checkpoint: str) -> None:
    """Copy envelope payloads from one stream folder to another, unchanged, with a checkpoint."""
    src = stream_files(spark, source).select("payload")
    runner.run_to_end(runner.start_to_files(src, sink, checkpoint, fmt="parquet"))


def stream_relay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw telemetry payloads relayed to another stream; returns the sink's records."""
    run = new_run_dir(spark, "stream_relay")
    relay(spark, table_path(base_dir, "telemetry_records"), f"{run}/sink", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/sink").select("payload")


def collision_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every collision with the ten seconds of its drive before it."""
    return collisions.collision_reports(_raw(spark, base_dir))
