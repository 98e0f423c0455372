"""Collisions in vehicle telemetry and what the drive recorded just before them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.time import duration_ms
from quayside.operators import ordered, telemetry

_FIELDS = ["velocity", "brake", "drive_id", "gnss_x", "gnss_y"]


def collision_reports(df: DataFrame, look_back: str = "10 seconds") -> DataFrame:
    """One row per collision, with the number of records in the run-up and their highest velocity and brake.

    A collision is a record whose ``collision`` field is an object with members.
    The run-up is the drive's earlier records (by arrival, ``seq`` and ``shard``)
    that arrived at most ``look_back`` before it. Drives are cut into segments as
    long as that, which keeps a busy drive spread over tasks; collisions, which
    are few, are copied to the segment before theirs.
    """
    width_us = duration_ms(look_back) * 1000
    d = telemetry.with_variant(df, fields=_FIELDS)
    collision = F.col("_payload_fields")["collision"]
    hit = F.coalesce(F.size(F.try_variant_get(collision, "$", "map<string,variant>")) > 0, F.lit(False))
    records = d.where(telemetry.decodable(d)).select(
        "shard", "seq", "arrival_ts", *telemetry.telemetry_columns(_FIELDS), hit.alias("hit"),
        F.when(hit, F.try_variant_get(collision, "$.other_actor", "string")).alias("other_actor"),
        F.when(hit, F.try_variant_get(collision, "$.intensity", "double")).alias("intensity"),
        F.floor(F.unix_micros("arrival_ts") / width_us).alias("segment")).dropDuplicates(["shard", "seq"])
    records = ordered.checkpoint_clustered(ordered.cluster_segments(records, ["drive_id"], "segment"), source=df)

    place = F.struct("arrival_ts", "seq", "shard")
    report = ["shard", "seq", "drive_id", "arrival_ts", "other_actor", "intensity", "velocity", "gnss_x", "gnss_y"]
    hits = records.where("hit").select(
        F.struct(*report).alias("at"), place.alias("end"), "drive_id", F.explode(F.array("segment", F.col("segment") - 1)).alias("segment"))
    earlier = records.select("drive_id", "segment", place.alias("place"), F.col("velocity").alias("v"), F.col("brake").alias("b"))
    in_reach = (F.col("place") < F.col("end")) & (
        F.unix_micros("place.arrival_ts") >= F.unix_micros("end.arrival_ts") - width_us)
    same = [hits[name] == earlier[name] for name in ("drive_id", "segment")]
    # The records look small to the optimizer, which would send all of them to every task.
    found = hits.join(earlier.hint("merge"), [*same, in_reach], "left")
    return found.groupBy("at").agg(
        F.count("place").alias("records_before"), F.max("v").alias("max_velocity"), F.max("b").alias("max_brake")).select(
        "at.*", "records_before", "max_velocity", "max_brake").withColumnRenamed("arrival_ts", "event_ts")
