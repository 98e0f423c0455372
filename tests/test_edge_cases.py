"""Rules that only unusual input shows: clock changes, large ids, exact rounding, waiting rows, late starts. All rows are made up."""

import datetime as dt
import os
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quayside.functions.time import iso_utc_ms
from quayside.operators import ordered, vehicles, windows
from quayside.sources.streams import read_topic
from quayside.streaming.routing import split_to_folders


def test_latest_reads_what_arrives_after_the_first_start(spark, tmp_path):
    folder, out, saved = (str(tmp_path / x) for x in ("topic", "out", "state"))

    def add(value):
        spark.createDataFrame([(value, dt.datetime.now(dt.timezone.utc))], "value string, timestamp timestamp").write.mode("append").parquet(folder)

    def run():
        stream = read_topic(spark, "t", "latest", folder=folder, checkpoint=saved)
        stream.writeStream.format("parquet").option("checkpointLocation", saved).trigger(availableNow=True).start(out).awaitTermination()
        return sorted(r.value for r in spark.read.schema("value string").parquet(out).collect())

    add("before")
    assert run() == []
    add("after")
    assert run() == ["after"]
    add("later")
    assert run() == ["after", "later"]


def test_a_tag_without_output_fails(spark, tmp_path):
    source = str(tmp_path / "in")
    spark.createDataFrame([("a", 1), ("b", 2)], "tag string, n int").write.parquet(source)
    stream = spark.readStream.schema("tag string, n int").parquet(source)
    query = split_to_folders(stream, "tag", {"a": str(tmp_path / "a")}, str(tmp_path / "state"))
    with pytest.raises(Exception, match="no output for tag = 'b'"):
        query.awaitTermination()
    assert not os.path.exists(tmp_path / "a")


def test_partitions_follow_the_size_without_a_ceiling(spark, tmp_path):
    spark.range(1000).write.parquet(str(tmp_path / "t"))
    df = spark.read.parquet(str(tmp_path / "t"))
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    assert ordered.partitions_for(df, target_bytes=1) == size > 8 * 8


def test_a_checkpoint_is_sized_by_its_source(spark):
    source = spark.range(2 * 10**9)
    few = ordered.checkpoint_clustered(spark.range(10).repartition("id"), source=source)
    assert few.rdd.getNumPartitions() == ordered.partitions_for(source) > 100


def test_utc_text_when_clocks_go_back(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        first = 1793511000000
        got = spark.createDataFrame([(first,), (first + 3_600_000,), (-1,)], "ms long").select(iso_utc_ms(F.timestamp_millis("ms"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r[0] for r in got] == ["2026-11-01T05:30:00.000Z", "2026-11-01T06:30:00.000Z", "1969-12-31T23:59:59.999Z"]


def test_large_sums_divide_exactly(spark):
    big = 2**60 + 7
    events = spark.createDataFrame(
        [("v", {"rpm": big}, [], dt.datetime(2026, 5, 4)), ("v", {"rpm": -1}, [], dt.datetime(2026, 5, 4))],
        "vin string, sensor_data map<string,bigint>, warning_lights array<string>, arrival_ts timestamp")
    assert vehicles.sensor_averages(events).first().average_sensor_data == {"rpm": (big - 1) // 2}


def test_means_are_rounded_once(spark):
    rows = spark.range(20_001).select(F.when(F.col("id") < 9_999, "0.01").otherwise("0.00").cast("decimal(6,2)").alias("t"))
    assert rows.agg(windows.mean_half_up("t")).first()[0] == Decimal("0.00")
    few = spark.createDataFrame([(1, "0.01"), (1, "0.00"), (2, "-0.01"), (2, "0.00"), (3, None)], "k int, t string")
    got = few.withColumn("t", F.col("t").cast("decimal(6,2)")).groupBy("k").agg(windows.mean_half_up("t")).orderBy("k").collect()
    assert [r[1] for r in got] == [Decimal("0.01"), Decimal("-0.01"), None]


def test_driving_events_are_delivered_once_each(spark, sf001, tmp_path):
    import json

    from quayside.plans import telemetry as jobs

    folder = str(tmp_path / "run")
    events = jobs.deliver_driving_events(spark, sf001, folder).collect()
    messages = spark.read.parquet(f"{folder}/messages").collect()
    bodies = [json.loads(m.body) for m in messages]
    assert events and len({m.message_id for m in messages}) == len(messages) == len(events)
    assert sorted((b["shard"], b["seq"], b["event_type"]) for b in bodies) == sorted((e.shard, e.seq, e.event_type) for e in events)
    letters = spark.read.parquet(f"{folder}/dead_letters")
    assert letters.count() == jobs.telemetry_quarantine(spark, sf001).count() > 0


def test_idle_time_is_split_at_full_hours(spark):
    from quayside.operators import driving

    rows = [(0, 1, dt.datetime(2026, 5, 4, 0, 50), 0), (0, 2, dt.datetime(2026, 5, 4, 3, 0), 0), (0, 3, dt.datetime(2026, 5, 4, 3, 0, 5), 9)]
    raw = spark.createDataFrame(
        [(a, b, "1", t, f'{{"driveId": 1, "velocity": {v}}}') for a, b, t, v in rows],
        "shard int, seq long, partition_key string, arrival_ts timestamp, payload string")
    got = driving.idle_time(raw).orderBy("hour").collect()
    assert [(r.hour.hour, r.idle_seconds, r.idle_intervals) for r in got] == [(0, 600.0, 1), (1, 3600.0, 1), (2, 3600.0, 1), (3, 5.0, 1)]
