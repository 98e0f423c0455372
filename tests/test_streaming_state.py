"""Streams that remember: chained windows, partitions that ripen, series in order. All rows are made up for the tests."""

import os
import random
import tempfile
import time

from pyspark.sql import functions as F

from quayside.operators import metrics, vehicles
from quayside.streaming import aggregates, files, runner, series
from tests.test_streaming import _stream, _write_in_arrival_order

START = 1_777_852_800


def _run_twice(spark, df, order, make):
    """Output of a query that is stopped after half of the input and started again."""
    work = tempfile.mkdtemp(prefix="stream-")
    src, out, ckpt = (os.path.join(work, name) for name in ("src", "out", "ckpt"))
    middle = df.agg(F.percentile_approx(F.unix_micros(order[0]), 0.5)).first()[0]
    for late in (False, True):
        _write_in_arrival_order(df.where((F.unix_micros(order[0]) > middle) == F.lit(late)), src, 2, order)
        runner.run_to_end(runner.start_to_files(make(_stream(spark, src)), out, ckpt))
    return spark.read.parquet(out)


def test_vehicle_averages_on_a_stream_equal_the_batch(spark):
    rng = random.Random(1)
    rows = [(f"v{rng.randrange(3)}", START + k / 4, {rng.choice("ab"): rng.randrange(50)} if k % 5 else None,
             [rng.choice(["x", "y", None])] if k % 3 else None) for k in range(400)]
    events = spark.createDataFrame(rows, "vin string, at double, sensor_data map<string,bigint>, warning_lights array<string>")
    events = events.withColumn("arrival_ts", F.timestamp_micros((F.col("at") * 1_000_000).cast("long")))
    rank = lambda df: sorted((r.vin, r.window_start, r.events, sorted(r.average_sensor_data.items()), r.distinct_warnings) for r in df.collect())
    got = rank(_run_twice(spark, events, ("arrival_ts", "vin"), aggregates.sensor_averages_stream))
    closed = F.col("window_end") <= F.timestamp_seconds(F.lit(START + 80))
    assert [r for r in got if r[1].timestamp() < START + 80] == rank(vehicles.sensor_averages(events).where(closed))
    assert len(got) >= 24


def test_null_is_no_warning_light(spark):
    events = spark.createDataFrame([("v", ["a", None, "a"], None)], "vin string, warning_lights array<string>, sensor_data map<string,bigint>")
    got = vehicles.sensor_averages(events.withColumn("arrival_ts", F.timestamp_seconds(F.lit(START)))).first()
    assert (got.events, got.distinct_warnings) == (1, 1)


def test_alarms_on_a_stream_equal_the_batch(spark):
    rng = random.Random(2)
    rows = [("app", START + 60 * k + s, rng.choice([95.0, 95.0, 95.0, 10.0, None])) for k in range(90) for s in (5, 35) if k % 17]
    samples = spark.createDataFrame(rows, "application string, at long, value double").withColumn("ts", F.timestamp_seconds("at"))
    periods = metrics.metric_rollup(samples, ["application"])
    want = metrics.threshold_alarms(periods, high=50, low=50, m=3, n=4).where(F.unix_seconds("period_start") < START + 60 * 80)
    got = _run_twice(spark, samples, ("ts",), lambda s: aggregates.threshold_alarms_stream(s, high=50, low=50, m=3, n=4))
    rank = lambda df: sorted(tuple(r) for r in df.select("application", "period_start", "alarm", "breaches").collect())
    assert rank(got.where(F.unix_seconds("period_start") < START + 60 * 80)) == rank(want) != []


def test_partitions_are_marked_once_and_not_too_early(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    out, given = os.path.join(work, "out"), []
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id int, part string")
    rows.write.partitionBy("part").parquet(out)
    schema = spark.read.parquet(out).schema

    def start(delay):
        landed = spark.readStream.schema(schema).parquet(out)
        return files.commit_partitions(landed, out, os.path.join(work, "ckpt"), "part", delay, every="1 second")

    marker = {p: os.path.join(out, f"part={p}", "_SUCCESS") for p in "abc"}
    query = start("20 seconds")
    began = time.time()
    while not query.recentProgress and time.time() - began < 60:
        time.sleep(0.2)
    query.stop()
    assert not any(map(os.path.exists, marker.values()))
    spark.createDataFrame([(3, "a"), (4, "c")], "id int, part string").write.mode("append").partitionBy("part").parquet(out)
    query = start("20 seconds")
    while not all(map(os.path.exists, marker.values())) and time.time() - began < 120:
        time.sleep(0.5)
    given = {p: os.path.getmtime(path) for p, path in marker.items()}
    assert time.time() - began >= 20
    time.sleep(4)
    query.stop()
    assert given == {p: os.path.getmtime(path) for p, path in marker.items()}


class _Store:
    """Keeps what it is sent in a folder."""

    folder = None

    def __init__(self, folder):
        self.folder = folder

    def send(self, bodies):
        with open(os.path.join(self.folder, f"{time.time_ns()}-{os.getpid()}"), "w", encoding="utf-8") as fh:
            fh.write("\n".join(bodies))

    def close(self):
        pass


def test_series_stay_in_order_across_restarts(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    src, out, sent = (os.path.join(work, name) for name in ("src", "out", "sent"))
    os.makedirs(sent)
    batches = [[("a", 5), ("a", 3), ("b", 9)], [("a", 4), ("a", 5), ("a", 7)], [("b", 8), ("b", 10), ("a", 6)]]
    for batch in batches:
        df = spark.createDataFrame([(s, t, float(t)) for s, t in batch], "sensor string, ts_ms long, value double")
        df.select(F.lit("temperature").alias("metric"), F.create_map(F.lit("sensor"), "sensor").alias("labels"), "ts_ms", "value").coalesce(
            1).write.mode("append").parquet(src)
        runner.run_to_end(series.run_series_service(_stream(spark, src), lambda: _Store(sent), out, os.path.join(work, "ckpt")))
    receipts = spark.read.parquet(f"{out}/receipts")
    late = sorted((r.labels["sensor"], r.ts_ms) for r in receipts.where("status = 'DISCARDED'").collect())
    assert late == [("a", 4), ("a", 6), ("b", 8)] and receipts.count() == 9
    assert sum(len(open(os.path.join(sent, name), encoding="utf-8").read().splitlines()) for name in os.listdir(sent)) == 6
