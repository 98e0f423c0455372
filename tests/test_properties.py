"""Properties over generated inputs: the distributed forms equal plain sequential loops."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayside.operators import driving, routing, windows
from quayside.sinks import tables

T0 = dt.datetime(2026, 5, 4)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _loop_idle(records, idle_ms=10_000):
    """Plain loop over one drive's (ms, velocity) records in order."""
    anchor, out = None, []
    for i, (ms, v) in enumerate(records):
        if v == 0:
            if anchor is None:
                anchor = ms
            elif ms - anchor >= idle_ms:
                out.append(i)
                anchor = ms
        else:
            anchor = None
    return out


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 6000), st.sampled_from([0, 0, 0, 5, 30])), min_size=1, max_size=60),
       st.sampled_from([1_000, 7_000, 60_000]))
def test_idle_equals_plain_loop(spark, steps, segment_ms):
    ms, records = 0, []
    for gap, v in steps:
        ms += gap
        records.append((ms, v))
    rows = [(i, 0, "d", T0 + dt.timedelta(milliseconds=m), '{"driveId": 1, "velocity": %d}' % v)
            for i, (m, v) in enumerate(records)]
    df = spark.createDataFrame(rows, "seq long, shard int, partition_key string, arrival_ts timestamp, payload string")
    out = driving.detect_idle(df, segment_ms=segment_ms).collect()
    assert sorted(r.seq for r in out) == _loop_idle(records)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["r1", "r2"]), st.integers(0, 3), st.floats(-5, 40), st.integers(0, 300)),
                min_size=1, max_size=40))
def test_merge_over_any_split_equals_whole(spark, samples):
    rows = [(room, sensor, t, T0 + dt.timedelta(seconds=s)) for room, sensor, t, s in samples]
    df = spark.createDataFrame(rows, "room string, sensor_id int, temperature double, measurement_time timestamp")
    w = windows.assign_windows(df, "measurement_time", "60 seconds")
    whole = {(r.room, r.window_start): r for r in windows.summarize(w, ["room", "window_start"]).collect()}
    parts = windows.summarize(w, ["room", "window_start", "sensor_id"])
    merged = {(r.room, r.window_start): r for r in windows.merge_summaries(parts, ["room", "window_start"]).collect()}
    assert set(whole) == set(merged)
    for k, a in whole.items():
        b = merged[k]
        assert abs(a.temperature - b.temperature) <= 1e-9 * max(1.0, abs(a.temperature))
        assert a.sample_count == b.sample_count and a.last_sample_time == b.last_sample_time


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.sampled_from(["Poison", "poison", " Poison", "Hello World", ""])),
                min_size=1, max_size=30))
def test_routing_partitions_the_input(spark, messages):
    df = spark.createDataFrame([(i, m) for i, m in enumerate(messages)], "id long, message string")
    main, dead = routing.split(routing.validate(df))
    ids_main = {r.id for r in main.collect()}
    ids_dead = {r.id for r in dead.collect()}
    assert not ids_main & ids_dead and ids_main | ids_dead == set(range(len(messages)))
    assert ids_dead == {i for i, m in enumerate(messages) if m == "Poison"}


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["KXM", "QVRA", "Z"]), st.integers(0, 100)), min_size=1, max_size=20),
       st.integers(0, 19))
def test_upsert_is_idempotent(spark, tmp_path_factory, records, replay_from):
    path = str(tmp_path_factory.mktemp("upsert"))
    df = spark.createDataFrame([(s, p, i) for i, (s, p) in enumerate(records)], "symbol string, price int, _seq long")
    tables.write_table(df, path, ["symbol"], mode="upsert", keys=["symbol"], order_by=["_seq"])
    first = sorted(map(tuple, spark.read.parquet(path).select("symbol", "price").collect()))
    tables.write_table(df.where(F.col("_seq") >= replay_from), path, ["symbol"], mode="upsert", keys=["symbol"],
                       order_by=["_seq"])
    again = sorted(map(tuple, spark.read.parquet(path).select("symbol", "price").collect()))
    last = {}
    for s, p in records:
        last[s] = p
    assert first == again == sorted(last.items())
