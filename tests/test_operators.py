"""Operator rules on small made-up rows, including awkward ones."""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from quayside.functions.text import two_decimals_half_up
from quayside.operators import metrics, routing, versioned, vehicles, windows
from quayside.sinks import tables
from quayside.sources import streams

T0 = dt.datetime(2026, 5, 4, 0, 0, 0)


def ts(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_validate_is_exact_and_null_safe(spark):
    df = spark.createDataFrame([("Poison",), ("poison",), (" Poison",), (None,)], "message string")
    got = [r.outcome for r in routing.validate(df).collect()]
    assert got == ["ERROR", "SUCCESS", "SUCCESS", "SUCCESS"]
    main, dead = routing.split(routing.validate(df))
    assert main.count() == 3 and dead.count() == 1 and "outcome" not in dead.columns


def test_speed_limit_is_strict_and_skips_nan(spark):
    df = spark.createDataFrame([(106.0,), (106.01,), (float("nan"),), (None,)], "speed double")
    assert [r.speed for r in routing.above_limit(df).collect()] == [106.01]


def test_merge_summaries_known_vectors(spark):
    parts = spark.createDataFrame(
        [("r", 20.0, 10, ts(0.1)), ("r", 40.0, 20, ts(0.2))],
        "room string, temperature double, sample_count long, last_sample_time timestamp")
    out = windows.merge_summaries(parts, ["room"]).collect()[0]
    assert math.isclose(out.temperature, 1000 / 30) and out.sample_count == 30 and out.last_sample_time == ts(0.2)
    parts = spark.createDataFrame(
        [("r", 20.0, 10, ts(0.1)), ("r", 10.0, 1, ts(0.05))],
        "room string, temperature double, sample_count long, last_sample_time timestamp")
    out = windows.merge_summaries(parts, ["room"]).collect()[0]
    assert math.isclose(out.temperature, 210 / 11) and out.sample_count == 11 and out.last_sample_time == ts(0.1)


def test_sliding_window_count(spark):
    df = spark.createDataFrame([(ts(30),)], "t timestamp")
    starts = sorted(r.window_start for r in windows.assign_windows(df, "t", "30 seconds", "5 seconds").collect())
    assert [(s - T0).total_seconds() for s in starts] == [5, 10, 15, 20, 25, 30]


def test_min_price_nan_and_null(spark):
    rows = [(0, 0, ts(1), ts(1), "A", float("nan")), (0, 1, ts(2), ts(2), "A", 3.0),
            (0, 2, ts(3), ts(31), "B", float("nan")), (0, 3, ts(4), ts(32), "C", None)]
    df = spark.createDataFrame(rows, "shard int, seq long, arrival_ts timestamp, event_time timestamp, "
                                     "ticker string, price double")
    got = {r.ticker: r.min_price for r in windows.min_price(df, "event_time", "30 seconds").collect()}
    assert got["A"] == 3.0 and math.isnan(got["B"]) and got["C"] is None


def test_late_rows_are_dropped_by_watermark(spark):
    # Arrival order: event times 100 s, then 50 s (late: window [30, 60) ended before 100 - 10).
    rows = [(0, 0, ts(100), ts(100), "A", 1.0), (0, 1, ts(101), ts(50), "A", 0.5)]
    df = spark.createDataFrame(rows, "shard int, seq long, arrival_ts timestamp, event_time timestamp, "
                                     "ticker string, price double")
    late = windows.late_rows(df, "event_time", "30 seconds", "10 seconds").collect()
    assert [r.seq for r in late] == [1]
    assert windows.min_price(df, "event_time", "30 seconds", delay="10 seconds").count() == 1


def test_text_format_half_up(spark):
    df = spark.createDataFrame([(2.675,), (0.125,), (12.345,), (float("nan"),), (None,)], "p double")
    assert [r.s for r in df.select(two_decimals_half_up(F.col("p")).alias("s")).collect()] == [
        "2.68", "0.13", "12.35", "NaN", "null"]


def test_vehicle_averages_example(spark):
    rows = [(1, "V1", {"speed": 10, "rpm": 5}, ["a", "b"], ts(1)), (2, "V1", {"speed": 21}, ["b"], ts(2)),
            (3, "V2", None, None, ts(3))]
    df = spark.createDataFrame(rows, "event_id long, vin string, sensor_data map<string,bigint>, "
                                     "warning_lights array<string>, arrival_ts timestamp")
    out = {r.vin: r for r in vehicles.sensor_averages(df).collect()}
    assert out["V1"].average_sensor_data == {"speed": 15, "rpm": 2} and out["V1"].distinct_warnings == 2
    assert out["V1"].events == 2
    assert out["V2"].average_sensor_data == {} and out["V2"].distinct_warnings == 0


def test_capacity_rules(spark):
    rows = [("a", "RUNNING", 3, 1, "SCALE_OUT"), ("b", "RUNNING", 6, 1, "SCALE_OUT"),
            ("c", "RUNNING", 12, 1, "SCALE_OUT"), ("d", "RUNNING", 5, 1, "SCALE_IN"),
            ("e", "RUNNING", 1, 1, "SCALE_IN"), ("f", "READY", 3, 1, "SCALE_OUT"), ("g", "RUNNING", 3, 2, "SCALE_OUT")]
    df = spark.createDataFrame(rows, "application string, status string, parallelism int, "
                                     "parallelism_per_kpu int, alarm string")
    got = {r.application: (r.capacity, r.new_capacity, r.new_parallelism)
           for r in metrics.recommend_capacity(df).collect()}
    assert got == {"a": (3, 6, 6), "b": (6, 10, 10), "c": (12, 12, 12), "d": (5, 2, 2), "e": (1, 1, 1),
                   "f": (3, 3, 3), "g": (2, 4, 8)}
    added = {r.application: r.new_capacity for r in metrics.recommend_capacity(df, 3, 4, additive=True).collect()}
    assert added == {"a": 6, "b": 9, "c": 12, "d": 1, "e": 1, "f": 3, "g": 5}


def test_alarm_needs_five_consecutive_periods(spark):
    high = [("a", ts(60 * i), 90.0) for i in range(5)]
    gap = [("b", ts(60 * i), 90.0) for i in (0, 1, 2, 3, 5)]
    low = [("c", ts(60 * i), 20.0) for i in range(5)]
    df = spark.createDataFrame(high + gap + low, "application string, period_start timestamp, avg_value double")
    got = sorted((r.application, r.alarm) for r in metrics.threshold_alarms(df).collect())
    assert got == [("a", "SCALE_OUT"), ("c", "SCALE_IN")]


def test_upsert_keeps_latest_and_replay_changes_nothing(spark, tmp_path):
    rows = [("KXM", 1, 1), ("QVRA", 2, 2), ("KXM", 3, 3)]
    df = spark.createDataFrame(rows, "symbol string, price int, _seq long")
    path = str(tmp_path / "t")
    tables.write_table(df, path, ["symbol"], mode="upsert", keys=["symbol"], order_by=["_seq"])
    tables.write_table(df.where("_seq = 1"), path, ["symbol"], mode="upsert", keys=["symbol"], order_by=["_seq"])
    got = sorted((r.symbol, r.price) for r in spark.read.parquet(path).collect())
    assert got == [("KXM", 3), ("QVRA", 2)]
    with pytest.raises(ValueError):
        tables.write_table(df, path, ["symbol"], mode="merge")


def test_append_skips_stored_ids(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id long, symbol string")
    path = str(tmp_path / "t")
    tables.write_table(df, path, ["symbol"], mode="append", id_cols=["id"])
    tables.write_table(df, path, ["symbol"], mode="append", id_cols=["id"])
    assert spark.read.parquet(path).count() == 2


def test_registry_registers_once(spark):
    reg = spark.createDataFrame([(1, "s", 1, '{"type": "record", "name": "R", "fields": []}', ts(0))],
                                "schema_id int, subject string, version int, definition string, registered_at timestamp")
    definition = '{"type": "record", "name": "X", "fields": [{"name": "a", "type": "int"}]}'
    sid, added = versioned.register_schema(spark, reg, "out", definition)
    assert sid == 2 and added.count() == 1
    sid2, added2 = versioned.register_schema(spark, reg.unionByName(added), "out", definition)
    assert sid2 == 2 and added2.count() == 0


def test_start_positions(spark):
    df = spark.createDataFrame([(ts(0),), (ts(10),)], "arrival_ts timestamp")
    assert streams.from_position(df, "TRIM_HORIZON").count() == 2
    assert streams.from_position(df, "LATEST", now=dt.datetime(2030, 1, 1)).count() == 0
    assert streams.from_position(df, "AT_TIMESTAMP", ts(5)).count() == 1
    with pytest.raises(ValueError):
        streams.from_position(df, "AT_TIMESTAMP")
    with pytest.raises(ValueError):
        streams.from_position(df, "EARLIEST")


def test_collision_reports_do_not_send_all_records_to_every_task(spark, tmp_path):
    from quayside.operators import collisions

    rows = [(0, 1, ts(0), '{"driveId": 7, "velocity": 30, "Brake": 0.5}'), (0, 2, ts(10), '{"driveId": 7, "velocity": 20, "collision": {"other_actor": "wall"}}'),
            (0, 3, ts(11), '{"driveId": 8, "collision": {"intensity": 2}}')]
    # Only rows from files have a size that the optimizer knows and could take for small.
    spark.createDataFrame(rows, "shard int, seq long, arrival_ts timestamp, payload string").write.parquet(str(tmp_path / "t"))
    out = collisions.collision_reports(spark.read.parquet(str(tmp_path / "t")))
    assert "Broadcast" not in out._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.seq, r.other_actor, r.intensity, r.records_before, r.max_velocity, r.max_brake) for r in out.collect()) == [
        (2, "wall", None, 1, 30.0, 0.5), (3, None, 2.0, 0, None, None)]


def test_alarm_thresholds_are_strict_high_and_inclusive_low(spark):
    rows = [("a", ts(60 * i), 80.0) for i in range(5)] + [("b", ts(60 * i), 20.0) for i in range(5)]
    df = spark.createDataFrame(rows, "application string, period_start timestamp, avg_value double")
    assert sorted((r.application, r.alarm) for r in metrics.threshold_alarms(df).collect()) == [("b", "SCALE_IN")]


def test_vehicle_window_stamp_is_last_millisecond(spark):
    df = spark.createDataFrame([(1, "V1", {"speed": 10}, ["a"], dt.datetime(1970, 1, 1, 0, 0, 5))],
                               "event_id long, vin string, sensor_data map<string,bigint>, "
                               "warning_lights array<string>, arrival_ts timestamp")
    out = vehicles.sensor_averages(df).select((F.unix_millis("window_end") - 1).alias("ms")).collect()
    assert out[0].ms == 9999


def test_keyless_scan_over_many_coarse_groups(spark, monkeypatch):
    from quayside.operators import ordered

    monkeypatch.setattr(ordered, "COARSE_SEGMENTS", 3)
    rows = [(i, ts(i * 0.9), float((i * 37) % 101)) for i in range(120)]
    df = spark.createDataFrame(rows, "seq long, arrival_ts timestamp, v double")
    d = df.withColumn("_b", ordered.time_segment("arrival_ts", 2000))
    specs = [("mx", "max", F.col("v")), ("sm", "sum", F.lit(1).cast("long")),
             ("ls", "last", F.when(F.col("seq") % 7 == 0, F.col("seq")))]
    up = {r.seq: r for r in ordered.scan_earlier(d, [], ["arrival_ts", "seq"], specs, "_b").collect()}
    down = {r.seq: r for r in ordered.scan_earlier(d, [], ["arrival_ts", "seq"], specs, "_b", descending=True).collect()}
    for i in range(120):
        before, after = rows[:i], rows[i + 1:]
        assert up[i].mx == (max(r[2] for r in before) if before else None)
        assert up[i].sm == i and down[i].sm == 119 - i
        sevens = [r[0] for r in before if r[0] % 7 == 0]
        assert up[i].ls == (sevens[-1] if sevens else None)
        later_sevens = [r[0] for r in after if r[0] % 7 == 0]
        assert down[i].ls == (later_sevens[0] if later_sevens else None)


def test_series_requests_that_keep_failing_are_discarded(spark):
    from quayside.sinks import series

    class Flaky:
        """Made-up client that rejects every request for room B."""

        def send(self, bodies):
            if any('"roomId":"B"' in b for b in bodies):
                raise RuntimeError("rejected")

        def close(self):
            pass

    rows = [("A", "1", 1000, 20.0, 1), ("A", "1", 2000, 21.0, 2), ("B", "2", 1000, 22.0, 3)]
    df = spark.createDataFrame(rows, "room string, sensor string, ts_ms long, value double, reading_id long")
    s = series.to_series(df, "temperature", {"roomId": F.col("room"), "sensorId": F.col("sensor")},
                         F.col("ts_ms"), F.col("value"), keep=["reading_id"])
    for batch_size, sent in ((1, 2), (2, 1)):
        receipts = series.send_series(s.where("labels.roomId = 'A'"), Flaky, batch_size=batch_size, max_retries=2)
        counts = series.send_counts(receipts).collect()[0]
        assert (counts.sent, counts.discarded) == (sent, 0)
    rejected = series.send_series(s.where("labels.roomId = 'B'"), Flaky, max_retries=2)
    counts = series.send_counts(rejected).collect()[0]
    assert (counts.sent, counts.discarded) == (0, 1)


def test_delivery_failures_fail_the_job(spark):
    from quayside.sinks import delivery

    class Broken:
        """Made-up client whose every send fails."""

        def send(self, bodies):
            raise RuntimeError("endpoint unavailable")

        def close(self):
            pass

    df = spark.createDataFrame([("a",), ("b",)], "body string")
    with pytest.raises(Exception, match="endpoint unavailable"):
        delivery.deliver(df, "body", Broken, batch_size=1).collect()


def test_delivery_batches_are_bounded(spark, tmp_path):
    from quayside.sinks import delivery

    df = spark.createDataFrame([(f'{{"i": {i}}}',) for i in range(25)], "body string").coalesce(1)
    folder = str(tmp_path / "out")
    receipts = delivery.deliver(df, "body", lambda: delivery.DirectoryClient(folder), batch_size=10).collect()
    import os

    sizes = sorted(sum(1 for _ in open(os.path.join(folder, f))) for f in os.listdir(folder) if f.endswith(".jsonl"))
    assert sizes == [5, 10, 10] and len(receipts) == 25
