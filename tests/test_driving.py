from pyspark.sql import functions as F

from quayside.operators import driving

COLS = ["drive_id", "shard", "seq", "event_ts", "event_type", "label", "user_id", "gnss_x", "gnss_y"]


def _telemetry(spark, rows):
    # Made-up envelopes for the test: (seq, arrival second, payload).
    data = [(i, 0, "1", float(ts), p) for i, (ts, p) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, shard int, partition_key string, arrival_s double, payload string")
    return df.withColumn("arrival_ts", F.timestamp_millis((F.col("arrival_s") * 1000).cast("long"))).drop("arrival_s")


def _types(df):
    return sorted((r.seq, r.event_type) for r in df.collect())


def test_idle_anchor_moves(spark):
    rows = [(0, '{"velocity":0,"driveId":1}'), (12, '{"velocity":0,"driveId":1}'),
            (21, '{"velocity":0,"driveId":1}'), (22, '{"velocity":0,"driveId":1}')]
    out = driving.detect_idle(_telemetry(spark, rows)).collect()
    assert sorted(r.seq for r in out) == [1, 3]


def test_idle_threshold_inclusive(spark):
    rows = [(0, '{"velocity":0,"driveId":1}'), (9.999, '{"velocity":0,"driveId":1}'),
            (10.0, '{"velocity":0,"driveId":1}')]
    out = driving.detect_idle(_telemetry(spark, rows)).collect()
    assert [r.seq for r in out] == [2]


def test_idle_cleared_by_motion(spark):
    rows = [(0, '{"velocity":0,"driveId":1}'), (5, '{"velocity":1,"driveId":1}'),
            (11, '{"velocity":0,"driveId":1}')]
    assert driving.detect_idle(_telemetry(spark, rows)).count() == 0


def test_speed_change_and_overspeed(spark):
    rows = [(0, '{"velocity":20,"driveId":1}'), (1, '{"velocity":30,"driveId":1}'),
            (2, '{"velocity":39,"driveId":1}'), (3, '{"velocity":"29","driveId":1}'),
            (4, '{"velocity":49.99,"driveId":1}'), (5, '{"velocity":50,"driveId":1}')]
    events = _types(driving.detect_driving_events(_telemetry(spark, rows)))
    assert events == [(1, "RAPID_ACCELERATION"), (3, "RAPID_DECELERATION"), (4, "RAPID_ACCELERATION"),
                      (5, "OVERSPEED")]


def test_invasion_kinds(spark):
    payloads = ['[1]', '{"a":1}', '[]', '{}', 'null', None, '"x"']
    rows = [(i, '{"driveId":1,"velocity":5%s}' % ("" if p is None else ',"invasion":' + p))
            for i, p in enumerate(payloads)]
    out = driving.detect_invasion(_telemetry(spark, rows)).collect()
    assert sorted(r.seq for r in out) == [0, 1]


def test_one_record_many_events(spark):
    rows = [(0, '{"velocity":40,"driveId":1}'), (1, '{"velocity":55,"driveId":1,"invasion":[1]}')]
    events = _types(driving.detect_driving_events(_telemetry(spark, rows)))
    assert events == [(1, "INVASION"), (1, "OVERSPEED"), (1, "RAPID_ACCELERATION")]


def test_hot_drive_split_across_segments(spark):
    # Records of one drive spread over many segments: results must not depend on segment width.
    rows = [(i * 7.0, '{"velocity":%d,"driveId":1}' % (0 if (i // 5) % 2 else 30 + (i % 3) * 11)) for i in range(200)]
    df = _telemetry(spark, rows)
    a = sorted(map(tuple, driving.detect_driving_events(df, segment_ms=10_000).select("seq", "event_type").collect()))
    b = sorted(map(tuple, driving.detect_driving_events(df, segment_ms=10_000_000).select("seq", "event_type").collect()))
    assert a == b and len(a) > 0


def test_long_idle_run_over_many_batches_equals_a_plain_loop(spark):
    # A made-up drive idling for hours with a record every 0.7 s to 1.9 s.
    import random

    rnd = random.Random(5)
    t, rows, want, anchor = 0, [], [], None
    for i in range(30_000):
        t += rnd.choice([700, 1100, 1900])
        rows.append((t / 1000, '{"velocity":0,"driveId":1}'))
        if anchor is None:
            anchor = t
        elif t - anchor >= 10_000:
            want.append(i)
            anchor = t
    got = driving.detect_idle(_telemetry(spark, rows))
    assert sorted(r.seq for r in got.collect()) == want


def test_shared_state_across_drives(spark):
    # Two made-up drives interleaved: with one shared state, the previous
    # velocity is the other drive's record.
    rows = [(0, '{"velocity":20,"driveId":1}'), (1, '{"velocity":40,"driveId":2}'),
            (2, '{"velocity":21,"driveId":1}')]
    df = _telemetry(spark, rows)
    per_drive = _types(driving.detect_driving_events(df))
    shared = _types(driving.detect_driving_events(df, key=None))
    assert per_drive == []
    assert shared == [(1, "RAPID_ACCELERATION"), (2, "RAPID_DECELERATION")]


def test_events_follow_the_given_clock(spark):
    rows = [(0, '{"velocity":0,"driveId":1}'), (12, '{"velocity":0,"driveId":1}'), (13, '{"velocity":60,"driveId":1}')]
    df = _telemetry(spark, rows).withColumn("proc_time", F.col("arrival_ts") + F.expr("INTERVAL 1 HOUR"))
    a = sorted((r.seq, r.event_type, r.event_ts) for r in driving.detect_driving_events(df).collect())
    b = sorted((r.seq, r.event_type, r.event_ts) for r in driving.detect_driving_events(df, time_col="proc_time").collect())
    assert [x[:2] for x in a] == [x[:2] for x in b] and len(a) == 3
    assert all((y[2] - x[2]).total_seconds() == 3600 for x, y in zip(a, b))
