"""Streaming forms give the batch results, and resume after a stop without loss or repeats."""

import math
import os
import tempfile
import time

from pyspark.sql import functions as F

from quayside.operators import driving
from quayside.sources.tables import read_table
from quayside.streaming import runner
from quayside.streaming.driving import detect_driving_events_stream


def _write_in_arrival_order(df, folder, parts, order=("arrival_ts", "seq")):
    """Write ``df`` as ``parts`` files, each later in arrival order than the one before."""
    ranked = df.withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(*order)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.05)


def _stream(spark, folder):
    schema = spark.read.parquet(folder).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def _key(rows):
    return sorted((r.shard, r.seq, r.event_type) for r in rows)


def test_driving_stream_equals_batch(spark, sf01):
    work = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(work, "src")
    raw = read_table(spark, sf01, "telemetry_records")
    _write_in_arrival_order(raw, src, 4)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    q = runner.start_to_files(detect_driving_events_stream(_stream(spark, src)), out, ckpt)
    runner.run_to_end(q)
    got = spark.read.parquet(out).collect()
    want = driving.detect_driving_events(raw).collect()
    assert _key(got) == _key(want)


def test_driving_stream_resumes_after_stop(spark, sf01):
    work = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(work, "src")
    raw = read_table(spark, sf01, "telemetry_records")
    first = raw.where(F.col("arrival_ts") < F.lit("2026-05-04 01:00:00").cast("timestamp"))
    rest = raw.where(F.col("arrival_ts") >= F.lit("2026-05-04 01:00:00").cast("timestamp"))
    _write_in_arrival_order(first, src, 2)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    runner.run_to_end(runner.start_to_files(detect_driving_events_stream(_stream(spark, src)), out, ckpt))
    _write_in_arrival_order(rest, src, 2)
    runner.run_to_end(runner.start_to_files(detect_driving_events_stream(_stream(spark, src)), out, ckpt))
    got = spark.read.parquet(out).collect()
    want = driving.detect_driving_events(raw).collect()
    assert len(got) == len(set(_key(got)))
    assert _key(got) == _key(want)


def test_start_position_is_fixed_at_first_start(spark, sf01):
    from quayside.sources import streams

    work = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(work, "src")
    raw = read_table(spark, sf01, "telemetry_records")
    first = raw.where(F.col("arrival_ts") < F.lit("2026-05-04 02:00:00").cast("timestamp"))
    rest = raw.where(F.col("arrival_ts") >= F.lit("2026-05-04 02:00:00").cast("timestamp"))
    first.write.parquet(src)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    at = __import__("datetime").datetime(2026, 5, 4, 1, 0, 0)
    s1 = streams.read_stream(spark, src, ckpt, start="AT_TIMESTAMP", at=at)
    runner.run_to_end(runner.start_to_files(s1, out, ckpt))
    rest.write.mode("append").parquet(src)
    # A restart asking for everything still resumes from the saved position.
    s2 = streams.read_stream(spark, src, ckpt, start="TRIM_HORIZON")
    runner.run_to_end(runner.start_to_files(s2, out, ckpt))
    got = spark.read.parquet(out)
    want = raw.where(F.col("arrival_ts") >= F.lit(at))
    assert got.count() == want.count()
    assert got.select("shard", "seq").distinct().count() == want.select("shard", "seq").distinct().count()


def test_dead_letter_split_on_a_stream(spark, sf01):
    from quayside.operators import routing
    from quayside.streaming.routing import split_to_folders

    work = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(work, "src")
    msgs = read_table(spark, sf01, "user_messages")
    _write_in_arrival_order(msgs, src, 3, order=("ts", "message_id"))
    tagged = routing.validate(_stream(spark, src))
    main, dead = os.path.join(work, "main"), os.path.join(work, "dead")
    q = split_to_folders(tagged, "outcome", {"SUCCESS": main, "ERROR": dead}, os.path.join(work, "ckpt"))
    runner.run_to_end(q)
    m, d = spark.read.parquet(main), spark.read.parquet(dead)
    assert "outcome" not in m.columns and "outcome" not in d.columns
    assert m.count() + d.count() == msgs.count()
    assert d.count() == msgs.where(F.col("message") == "Poison").count()


def test_envelope_dedup_stream_resumes(spark, sf01):
    from quayside.operators import envelopes

    work = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(work, "src")
    raw = read_table(spark, sf01, "telemetry_records")
    _write_in_arrival_order(raw, src, 2)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    runner.run_to_end(runner.start_to_files(envelopes.dedup_records(_stream(spark, src), watermark="10 minutes"),
                                            out, ckpt))
    runner.run_to_end(runner.start_to_files(envelopes.dedup_records(_stream(spark, src), watermark="10 minutes"),
                                            out, ckpt))
    got = spark.read.parquet(out)
    assert got.count() == raw.select("shard", "seq").distinct().count()


def test_stream_window_minimum_closed_windows_match_batch(spark, sf01):
    from quayside.operators import windows
    from quayside.streaming.windows import window_min_stream

    work = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(work, "src")
    ticks = read_table(spark, sf01, "price_ticks").dropDuplicates(["shard", "seq"])
    # Arrival order equals event order here, so no row is late in either form.
    ordered_ticks = ticks.withColumn("event_time", F.col("arrival_ts"))
    _write_in_arrival_order(ordered_ticks, src, 3)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    stream = window_min_stream(_stream(spark, src), "ticker", "price", "event_time", "30 seconds")
    runner.run_to_end(runner.start_to_files(stream, out, ckpt))
    got = {(r.ticker, r.window_start): r.min_price for r in spark.read.parquet(out).collect()}
    want = {(r.ticker, r.window_start): r.min_price
            for r in windows.min_price(ordered_ticks, "event_time", "30 seconds").collect()}
    assert got and set(got) <= set(want)
    for k, v in got.items():
        assert (v is None and want[k] is None) or v == want[k] or (math.isnan(v) and math.isnan(want[k]))


def test_file_landing_restart_neither_loses_nor_repeats(spark, sf01):
    from quayside.streaming.files import land_hourly_json_lines, land_time_buckets

    work = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(work, "src")
    ticks = read_table(spark, sf01, "price_ticks")
    first = ticks.where(F.col("arrival_ts") < F.lit("2026-05-04 03:00:00").cast("timestamp"))
    rest = ticks.where(F.col("arrival_ts") >= F.lit("2026-05-04 03:00:00").cast("timestamp"))
    _write_in_arrival_order(first, src, 2)
    lines, buckets = os.path.join(work, "lines"), os.path.join(work, "buckets")
    for _ in range(2):  # the second run of the same checkpoint finds nothing new
        runner.run_to_end(land_hourly_json_lines(_stream(spark, src), lines, os.path.join(work, "ck1")))
        runner.run_to_end(land_time_buckets(_stream(spark, src), "event_time", buckets, os.path.join(work, "ck2")))
    _write_in_arrival_order(rest, src, 2)
    runner.run_to_end(land_hourly_json_lines(_stream(spark, src), lines, os.path.join(work, "ck1")))
    runner.run_to_end(land_time_buckets(_stream(spark, src), "event_time", buckets, os.path.join(work, "ck2")))
    assert spark.read.text(lines).count() == ticks.count()
    landed = spark.read.parquet(buckets)
    assert landed.count() == ticks.count()
    assert landed.select("shard", "seq").distinct().count() == ticks.select("shard", "seq").distinct().count()


def test_stream_upsert_keeps_last_record_per_symbol(spark, sf01):
    from pyspark.sql import Window as W

    from quayside.functions.time import iso_utc_ms
    from quayside.plans import prices
    from quayside.streaming.tables import stream_to_table

    work = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(work, "src")
    ticks = read_table(spark, sf01, "price_ticks")
    _write_in_arrival_order(ticks, src, 3)
    s = _stream(spark, src)
    shaped = s.select(
        *[c.alias(n) for c, n in zip(
            [iso_utc_ms("event_time"), F.col("ticker"), F.col("price").cast("float"), F.col("volume")],
            prices.TABLE_COLUMNS)],
        F.col("arrival_ts").alias("_arrival_ts"), F.col("seq").alias("_seq"))
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    runner.run_to_end(stream_to_table(shaped, table, ckpt, ["symbol"], mode="upsert", keys=["symbol"],
                                      order_by=["_arrival_ts", "_seq"]))
    got = sorted(map(tuple, spark.read.parquet(table).select(*prices.TABLE_COLUMNS).collect()), key=repr)
    last = ticks.withColumn("_r", F.row_number().over(W.partitionBy("ticker").orderBy(F.desc("arrival_ts"), F.desc("seq"))))
    want = sorted(map(tuple, prices.price_table_rows(last.where("_r = 1")).collect()), key=repr)
    assert len(got) == len(want) and repr(got) == repr(want)


def test_stock_window_service_runs_four_branches(spark, sf01):
    from quayside.streaming.windows import STOCK_BRANCHES, run_stock_window_service

    work = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(work, "src")
    _write_in_arrival_order(read_table(spark, sf01, "price_ticks"), src, 3)
    for q in run_stock_window_service(_stream(spark, src), os.path.join(work, "out"), os.path.join(work, "ckpt")):
        runner.run_to_end(q)
    for name in STOCK_BRANCHES:
        out = spark.read.parquet(os.path.join(work, "out", name))
        assert out.count() > 0 and set(out.columns) == {"ticker", "window_start", "window_end", "min_price"}


def test_stream_window_average_and_fan_out(spark, sf01):
    from quayside.streaming.routing import fan_out_stream
    from quayside.streaming.windows import window_avg_stream

    work = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(work, "src")
    readings = read_table(spark, sf01, "sensor_readings").dropDuplicates(["reading_id"])
    _write_in_arrival_order(readings.withColumn("measurement_time", F.col("arrival_ts")), src, 3,
                            order=("arrival_ts", "reading_id"))
    avg = window_avg_stream(_stream(spark, src), "sensor_id", "temperature", "measurement_time", "10 seconds")
    runner.run_to_end(runner.start_to_files(avg, os.path.join(work, "avg"), os.path.join(work, "ck1")))
    assert spark.read.parquet(os.path.join(work, "avg")).count() > 0
    branches = {"lobby": lambda b: b.where(F.col("room") == "Lobby"),
                "faults": lambda b: b.where(F.col("temperature").isin(-99.99, 9999.99))}
    runner.run_to_end(fan_out_stream(_stream(spark, src), branches, os.path.join(work, "fan"),
                                     os.path.join(work, "ck2")))
    lobby = spark.read.parquet(os.path.join(work, "fan", "lobby"))
    assert lobby.count() == readings.where(F.col("room") == "Lobby").count()


def test_appending_spreads_a_busy_symbol(spark, tmp_path):
    from quayside.plans.prices import append_prices

    ticks = spark.range(480).selectExpr(
        "timestamp_seconds(id * 600) AS event_time", "'AAA' AS ticker", "double(id) AS price", "id AS volume")
    ticks.coalesce(1).write.parquet(f"{tmp_path}/ticks")
    stream = spark.readStream.schema(ticks.schema).parquet(f"{tmp_path}/ticks")
    # So few rows would be merged into one task again.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        append_prices(stream, f"{tmp_path}/table", f"{tmp_path}/checkpoint")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    table = spark.read.parquet(f"{tmp_path}/table")
    assert table.count() == 480 and len(table.inputFiles()) > 1
