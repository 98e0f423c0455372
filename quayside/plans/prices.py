"""Jobs over the stock price stream (``price_ticks``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (DoubleType, FloatType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from quayside.functions.text import two_decimals_half_up
from quayside.functions.time import iso_utc_ms, utc_format
from quayside.operators import payloads, routing, windows
from quayside.session import new_run_dir
from quayside.sinks import delivery, files, tables
from quayside.sinks import streams as stream_sinks
from quayside.sources.tables import read_table, stream_files, table_path
from quayside.streaming import runner
from quayside.streaming.tables import stream_to_table

WATERMARK_DELAY = "10 seconds"


def _ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "price_ticks")


def tumbling_price_minimum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimum price per ticker and 30 s event-time window, late rows excluded."""
    return windows.min_price(_ticks(spark, base_dir), "event_time", "30 seconds", delay=WATERMARK_DELAY)


def sliding_price_minimum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimum price per ticker over 30 s event-time windows every 5 s."""
    return windows.min_price(_ticks(spark, base_dir), "event_time", "30 seconds", slide="5 seconds",
                             delay=WATERMARK_DELAY)


def stock_window_minimums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four window minima of one job, tumbling and sliding on event and arrival time, each sent to its own stream."""
    return deliver_window_minimums(spark, base_dir, new_run_dir(spark, "stock_window_minimums"))


def deliver_window_minimums(spark: SparkSession, base_dir: str, folder: str) -> DataFrame:
    """Send each branch's minima to stream ``folder/streams/branch=<name>``, keyed by ticker, and return them all.

    All four branches come from one read, one de-duplication and one replayed
    watermark: every row is expanded into its windows of all branches and a
    single aggregation computes them. Arrival-time windows ignore lateness.
    """
    ticks = _ticks(spark, base_dir).select("shard", "seq", "arrival_ts", "event_time", "ticker", "price")
    with_wm = windows.with_replayed_watermark(ticks, "event_time", WATERMARK_DELAY, ("arrival_ts", "seq"),
                                              ("shard", "seq"))
    expanded = windows.branch_windows(with_wm, {
        "event_tumbling": ("event_time", "30 seconds", None, True),
        "event_sliding": ("event_time", "30 seconds", "5 seconds", True),
        "proc_tumbling": ("arrival_ts", "30 seconds", None, False),
        "proc_sliding": ("arrival_ts", "30 seconds", "5 seconds", False),
    })
    mins = expanded.groupBy("branch", "ticker", "window_start", "window_end").agg(F.min("price").alias("min_price"))
    mins = files.land_and_read(spark, mins, f"{folder}/minimums")
    records = mins.select("branch", stream_sinks.partition_key(mins, "field", "ticker").alias("partition_key"),
                          payloads.to_json_text([F.col(c) for c in mins.columns if c != "branch"]).alias("value"))
    files.write_partitioned(records, f"{folder}/streams", ["branch"], fmt="parquet")
    return mins


def late_row_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price ticks a 30 s event-time window with a 10 s watermark drops as late."""
    late = windows.late_rows(_ticks(spark, base_dir), "event_time", "30 seconds", WATERMARK_DELAY)
    late = late.select("shard", "seq", "ticker", "event_time", "arrival_ts", "window_end", "watermark")
    return files.land_and_read(spark, late, new_run_dir(spark, "late_ticks"))


def late_rate_by_ticker(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ticker and hour of arrival: ticks the 30 s window with a 10 s watermark drops, and their share."""
    return windows.late_rates(_ticks(spark, base_dir), "ticker", "event_time", "30 seconds", WATERMARK_DELAY)


def text_line_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tumbling minima rendered as ``ticker,price,TimeWindow{start=ms, end=ms}``."""
    mins = tumbling_price_minimum(spark, base_dir)
    line = F.concat(
        F.col("ticker"), F.lit(","), two_decimals_half_up(F.col("min_price")),
        F.lit(",TimeWindow{start="), F.unix_millis("window_start").cast("string"),
        F.lit(", end="), F.unix_millis("window_end").cast("string"), F.lit("}"),
    )
    return mins.select("ticker", "window_start", line.alias("line"))


# --- exports and file sinks -------------------------------------------------

PRICE_FILE_SCHEMA = StructType([
    StructField("symbol", StringType()),
    StructField("price", FloatType()),
    StructField("volume", IntegerType()),
    StructField("timestamp_ms", LongType()),
    StructField("year", StringType()),
    StructField("month", StringType()),
    StructField("day", StringType()),
    StructField("hour", StringType()),
])


def json_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every price tick as one JSON document; nulls written, timestamps ISO-8601 UTC."""
    ticks = _ticks(spark, base_dir)
    cols = ["seq", "shard", "arrival_ts", "event_time", "ticker", "price", "volume"]
    return payloads.encode_json(ticks.select(*cols), "json").select("seq", "json")


def price_filter_partitioned_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticks above 50 written as JSON under ``dt=/hr=`` of event time, read back."""
    ticks = _ticks(spark, base_dir)
    kept = routing.above_limit(ticks, 50.0, "price").select(
        "event_time", "ticker", "price",
        utc_format("event_time", "yyyy-MM-dd").alias("dt"), utc_format("event_time", "HH").alias("hr"))
    out = new_run_dir(spark, "price_filter_json")
    files.write_partitioned(kept, out, ["dt", "hr"], fmt="json", options=payloads.JSON_OPTIONS)
    schema = StructType([StructField("event_time", TimestampType()), StructField("ticker", StringType()),
                         StructField("price", DoubleType()), StructField("dt", StringType()),
                         StructField("hr", StringType())])
    return files.read_partitioned(spark, out, schema, fmt="json", options={"timeZone": "UTC"})


def hourly_json_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """JSON lines of ticks in ``bucket=yyyy-MM-dd--HH`` folders of event time, read back."""
    ticks = _ticks(spark, base_dir)
    lines = ticks.select(
        utc_format("event_time", "yyyy-MM-dd--HH").alias("bucket"),
        payloads.to_json_text([F.unix_millis("event_time").alias("event_time"), F.col("ticker"),
                               F.col("price")]).alias("value"),
    )
    out = new_run_dir(spark, "hourly_json_lines")
    files.write_json_lines(lines, out)
    back = files.read_partitioned(spark, out, StructType([StructField("value", StringType()),
                                                          StructField("bucket", StringType())]), fmt="text")
    doc = StructType([StructField("event_time", LongType()), StructField("ticker", StringType()),
                      StructField("price", DoubleType())])
    parsed = back.select("bucket", F.from_json("value", doc).alias("d"))
    return parsed.select("bucket", F.col("d.event_time").alias("event_time_ms"), "d.ticker", "d.price")


def _price_records(ticks: DataFrame) -> DataFrame:
    return files.time_bucket_columns(ticks, "event_time").select(
        F.col("ticker").alias("symbol"), F.col("price").cast("float").alias("price"), "volume",
        F.unix_millis("event_time").alias("timestamp_ms"), "year", "month", "day", "hour")


def parquet_time_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price records as Parquet under ``year=/month=/day=/hour=`` of event time, read back."""
    out = new_run_dir(spark, "parquet_buckets")
    files.write_partitioned(_price_records(_ticks(spark, base_dir)), out, ["year", "month", "day", "hour"],
                            fmt="parquet")
    return files.read_partitioned(spark, out, PRICE_FILE_SCHEMA, fmt="parquet")


def write_avro_time_buckets(ticks: DataFrame, out: str) -> None:
    """Avro record files (symbol, price, volume, timestamp) under event-time hour folders."""
    recs = _price_records(ticks).withColumnRenamed("timestamp_ms", "timestamp")
    files.write_partitioned(recs, out, ["year", "month", "day", "hour"], fmt=files.AVRO,
                            options={"recordName": "StockPrice"})


def avro_time_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price records as Avro files under ``year=/month=/day=/hour=`` of event time, read back."""
    out = new_run_dir(spark, "avro_buckets")
    write_avro_time_buckets(_ticks(spark, base_dir), out)
    schema = StructType([f if f.name != "timestamp_ms" else StructField("timestamp", LongType())
                         for f in PRICE_FILE_SCHEMA.fields])
    back = files.read_partitioned(spark, out, schema, fmt=files.AVRO)
    return back.withColumnRenamed("timestamp", "timestamp_ms").select(*PRICE_FILE_SCHEMA.fieldNames())


# --- delivery ---------------------------------------------------------------

def stock_json_delivery(spark: SparkSession, base_dir: str, batch_size: int = 500) -> DataFrame:
    """Each tick as one unkeyed JSON record, sent in bounded batches; returns what was sent."""
    ticks = _ticks(spark, base_dir)
    body = payloads.to_json_text([F.unix_millis("event_time").alias("event_time"), F.col("ticker"),
                                  F.col("price")])
    folder = new_run_dir(spark, "stock_json_delivery")
    receipts = delivery.deliver(ticks.select(body.alias("body")), "body",
                                lambda: delivery.DirectoryClient(folder), batch_size)
    sent = _persist_receipts(spark, receipts, folder + "-receipts")
    doc = StructType([StructField("event_time", LongType()), StructField("ticker", StringType()),
                      StructField("price", DoubleType())])
    d = sent.select(F.from_json("body", doc).alias("d"))
    return d.select(F.col("d.event_time").alias("event_time_ms"), "d.ticker", "d.price")


def stock_queue_delivery(spark: SparkSession, base_dir: str) -> DataFrame:
    """One queue message per tick with a stable message id, sent synchronously by one client per task."""
    ticks = _ticks(spark, base_dir)
    msgs = ticks.select(
        "shard", "seq", delivery.message_id("shard", "seq").alias("message_id"),
        payloads.to_json_text([F.unix_millis("event_time").alias("event_time"), F.col("ticker"),
                               F.col("price")]).alias("body"),
    )
    folder = new_run_dir(spark, "stock_queue")
    # Each message is sent on its own; a send call carries up to 10 of them, as queue batch APIs allow.
    receipts = delivery.deliver(msgs, "body", lambda: delivery.DirectoryClient(folder), batch_size=10)
    return _persist_receipts(spark, receipts, folder + "-receipts").select("shard", "seq", "message_id", "body")


def keyed_partition_assignment(spark: SparkSession, base_dir: str, shards: int = 8,
                               batch_size: int = 100) -> DataFrame:
    """Partition key from the ticker, shard from the key; sent per shard in seq order."""
    ticks = _ticks(spark, base_dir)
    key = stream_sinks.partition_key(ticks, "field", field="ticker")
    keyed = stream_sinks.keyed_records(ticks, F.to_json(F.struct("seq", "ticker", "price")), key, shards)
    folder = new_run_dir(spark, "keyed_stream")
    receipts = delivery.deliver(keyed, "value", lambda: delivery.DirectoryClient(folder), batch_size)
    return _persist_receipts(spark, receipts, folder + "-receipts").select("seq", "partition_key", "shard")


def _persist_receipts(spark: SparkSession, receipts: DataFrame, path: str) -> DataFrame:
    """Run the delivery once and keep its receipts, so later actions do not send again."""
    receipts.write.parquet(path)
    return spark.read.parquet(path)


def price_record_packing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticks packed per ticker and 100 ms of arrival time into records of at most 500."""
    packed = payloads.pack_records(
        _ticks(spark, base_dir), key="ticker", time_col="arrival_ts", order=["arrival_ts", "seq"],
        fields=["event_time", "ticker", "price", "volume"], linger_ms=100, max_records=500)
    # The packed records go to a stream keyed by ticker; its shard follows from the key.
    keyed = packed.withColumn("_shard", delivery.shard_of(F.col("partition_key"), 8))
    back = files.land_and_read(spark, keyed, new_run_dir(spark, "packed_stream"), by=["_shard"])
    return back.drop("_shard")


# --- tables -----------------------------------------------------------------

def price_table_rows(ticks: DataFrame) -> DataFrame:
    """Ticks in the price table's record shape: timestamp text, symbol, price, volumes."""
    return ticks.select(
        iso_utc_ms("event_time").alias("timestamp"), F.col("ticker").alias("symbol"),
        F.col("price").cast("float").alias("price"), F.col("volume").alias("volumes"))


TABLE_COLUMNS = ["timestamp", "symbol", "price", "volumes"]


def price_table_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append ticks to a table partitioned by symbol, created when absent; read back."""
    run = new_run_dir(spark, "price_table")
    append_prices(stream_files(spark, table_path(base_dir, "price_ticks")), f"{run}/table", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/table").select(*TABLE_COLUMNS)


def append_prices(ticks: DataFrame, table: str, checkpoint: str) -> None:
    """Append a stream of ticks to ``table`` up to its end; a restart goes on after the last commit, repeating nothing."""
    # Rows of a symbol and hour meet in one task per batch: few files, and a busy symbol is spread over tasks.
    rows = price_table_rows(ticks).repartition("symbol", F.substring("timestamp", 1, 13))
    runner.run_to_end(stream_to_table(rows, table, checkpoint, ["symbol"]))


def price_table_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert ticks keyed by symbol: each symbol keeps its last record in arrival order."""
    ticks = _ticks(spark, base_dir)
    rows = ticks.select(
        iso_utc_ms("event_time").alias("timestamp"), F.col("ticker").alias("symbol"),
        F.col("price").cast("float").alias("price"), F.col("volume").alias("volumes"),
        F.col("arrival_ts").alias("_arrival_ts"), F.col("seq").alias("_seq"))
    path = new_run_dir(spark, "price_upsert")
    tables.write_table(rows, path, ["symbol"], mode="upsert", keys=["symbol"], order_by=["_arrival_ts", "_seq"])
    return spark.read.parquet(path).select(*TABLE_COLUMNS)


def multi_sink_fan_out(spark: SparkSession, base_dir: str) -> DataFrame:
    """Several independent branches over one scan of the ticks, each written to its own sink.

    The source is read and checkpointed once; every branch reads the
    checkpoint. Returns, per branch, the number of rows its sink holds.
    """
    run = new_run_dir(spark, "fan_out")
    branches = {
        "above_50": lambda src: routing.above_limit(src, 50.0, "price").select("seq", "event_time", "ticker", "price"),
        "minute_minimum": lambda src: windows.min_price(src, "event_time", "60 seconds"),
        "ticks_per_ticker": lambda src: src.groupBy("ticker").agg(F.count(F.lit(1)).alias("ticks")),
    }
    routing.fan_out(_ticks(spark, base_dir), branches, lambda name, df: df.write.parquet(f"{run}/{name}"))
    out = None
    for name in branches:
        counted = spark.read.parquet(f"{run}/{name}").agg(F.lit(name).alias("branch"),
                                                           F.count(F.lit(1)).alias("rows"))
        out = counted if out is None else out.unionByName(counted)
    return out


# --- streams over files and tables ---------------------------------------------

AVRO_READER_SCHEMA = StructType([
    StructField("symbol", StringType()),
    StructField("price", FloatType()),
    StructField("volume", IntegerType()),
    StructField("timestamp", LongType()),
])


def avro_files_to_json(spark: SparkSession, folder: str, sink: str, checkpoint: str,
                       available_now: bool = True, every: str = "10 seconds") -> None:
    """Pick up new Avro price files under ``folder`` and write each record as JSON text.

    Files are discovered recursively every ``every`` (or all at once with
    ``available_now``); the checkpoint remembers which files were read, so a
    restart does not read a file again.
    """
    stream = (spark.readStream.format(files.AVRO).schema(AVRO_READER_SCHEMA)
              .option("recursiveFileLookup", "true").load(folder))
    out = stream.select(payloads.to_json_text([F.col(c) for c in AVRO_READER_SCHEMA.fieldNames()]).alias("json"))
    query = runner.start_to_files(out, sink, checkpoint, fmt="parquet", available_now=available_now, every=every)
    if available_now:
        runner.run_to_end(query)


def stream_table_rows(spark: SparkSession, table: str, sink: str, checkpoint: str,
                      available_now: bool = True, every: str = "60 seconds") -> None:
    """Stream the rows appended to an append-only table folder into ``sink``.

    Each poll picks up the files committed since the last one; the checkpoint
    keeps the position across restarts. Only appends are supported: a
    rewritten partition would be read again.
    """
    schema = spark.read.parquet(table).schema
    stream = spark.readStream.schema(schema).parquet(table)
    query = runner.start_to_files(stream.select(*TABLE_COLUMNS), sink, checkpoint, fmt="parquet",
                                  available_now=available_now, every=every)
    if available_now:
        runner.run_to_end(query)


def overwrite_recent(table: str, batch: DataFrame) -> None:
    """Replace the symbol partitions the batch writes; other partitions stay as they are."""
    tables.write_table(batch, table, ["symbol"], mode="overwrite")


STOCK_MESSAGE = StructType([
    StructField("event_time", StringType()),
    StructField("ticker", StringType()),
    StructField("price", FloatType()),
])


def relay_stock_messages(messages: DataFrame) -> DataFrame:
    """Decode stock topic messages and encode them again, with a stable record id.

    ``record_id`` hashes the source position ``(shard, seq)``, so a redelivered
    message keeps its id and a downstream reader can drop repeats.
    """
    d = messages.select("shard", "seq", F.from_json("value", STOCK_MESSAGE).alias("m"))
    return d.select(delivery.message_id("shard", "seq").alias("record_id"),
                    "m.event_time", "m.ticker", "m.price")


def run_stock_relay(messages: DataFrame, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Relay a stream of stock messages to a topic folder, with a checkpoint every second."""
    return runner.start_to_files(encode_stock_messages(relay_stock_messages(messages)), folder, checkpoint,
                                 available_now=available_now, every="1 second")


def encode_stock_messages(df: DataFrame) -> DataFrame:
    """Stock records as topic values, the message text of the relay's sink topic."""
    return df.select(F.to_json(F.struct("record_id", "event_time", "ticker", "price")).alias("value"))
