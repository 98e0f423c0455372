"""Jobs over the registry-encoded trade stream (``trade_messages``, ``trade_schemas``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions import json as J
from quayside.operators import market, versioned
from quayside.session import checkpoint_root, new_run_dir
from quayside.sinks import streams as stream_sinks
from quayside.sinks import tables
from quayside.sources.tables import read_table

SUBJECT = "trades-value"
READER_VERSION = 3
#: Wire field names and the column names they decode to.
RENAME = {
    "tradeId": "trade_id",
    "accountNr": "account_nr",
    "executionTime": "execution_time",
    "buySell": "buy_sell",
    "symbol": "symbol",
    "price": "price",
    "shares": "shares",
    "venue": "venue",
    "fees": "fees",
}
COLUMNS = ["shard", "seq", "schema_id", "trade_id", "account_nr", "execution_time", "buy_sell", "symbol",
           "price", "shares", "venue", "fees"]


def decoded_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every trade message decoded to the reader schema, with ``_valid``."""
    msgs = read_table(spark, base_dir, "trade_messages")
    registry = read_table(spark, base_dir, "trade_schemas")
    return versioned.decode_versioned(msgs, registry, SUBJECT, READER_VERSION, RENAME,
                                      keep=["shard", "seq", "arrival_ts", "schema_id", "payload"])


def versioned_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decodable trades of all schema versions in the version-3 reader shape.

    The decode runs once into a checkpoint; undecodable messages are written
    to a dead-letter folder and the decoded ones are returned.
    """
    d = decoded_trades(spark, base_dir)
    checkpoint_root(spark)
    d = d.checkpoint(eager=True)
    d.where(~F.col("_valid")).select("shard", "seq", "arrival_ts", "schema_id", "payload").write.parquet(
        new_run_dir(spark, "trade_dead_letters"))
    return d.where("_valid").select(*COLUMNS)


def trade_dead_letters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trade messages that cannot be decoded, as received."""
    return decoded_trades(spark, base_dir).where(~F.col("_valid")).select(
        "shard", "seq", "arrival_ts", "schema_id", "payload")


def sell_trades_by_account(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sell trades, unchanged, delivered to a stream keyed by account number.

    Each trade is re-encoded in the reader shape as the record value, with
    the account number as its key; the returned rows are the delivered
    records decoded again.
    """
    t = versioned_decode(spark, base_dir).where(F.col("buy_sell") == "SELL")
    keyed = t.withColumn("partition_key", F.col("account_nr"))
    stream = new_run_dir(spark, "sell_trades_stream")
    value = F.to_json(F.struct(*keyed.columns), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
                                                 "timeZone": "UTC"})
    stream_sinks.write_topic(keyed, "sell-trades", value, key=F.col("partition_key"), folder=stream)
    return spark.read.parquet(stream).select(
        F.from_json("value", keyed.schema, {"timeZone": "UTC"}).alias("t")).select("t.*")


def trade_table_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land decoded trades once each in a table partitioned by symbol; dead letters beside it.

    The decoded frame is checkpointed so both outputs come from one decode.
    The append skips ``(shard, seq)`` ids already in the table, so running the
    batch again adds nothing.
    """
    run = new_run_dir(spark, "trade_table")
    d = decoded_trades(spark, base_dir).checkpoint(eager=True)
    d.where(~F.col("_valid")).select("shard", "seq", "arrival_ts", "schema_id", "payload").write.parquet(
        f"{run}/dead_letters")
    good = d.where("_valid").select(*COLUMNS).dropDuplicates(["shard", "seq"])
    tables.write_table(good, f"{run}/trades", ["symbol"], mode="append", id_cols=["shard", "seq"])
    return spark.read.parquet(f"{run}/trades").select(*COLUMNS)


def reader_schema_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trades of versions 1-3 read by field name with the version-1 reader schema."""
    msgs = read_table(spark, base_dir, "trade_messages")
    v = J.parse(F.col("payload"))
    ok = J.is_object(v) & F.coalesce(F.col("schema_id").isin(1, 2, 3), F.lit(False))
    def get(name: str, t: str):
        return F.try_variant_get(v, f"$.{name}", t)

    return msgs.where(ok).select(
        get("tradeId", "string").alias("trade_id"),
        get("accountNr", "string").alias("account_nr"),
        F.timestamp_millis(get("executionTime", "bigint")).alias("execution_time"),
        get("buySell", "string").alias("buy_sell"),
        get("symbol", "string").alias("symbol"),
        get("price", "decimal(8,2)").alias("price"),
        get("shares", "int").alias("shares"),
    )


def _trades_once(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid trades, each once."""
    return decoded_trades(spark, base_dir).where("_valid").dropDuplicates(["shard", "seq"])


def _ticks_once(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "price_ticks").dropDuplicates(["shard", "seq"])


def trade_volume_by_symbol(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trades, shares and notional per symbol and minute of execution time."""
    return market.volume_by_symbol(_trades_once(spark, base_dir))


def account_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account's position in every symbol it traded, valued at the latest market price."""
    return market.positions(_trades_once(spark, base_dir), _ticks_once(spark, base_dir))


def trade_execution_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each trade lost or gained against the market price at the moment of its execution."""
    return market.execution_quality(_trades_once(spark, base_dir), _ticks_once(spark, base_dir))


def price_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open, high, low and close price, volume and volume-weighted price per ticker and minute."""
    return market.price_bars(_ticks_once(spark, base_dir))
