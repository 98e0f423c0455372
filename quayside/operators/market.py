"""Trades and market prices together: bars, volumes, positions and execution quality.

Trades have ``shard``, ``seq``, ``account_nr``, ``symbol``, ``buy_sell``,
``execution_time``, ``price`` and ``shares``; ticks have ``shard``, ``seq``,
``ticker``, ``event_time``, ``price`` and ``volume``. Each occurs once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.time import floor_time
from quayside.operators import ordered

#: Width of the time segments over which a busy symbol is spread.
SEGMENT_MS = 60_000


def usable_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks with a real price: above 0 and finite."""
    price = F.col("price")
    return ticks.where((price > 0) & ~F.isnan(price) & (price < float("inf")))


def price_bars(ticks: DataFrame, width_ms: int = 60_000) -> DataFrame:
    """Open, high, low, close, volume and volume-weighted price per ticker and period of event time."""
    order = F.struct("event_time", "seq", "shard")
    bars = usable_ticks(ticks).groupBy("ticker", floor_time("event_time", width_ms).alias("minute")).agg(
        F.min_by("price", order).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", order).alias("close"), F.coalesce(F.sum("volume"), F.lit(0)).cast("long").alias("volume"),
        F.sum(F.col("price") * F.col("volume")).alias("turnover"), F.count("*").alias("ticks"))
    vwap = F.when(F.col("volume") != 0, F.col("turnover") / F.col("volume"))
    return bars.select("ticker", "minute", "open", "high", "low", "close", "volume", vwap.alias("vwap"), "ticks")


def _notional() -> Column:
    return (F.col("price") * F.col("shares")).cast("decimal(28,2)")


def volume_by_symbol(trades: DataFrame, width_ms: int = 60_000) -> DataFrame:
    """Trades, shares and exact notional per symbol and period of execution time."""
    return trades.groupBy("symbol", floor_time("execution_time", width_ms).alias("minute")).agg(
        F.count("*").alias("trades"), F.sum("shares").cast("long").alias("shares"), F.sum(_notional()).cast("decimal(38,2)").alias("notional"))


def positions(trades: DataFrame, ticks: DataFrame) -> DataFrame:
    """What each account holds of each symbol it traded, valued at the latest usable price.

    Both streams shrink to one row per key before they meet. Symbols without a
    usable price keep their rows, with null prices and values.
    """
    buys = F.col("buy_sell") == "BUY"
    held = trades.groupBy("account_nr", "symbol").agg(
        F.coalesce(F.sum(F.when(buys, F.col("shares"))), F.lit(0)).cast("long").alias("bought"),
        F.coalesce(F.sum(F.when(~buys, F.col("shares"))), F.lit(0)).cast("long").alias("sold"),
        F.sum(F.when(buys, -_notional()).otherwise(_notional())).cast("decimal(38,2)").alias("cash"))
    latest = usable_ticks(ticks).groupBy(F.col("ticker").alias("symbol")).agg(
        F.max_by("price", F.struct("event_time", "seq", "shard")).alias("last_price"))
    held = held.withColumn("position", F.col("bought") - F.col("sold")).join(latest, "symbol", "left")
    return held.select("account_nr", "symbol", "bought", "sold", "position", "cash", "last_price",
                       (F.col("position") * F.col("last_price")).alias("market_value"))


def execution_quality(trades: DataFrame, ticks: DataFrame) -> DataFrame:
    """Each trade beside the latest usable price at or before its execution, and what it lost against that.

    Ticks and trades of a symbol form one sequence, a tick before the trades of
    the same moment, and each trade takes the last tick before it. The sequence is
    cut into time segments, so a busy symbol is spread over tasks.
    """
    kept = ["account_nr", "buy_sell", "execution_time", "price", "shares"]
    quote = F.struct(F.col("price").alias("market_price"), F.col("event_time").alias("price_time"))
    quotes = usable_ticks(ticks).select(
        F.col("ticker").alias("symbol"), F.col("event_time").alias("at"), F.lit(0).alias("kind"), "seq", "shard", quote.alias("quote"))
    sequence = trades.select("symbol", F.col("execution_time").alias("at"), F.lit(1).alias("kind"), "seq", "shard",
                             F.struct(*kept).alias("trade")).unionByName(quotes, allowMissingColumns=True)
    width = ordered.segment_width(trades.sparkSession, SEGMENT_MS)
    sequence = sequence.withColumn("segment", ordered.time_segment("at", width))
    sequence = ordered.scan_earlier(
        sequence, ["symbol"], ["at", "kind", "seq", "shard"], [("market", "last", F.col("quote"))], "segment")
    d = sequence.where("kind = 1").select("shard", "seq", "symbol", "trade.*", "market.*")
    loss = (F.col("price").cast("double") - F.col("market_price")) * F.col("shares")
    return d.select("shard", "seq", "account_nr", "symbol", "buy_sell", "execution_time", "price", "shares", "market_price", "price_time",
                    F.when(F.col("buy_sell") == "BUY", loss).otherwise(-loss).alias("cost"))
