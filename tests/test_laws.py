"""Jobs without a SQL statement of their result, checked by round trips and laws."""

import json
import math

from pyspark.sql import functions as F

from quayside.plans import prices
from quayside.sources.tables import read_table


def _same_number(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, str) or isinstance(b, str):
        return str(a) == "NaN" and math.isnan(float(b))
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=1e-12)


def test_json_export_round_trip(spark, odd):
    out = {r.seq: json.loads(r.json) for r in prices.json_export(spark, odd).collect()}
    ticks = read_table(spark, odd, "price_ticks").select(
        "seq", "shard", "ticker", "price", "volume",
        F.date_format("event_time", "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'").alias("et")).collect()
    assert len(out) == len({t.seq for t in ticks})
    for t in ticks:
        doc = out[t.seq]
        assert set(doc) == {"seq", "shard", "arrival_ts", "event_time", "ticker", "price", "volume"}
        if doc["shard"] == t.shard:
            assert doc["ticker"] == t.ticker and doc["volume"] == t.volume and doc["event_time"] == t.et
            assert _same_number(doc["price"], t.price)


def test_keyed_partition_assignment_law(spark, sf01):
    out = prices.keyed_partition_assignment(spark, sf01).collect()
    assert len(out) == read_table(spark, sf01, "price_ticks").count()
    shard_of = {}
    for r in out:
        assert 0 <= r.shard < 8
        assert shard_of.setdefault(r.partition_key, r.shard) == r.shard


def test_queue_message_ids(spark, odd):
    out = prices.stock_queue_delivery(spark, odd).collect()
    ids = {}
    for r in out:
        ids.setdefault((r.shard, r.seq), set()).add(r.message_id)
    assert all(len(v) == 1 for v in ids.values())
    assert len({next(iter(v)) for v in ids.values()}) == len(ids)
    assert len(out) == read_table(spark, odd, "price_ticks").count()


def test_fan_out_branches(spark, sf01):
    rows = {r.branch: r.rows for r in prices.multi_sink_fan_out(spark, sf01).collect()}
    ticks = read_table(spark, sf01, "price_ticks")
    assert rows["ticks_per_ticker"] == ticks.select("ticker").distinct().count()
    assert rows["above_50"] == ticks.where("price > 50 AND NOT isnan(price)").count()
    assert rows["minute_minimum"] > 0
