"""Plan shapes that matter at scale: pushdown, pruning and shuffles of the big side."""

import re

from pyspark.sql import functions as F

from quayside.operators import driving, routing
from quayside.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, sf01):
    ticks = read_table(spark, sf01, "price_ticks")
    plan = _plan(routing.above_limit(ticks, 50.0, "price").select("event_time", "ticker"))
    assert "GreaterThan(price,50.0)" in plan
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == ["event_time", "price", "ticker"]


def test_ordered_scan_shuffles_only_the_small_side(spark, sf01):
    raw = read_table(spark, sf01, "telemetry_records")
    hist = driving.with_history(driving.decoded_records(raw))
    plan = _plan(hist)
    # Rows were clustered and checkpointed once; from there only the per-segment
    # carry table is exchanged on the clustering keys.
    assert "FileScan" not in plan
    assert len(re.findall(r"Exchange hashpartitioning\(_seg_key0#\d+L, _seg_bucket#\d+L", plan)) == 1


def test_decode_reads_only_envelope_columns(spark, sf01):
    raw = read_table(spark, sf01, "telemetry_records")
    plan = _plan(driving.detect_overspeed(raw).select("seq", F.col("velocity")))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "partition_key" not in schema


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def test_payloads_are_parsed_once(spark, sf01):
    from quayside.plans import trades

    raw = read_table(spark, sf01, "telemetry_records")
    for df in (driving.detect_overspeed(raw), trades.trade_dead_letters(spark, sf01)):
        assert _plan(df).count("from_json(") == 1
