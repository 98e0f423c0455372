"""What jobs leave behind besides the rows they return: markers, messages, counts and tables that survive restarts."""

import json
import os

from pyspark.sql import functions as F

from quayside.plans import prices
from quayside.sources.tables import read_table
from quayside.streaming import runner


def _stream(spark, folder):
    return spark.readStream.schema(spark.read.parquet(folder).schema).parquet(folder)


def test_each_window_branch_has_its_own_keyed_stream(spark, sf001, tmp_path):
    minimums = prices.deliver_window_minimums(spark, sf001, str(tmp_path))
    for branch in ("event_tumbling", "event_sliding", "proc_tumbling", "proc_sliding"):
        records = spark.read.parquet(str(tmp_path / "streams" / f"branch={branch}")).collect()
        assert len(records) == minimums.where(F.col("branch") == branch).count() > 0
        assert all(json.loads(r.value)["ticker"] == r.partition_key for r in records)


def test_appends_go_on_after_a_restart_and_keep_repeats(spark, sf001, tmp_path):
    src, table, checkpoint = (str(tmp_path / n) for n in ("src", "table", "checkpoint"))
    ticks = read_table(spark, sf001, "price_ticks").limit(50)
    for stored in (50, 100):
        ticks.write.mode("append").parquet(src)
        for _ in range(2):
            prices.append_prices(_stream(spark, src), table, checkpoint)
            assert spark.read.parquet(table).count() == stored


def test_stock_relay_resumes(spark, tmp_path):
    src, topic, checkpoint = (str(tmp_path / n) for n in ("src", "topic", "checkpoint"))
    for seq in (1, 2):
        # A made-up stock message.
        value = json.dumps({"event_time": "2026-05-04T00:00:00.000", "ticker": "AAA", "price": 1.5 * seq})
        spark.createDataFrame([(0, seq, value)], "shard int, seq long, value string").write.mode("append").parquet(src)
        runner.run_to_end(prices.run_stock_relay(_stream(spark, src), topic, checkpoint))
        sent = [json.loads(r.value)["price"] for r in spark.read.parquet(topic).collect()]
        assert sorted(sent) == [1.5 * n for n in range(1, seq + 1)]
