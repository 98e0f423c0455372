"""Jobs over the user message stream (``user_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from quayside.operators import payloads, routing
from quayside.session import new_run_dir
from quayside.sinks import files
from quayside.sources.tables import read_table

#: Table schema both the source and the sink topic declare.
RELAY_SCHEMA = StructType([
    StructField("user_name", StringType()),
    StructField("message", StringType()),
    StructField("ts", TimestampType()),
])


def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "user_messages")


def dead_letter_routing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tag messages, write the main and dead-letter outputs, and return both read back.

    One write partitioned by the tag lands every row in exactly one of the two
    output folders in a single pass; the tag lives only in the folder name.
    """
    msgs = _messages(spark, base_dir)
    tagged = routing.validate(msgs)
    out = new_run_dir(spark, "dead_letter_routing")
    files.write_partitioned(tagged, out, ["outcome"], fmt="parquet")
    schema = StructType(msgs.schema.fields + [StructField("outcome", StringType())])
    return files.read_partitioned(spark, out, schema, fmt="parquet").select(
        "message_id", "user_name", "message", "ts", "a_number", "outcome")


def dead_letter_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages, dead-lettered messages and their ratio per minute of message time."""
    msgs = routing.validate(_messages(spark, base_dir).dropDuplicates(["message_id"]))
    w = msgs.withColumn("minute", F.window("ts", "60 seconds").start)
    agg = w.groupBy("minute").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("outcome") == "ERROR").alias("errors"),
    )
    return agg.withColumn("error_rate", F.col("errors") / F.col("messages"))


def user_message_relay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relay messages through the declared schema to a JSON sink topic, returned as read back."""
    src = _messages(spark, base_dir)
    rows = payloads.conform(src.select("user_name", "message", "ts"), RELAY_SCHEMA, enforce_not_null=False)
    topic = new_run_dir(spark, "user_message_relay")
    payloads.encode_json(rows, "value").select("value").write.text(topic)
    return payloads.decode_json(spark.read.text(topic), RELAY_SCHEMA, "value")
