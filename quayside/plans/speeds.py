"""Jobs over the speed sensor stream (``speed_records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import routing, running
from quayside.session import new_run_dir
from quayside.sinks import files
from quayside.sources.tables import read_table

SPEED_LIMIT = 106.0
ORDER = ["arrival_ts", "seq"]


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "speed_records")


def stage_counters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records received and records kept by the speed-limit filter."""
    r = _records(spark, base_dir)
    return running.stage_counts(r, routing.above_limit_predicate(F.col("speed"), SPEED_LIMIT))


def speed_limit_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and moving-average speed before and after the speed-limit filter."""
    r = _records(spark, base_dir).dropDuplicates(["seq"]).select("seq", "record_id", "arrival_ts", "speed")
    # The filtered records go on to their stream; the stage counters are
    # published as observed metrics of that write.
    kept = running.observe_stage(routing.above_limit(r, SPEED_LIMIT), "speed_filter_kept")
    after = files.land_and_read(spark, kept, new_run_dir(spark, "speeding_records"))

    def stage(name: str, df: DataFrame) -> DataFrame:
        terms = running.ewma_terms(df, "speed", ORDER, "arrival_ts")
        return terms.agg(
            F.lit(name).alias("stage"),
            F.count(F.lit(1)).alias("records"),
            F.coalesce(F.sum("ewma_term"), F.lit(0.0)).alias("ewma_speed"),
        )

    return stage("before", r).unionByName(stage("after", after))


def speed_ewma(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moving average of speed per record id, in arrival order."""
    r = _records(spark, base_dir).dropDuplicates(["seq"])
    r = r.where(F.col("speed").isNotNull() & ~F.isnan("speed"))
    out = running.ewma_per_row(r, "record_id", "speed", ORDER, "arrival_ts")
    return out.select("seq", "record_id", "speed", F.col("ewma").alias("ewma_speed"))
