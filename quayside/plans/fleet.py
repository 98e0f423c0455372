"""Jobs over fleet metrics (``app_metrics``) and the application list (``applications``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import metrics
from quayside.session import new_run_dir
from quayside.sinks import files
from quayside.sources.tables import read_table

ALARM_METRIC = "cpu_utilization"


def _samples(spark: SparkSession, base_dir: str, metric: str | None = None) -> DataFrame:
    """Metric samples, repeats removed; filtering by metric first lets the scan skip the rest."""
    samples = read_table(spark, base_dir, "app_metrics")
    if metric:
        samples = samples.where(F.col("metric") == metric)
    return samples.dropDuplicates(["sample_id"])


def metric_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average, maximum, minimum, sum and count of each metric per 60 s period."""
    return metrics.metric_rollup(_samples(spark, base_dir)).select(
        "application", "metric", "period_start", "avg_value", "max_value", "min_value", "sum_value", "samples")


def _alarms(cpu_samples: DataFrame) -> DataFrame:
    return metrics.threshold_alarms(metrics.metric_rollup(cpu_samples))


def threshold_alarms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scale-out and scale-in alarms: 5 of the last 5 CPU periods above 80 or at most 20."""
    return _alarms(_samples(spark, base_dir, ALARM_METRIC)).select("application", "period_start", "alarm", "breaches")


def capacity_recommendation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recommended capacity and parallelism for applications in alarm, written to a table and read back."""
    latest = metrics.latest_alarm(_alarms(_samples(spark, base_dir, ALARM_METRIC)))
    apps = read_table(spark, base_dir, "applications").where(F.col("parallelism").isNotNull())
    rec = metrics.recommend_capacity(apps.join(latest, "application", "inner"))
    rec = rec.select("application", "alarm", "capacity", "new_capacity", "new_parallelism")
    return files.land_and_read(spark, rec, new_run_dir(spark, "capacity"))


def autoscaling_recommendation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fleet autoscaling job: period roll-up, alarms and a recommendation per application.

    The three stages are written as tables under a fresh run folder, each
    computed once: the alarms read the written roll-up, and the
    recommendation reads the written alarms.
    """
    out = new_run_dir(spark, "autoscaling")
    samples = _samples(spark, base_dir)
    metrics.metric_rollup(samples).write.parquet(f"{out}/periods")
    periods = spark.read.parquet(f"{out}/periods")
    metrics.threshold_alarms(periods.where(F.col("metric") == ALARM_METRIC)).write.parquet(f"{out}/alarms")
    alarms = spark.read.parquet(f"{out}/alarms")
    apps = read_table(spark, base_dir, "applications")
    latest = metrics.latest_alarm(alarms)
    joined = apps.join(latest, "application", "left").withColumn(
        "alarm", F.when(F.col("status") == "RUNNING", F.col("alarm")))
    rec = metrics.recommend_capacity(joined).select(
        "application", "status", "alarm", "capacity", "new_capacity", "new_parallelism")
    rec.write.parquet(f"{out}/recommendations")
    return spark.read.parquet(f"{out}/recommendations")


def autoscaling_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each application would have scaled under the recorded load, with a pause after every change."""
    return metrics.replay_scaling(threshold_alarms(spark, base_dir), read_table(spark, base_dir, "applications"))


def scaling_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settings of a daily scaling schedule for every running application, from its recorded load."""
    return metrics.scaling_schedule(_samples(spark, base_dir, ALARM_METRIC), read_table(spark, base_dir, "applications"))
