"""Item history in batches and scaling replays on small made-up rows."""

import os
import tempfile

from pyspark.sql import functions as F

from quayside.operators import metrics


def test_changes_pause_the_scaler(spark):
    minute = lambda m: F.timestamp_seconds(F.lit(1_777_852_800) + F.lit(60) * m)
    alarms = spark.createDataFrame(
        [("a", m, "SCALE_OUT") for m in range(10, 18)] + [("b", 1, "SCALE_IN"), ("b", 7, "SCALE_IN"), ("b", 8, "SCALE_OUT"), ("off", 1, "SCALE_OUT")],
        "application string, m int, alarm string").withColumn("period_start", minute(F.col("m")))
    apps = spark.createDataFrame([("a", "RUNNING", 9, 2), ("b", "RUNNING", 2, 1), ("off", "READY", 4, 1)],
                                 "application string, status string, parallelism int, parallelism_per_kpu int")
    run = lambda **kw: sorted((r.application, r.period_start.minute, r.capacity, r.new_capacity, r.new_parallelism)
                              for r in metrics.replay_scaling(alarms, apps, **kw).collect())
    assert run() == [("a", 10, 5, 7, 14), ("a", 16, 7, 9, 18), ("b", 1, 2, 1, 1), ("b", 8, 1, 3, 3)]
    assert run(additive=False) == [("a", 10, 5, 10, 20), ("b", 1, 2, 1, 1), ("b", 8, 1, 2, 2)]
