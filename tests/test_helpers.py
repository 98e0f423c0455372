"""Sources, sinks and small helpers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from quayside.operators import routing, windows
from quayside.sources import generate


def test_generated_rows_do_not_depend_on_partitioning(spark):
    fields = {"ticker": generate.Choice(("KXM", "QVRA", "TIBR")), "price": generate.Uniform(10, 100, 2),
              "vin": generate.Formatted("V%08d", 100)}
    a = generate.generate(spark, fields, rows=200, seed=7)
    b = generate.generate(spark, fields, rows=200, seed=7).repartition(13)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.where((F.col("price") < 10) | (F.col("price") >= 100)).count() == 0


def test_generated_strings_maps_and_lists(spark):
    fields = {"id": generate.Letters(8),
              "sensors": generate.MapOf((("speed", generate.Uniform(0, 120, 0)), ("rpm", generate.Uniform(1000, 10000, 0)))),
              "lights": generate.ListOf(generate.Choice(("OIL", "TIRE", "ENGINE")), 2)}
    rows = generate.generate(spark, fields, rows=50, seed=1).collect()
    assert all(len(r.id) == 8 and r.id.isalpha() and r.id.isupper() for r in rows)
    assert all(set(r.sensors) == {"speed", "rpm"} and 0 <= r.sensors["speed"] < 120 for r in rows)
    assert all(len(r.lights) == 2 and set(r.lights) <= {"OIL", "TIRE", "ENGINE"} for r in rows)
    assert len({r.id for r in rows}) > 40


def test_read_as_drops_and_fills(spark):
    df = spark.createDataFrame([(1, "x", 2.0)], "a long, b string, extra double")
    reader = StructType([StructField("b", StringType()), StructField("a", LongType()), StructField("c", StringType())])
    row = routing.read_as(df, reader).collect()[0]
    assert tuple(row) == ("x", 1, None)


def test_run_sql_views(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "x long")
    out = routing.run_sql(spark, {"nums": df}, "SELECT sum(x) AS s FROM big", views={"big": "SELECT x FROM nums WHERE x > 1"})
    assert out.collect()[0].s == 5


def test_event_time_helpers(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 0, 0),)], "ts timestamp_ntz")
    out = windows.with_event_time(df, "ts", "5 seconds")
    assert dict(out.dtypes)["ts"] == "timestamp"
    assert windows.with_processing_time(df, None).columns[-1] == "proc_time"


def test_recommended_settings_leave_explicit_ones(spark):
    from quayside.session import apply_recommended

    applied = apply_recommended(spark)
    assert "spark.sql.shuffle.partitions" not in applied
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
