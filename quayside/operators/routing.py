"""Stateless projections, filters and routing of rows to outputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def above_limit_predicate(c: Column, limit: float) -> Column:
    """``c > limit``, excluding null and NaN (Spark orders NaN above every number).

    Written as plain conjuncts so the Parquet reader can use the
    ``IsNotNull`` and ``GreaterThan`` parts to skip row groups.
    """
    return c.isNotNull() & ~F.isnan(c) & (c > F.lit(limit))


def above_limit(df: DataFrame, limit: float = 106.0, col: str = "speed") -> DataFrame:
    """Keep rows whose ``col`` is strictly above ``limit``."""
    return df.where(above_limit_predicate(F.col(col), limit))


def validate(df: DataFrame, message: str = "message", poison: str = "Poison", tag: str = "outcome") -> DataFrame:
    """Tag rows ``ERROR`` when ``message`` equals ``poison`` exactly, else ``SUCCESS``.

    The comparison is null-safe, so a null message is ``SUCCESS``.
    """
    return df.withColumn(tag, F.when(F.col(message).eqNullSafe(F.lit(poison)), F.lit("ERROR"))
                         .otherwise(F.lit("SUCCESS")))


def split(df: DataFrame, tag: str = "outcome", dead_value: str = "ERROR") -> tuple[DataFrame, DataFrame]:
    """Two complementary outputs by tag, the tag dropped from both."""
    is_dead = F.col(tag).eqNullSafe(F.lit(dead_value))
    return df.where(~is_dead).drop(tag), df.where(is_dead).drop(tag)


def read_as(df: DataFrame, schema) -> DataFrame:
    """Project rows onto a reader schema by field name; fields the reader lacks are dropped.

    Fields of the reader that the rows lack are added as nulls.
    """
    present = set(df.columns)
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) if f.name in present
            else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
    return df.select(*cols)


def run_sql(spark, inputs: dict, query: str, views: dict | None = None) -> DataFrame:
    """Name DataFrames as temporary views, define further views, and run a query.

    ``inputs`` maps view names to DataFrames (batch or streaming); ``views``
    maps names to ``SELECT`` statements defined in order. The result is a
    DataFrame for any sink.
    """
    for name, df in inputs.items():
        df.createOrReplaceTempView(name)
    for name, sql in (views or {}).items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {sql}")
    return spark.sql(query)


def fan_out(df: DataFrame, branches: dict, write) -> dict:
    """Run several branches over one source, each to its own sink.

    The source is checkpointed once (reliably, so a lost executor does not
    force a re-read of the input), then each ``branches[name](source)`` is
    passed to ``write(name, frame)``. Returns the written frames by name.
    """
    from quayside.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    source = df.checkpoint(eager=True)
    out = {}
    for name, build in branches.items():
        frame = build(source)
        write(name, frame)
        out[name] = frame
    return out
