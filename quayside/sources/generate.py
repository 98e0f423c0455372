"""Generated rows for demonstrations and load tests, reproducible at any parallelism.

Each field is an expression over ``xxhash64(id, seed, field name)``, so a
row's values depend only on its sequence number: repartitioning or re-running
gives the same data. Batch rows come from ``spark.range``; a stream comes from
the ``rate`` source, paced by ``rows_per_second``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Uniform:
    """A double drawn uniformly from ``[low, high)``, rounded to ``digits`` when given."""
    low: float
    high: float
    digits: int | None = None


@dataclass(frozen=True)
class Choice:
    """One of ``values``, picked uniformly."""
    values: tuple


@dataclass(frozen=True)
class Formatted:
    """``format_string(pattern, id % modulo)``, e.g. zero-padded ids like ``V%08d``."""
    pattern: str
    modulo: int


@dataclass(frozen=True)
class Letters:
    """``length`` random upper-case letters."""
    length: int


@dataclass(frozen=True)
class MapOf:
    """A map from fixed keys to generated values, e.g. sensor readings by name."""
    fields: tuple  # of (key, spec) pairs


@dataclass(frozen=True)
class ListOf:
    """A list of ``size`` generated values."""
    spec: object
    size: int


_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _unit(idc: Column, seed: int, name: str) -> Column:
    h = F.xxhash64(idc, F.lit(seed), F.lit(name))
    return (F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53)))


def field_expr(idc: Column, seed: int, name: str, spec) -> Column:
    u = _unit(idc, seed, name)
    if isinstance(spec, Uniform):
        v = F.lit(spec.low) + u * F.lit(spec.high - spec.low)
        return F.round(v, spec.digits) if spec.digits is not None else v
    if isinstance(spec, Choice):
        arr = F.array(*[F.lit(x) for x in spec.values])
        return F.element_at(arr, (F.floor(u * len(spec.values)) + 1).cast("int"))
    if isinstance(spec, Formatted):
        return F.format_string(spec.pattern, F.pmod(idc, F.lit(spec.modulo)))
    if isinstance(spec, Letters):
        picks = F.transform(F.sequence(F.lit(1), F.lit(spec.length)), lambda i: F.substring(
            F.lit(_ALPHABET), (F.pmod(F.xxhash64(idc, F.lit(seed), F.lit(name), i), F.lit(26)) + 1).cast("int"), 1))
        return F.array_join(picks, "")
    if isinstance(spec, MapOf):
        return F.create_map(*[x for k, sub in spec.fields
                              for x in (F.lit(k), field_expr(idc, seed, f"{name}.{k}", sub))])
    if isinstance(spec, ListOf):
        return F.array(*[field_expr(idc, seed, f"{name}[{i}]", spec.spec) for i in range(spec.size)])
    if spec == "now":
        return F.current_timestamp()
    if isinstance(spec, Column):
        return spec
    raise ValueError(f"unsupported field spec {spec!r}")


def generate(spark: SparkSession, fields: dict, rows: int | None = None, rows_per_second: int | None = None,
             seed: int = 0) -> DataFrame:
    """Rows with ``seq`` and the given fields: ``rows`` of them in batch, or a paced stream."""
    if rows is not None:
        base = spark.range(rows).withColumnRenamed("id", "seq")
    elif rows_per_second:
        base = (spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
                .select(F.col("value").alias("seq")))
    else:
        raise ValueError("give rows (batch) or rows_per_second (stream)")
    idc = F.col("seq")
    return base.select("seq", *[field_expr(idc, seed, n, s).alias(n) for n, s in fields.items()])
