"""Order-dependent scans that stay parallel when one key is very hot.

A plain ``Window.partitionBy(key).orderBy(t)`` sends every row of a key to one
task. When one key holds a large share of the data (one drive, one ticker, or
the whole stream for a global watermark), that task becomes the job.

:func:`scan_earlier` computes "aggregate over the strictly earlier rows of the
same key" in two levels instead:

1. rows are cut into ``(key, bucket)`` segments, where ``bucket`` is a coarse
   time bucket that never decreases along the order; a window over
   ``partitionBy(key, bucket)`` handles everything inside a segment, and hashing
   on ``(key, bucket)`` spreads a hot key over all tasks;
2. a per-segment summary (one row per ``(key, bucket)``, so its size is bounded
   by the time span divided by the bucket width, not by the row count) is
   scanned across buckets and joined back as the carry-in of each segment.

Supported aggregates are associative: ``last`` (last non-null value),
``max`` and ``sum`` (0 when there is no earlier row).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.session import checkpoint_root

_B = "_seg_bucket"


#: Bytes of input per partition aimed for when a job sizes its own shuffles.
TARGET_PARTITION_BYTES = 128 * 1024 * 1024
#: The optimizer takes rows of unknown size, such as rows built in memory, for 2**63 bytes and scales that with the
#: columns kept. From this size on (4 PiB), an estimate means unknown.
UNKNOWN_BYTES = 2**52


def partitions_for(df: DataFrame, target_bytes: int = TARGET_PARTITION_BYTES) -> int:
    """Shuffle partitions for ``df``: its estimated size over ``target_bytes``, at least one per core.

    The estimate is the optimizer's size statistic (file sizes scaled by the
    columns kept), so a partition stays near ``target_bytes`` at any scale. Where
    the optimizer knows no size, the session's setting applies.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    configured = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return max(cores, configured if size >= UNKNOWN_BYTES else math.ceil(size / target_bytes))


def checkpoint_clustered(df: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Checkpoint ``df`` reliably and keep its hash partitioning for later steps.

    Adaptive execution hides a plan's partitioning from ``checkpoint``, which
    would make every later keyed step shuffle the checkpointed rows again. The
    checkpoint job is therefore planned without it, with its shuffles sized by
    :func:`partitions_for`; both settings are restored right after, so every
    later step still re-plans adaptively. ``source`` names the rows whose size
    counts instead of that of ``df``: columns taken from a wide parsed struct
    look far smaller to the optimizer than they are.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    saved = {k: spark.conf.get(k, None) for k in ("spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")}
    n = partitions_for(df if source is None else source)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        return df.checkpoint(eager=True)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def scan_earlier(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    specs: Sequence[tuple[str, str, Column]],
    bucket: str,
    descending: bool = False,
) -> DataFrame:
    """Add one column per spec: the aggregate over strictly earlier rows.

    ``specs`` holds ``(name, kind, value)`` with kind ``"last"`` (the value of
    the latest earlier row whose value is not null), ``"max"`` or ``"sum"``.
    With ``descending`` the order is reversed, so "earlier" means later. ``bucket``
    names a column that is non-decreasing in ``order`` within each key (see
    :func:`time_segment`); rows tied in ``order`` must not occur, and key and
    bucket values must not be null.

    If the input is already hash-partitioned on ``(*keys, bucket)`` (see
    :func:`cluster_segments`), the segment window and the summary reuse that
    partitioning and the rows themselves are shuffled only once. The input is
    checkpointed (eagerly, into ``spark.checkpoint.dir``) so that both
    consumers read it once; this is a batch operator.
    """
    # Keys and bucket get private names: the checkpoint below then records a
    # partitioning on exactly the attributes it outputs.
    d = df
    for name, _kind, value in specs:
        d = d.withColumn(f"_val_{name}", value)
    key_names = list(keys)
    keys = [f"_seg_key{i}" for i in range(len(key_names))]
    for src, dst in zip(key_names, keys):
        d = d.withColumnRenamed(src, dst)
    order_cols = [F.col(c).desc() if descending else F.col(c) for c in order]
    bucket_order = F.col(_B).desc() if descending else F.col(_B)
    d = d.withColumnRenamed(bucket, _B)
    # The rows feed two consumers (the in-segment window and the segment
    # summary). A reliable checkpoint computes them once, keeps their hash
    # partitioning for both, and cuts the lineage back to the source.
    d = checkpoint_clustered(d)

    seg = Window.partitionBy(*keys, _B).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    for name, kind, _ in specs:
        d = d.withColumn(f"_in_{name}", _running(kind, F.col(f"_val_{name}")).over(seg))

    aggs = []
    for name, kind, _ in specs:
        v = F.col(f"_val_{name}")
        if kind == "last":
            pick = F.min_by if descending else F.max_by
            key = F.struct(*[F.col(c) for c in order])
            aggs.append(pick(v, F.when(v.isNotNull(), key)).alias(f"_seg_{name}"))
        elif kind == "max":
            aggs.append(F.max(v).alias(f"_seg_{name}"))
        elif kind == "sum":
            aggs.append(F.sum(v).alias(f"_seg_{name}"))
        else:
            raise ValueError(f"unknown scan kind {kind!r}")
    summary = d.groupBy(*keys, _B).agg(*aggs)
    if keys:
        # One task per key, over one row per segment of that key.
        across = Window.partitionBy(*keys).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
        carry_cols = [_running(kind, F.col(f"_seg_{name}")).over(across).alias(f"_carry_{name}")
                      for name, kind, _ in specs]
        carry = summary.select(*keys, _B, *carry_cols)
    else:
        carry = _keyless_carry(summary, specs, bucket_order, descending)

    # A plain equi-join on the clustering columns: the big side is already
    # hash-partitioned on them, so only the small carry table moves.
    out = d.join(carry, [*keys, _B], "left")
    for name, kind, _ in specs:
        out = out.withColumn(name, _merge(kind, F.col(f"_in_{name}"), F.col(f"_carry_{name}")))
    drop = []
    for name, _, _ in specs:
        drop += [f"_val_{name}", f"_in_{name}", f"_carry_{name}"]
    out = out.drop(*drop).withColumnRenamed(_B, bucket)
    for src, dst in zip(key_names, keys):
        out = out.withColumnRenamed(dst, src)
    return out


#: Session setting that overrides the default segment width of keyed scans, in milliseconds.
SEGMENT_CONF = "spark.quayside.segment.ms"


#: Segments per coarse group in keyless scans (an hour of one-second segments).
COARSE_SEGMENTS = 3600


def _running(kind: str, c: Column) -> Column:
    return {"last": F.last(c, ignorenulls=True), "max": F.max(c), "sum": F.sum(c)}[kind]


def _merge(kind: str, inner: Column, carried: Column) -> Column:
    if kind == "last":
        return F.coalesce(inner, carried)
    if kind == "max":
        return F.greatest(inner, carried)
    return F.coalesce(inner, F.lit(0)) + F.coalesce(carried, F.lit(0))


def _keyless_carry(summary: DataFrame, specs, bucket_order: Column, descending: bool) -> DataFrame:
    """Carry-in per segment when there is no key, in two levels.

    Segments are grouped into coarse groups of :data:`COARSE_SEGMENTS`; a
    window inside each group (parallel across groups) and a window over one
    row per group (one task, a few thousand rows per year of one-second
    segments) replace a single window over every segment.
    """
    s = summary.withColumn("_coarse", F.floor(F.col(_B) / COARSE_SEGMENTS).cast("long"))
    within = Window.partitionBy("_coarse").orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    inner = s.select("_coarse", _B, *[_running(kind, F.col(f"_seg_{name}")).over(within).alias(f"_w_{name}")
                                      for name, kind, _ in specs])
    pick = F.min_by if descending else F.max_by
    group_aggs = []
    for name, kind, _ in specs:
        v = F.col(f"_seg_{name}")
        if kind == "last":
            group_aggs.append(pick(v, F.when(v.isNotNull(), F.col(_B))).alias(f"_g_{name}"))
        else:
            group_aggs.append((F.max(v) if kind == "max" else F.sum(v)).alias(f"_g_{name}"))
    groups = s.groupBy("_coarse").agg(*group_aggs)
    group_order = F.col("_coarse").desc() if descending else F.col("_coarse")
    across = Window.orderBy(group_order).rowsBetween(Window.unboundedPreceding, -1)
    group_carry = groups.select("_coarse", *[_running(kind, F.col(f"_g_{name}")).over(across).alias(f"_gc_{name}")
                                             for name, kind, _ in specs])
    joined = inner.join(group_carry, "_coarse", "left")
    return joined.select(_B, *[_merge(kind, F.col(f"_w_{name}"), F.col(f"_gc_{name}")).alias(f"_carry_{name}")
                               for name, kind, _ in specs])


def segment_width(spark, default_ms: int) -> int:
    """Segment width for keyed scans: ``spark.quayside.segment.ms`` when set, else ``default_ms``.

    Pick it so one key's rows within one segment stay well under a task's
    memory at the busiest key's rate (for example 1000 ms for a key that
    carries gigabytes per minute); narrower segments only make the
    per-segment summary longer.
    """
    value = spark.conf.get(SEGMENT_CONF, None)
    return int(value) if value else default_ms


def time_segment(ts: str, width_ms: int) -> Column:
    """Epoch-aligned segment number of a timestamp column, for :func:`scan_earlier`."""
    return F.floor(F.unix_millis(F.col(ts)) / F.lit(width_ms)).cast("long")


def cluster_segments(df: DataFrame, keys: Sequence[str], bucket: str) -> DataFrame:
    """Hash-partition rows on ``(*keys, bucket)`` once, for every later step to reuse."""
    return df.repartition(*[F.col(k) for k in keys], F.col(bucket))
