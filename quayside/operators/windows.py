"""Event-time windows with a replayed watermark, and windowed aggregates.

A streaming engine tracks a watermark: the largest event time seen so far
minus an allowed delay. A row whose window has already ended at or before the
watermark is late and is dropped from that window. :func:`with_replayed_watermark`
computes, for a batch table, the watermark each row would have met when rows
arrive in order (``arrival_ts``, then a tie-breaking id): the largest event
time among strictly earlier rows minus the delay. The same rule then decides
lateness per window, which makes batch replays equal to the streaming result.

The watermark is a global running maximum. It is computed with
:func:`quayside.operators.ordered.scan_earlier` on one-second arrival segments,
so no step holds more than one segment of rows or one row per segment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.time import duration_ms
from quayside.operators import ordered

_SEG = "_arrival_segment"


def with_replayed_watermark(
    df: DataFrame,
    event_col: str,
    delay: str,
    order: Sequence[str] = ("arrival_ts", "seq"),
    id_cols: Sequence[str] | None = None,
    segment_ms: int = 1000,
) -> DataFrame:
    """Add ``watermark``: max ``event_col`` over earlier rows in arrival order, minus ``delay``.

    ``id_cols``, when given, first removes redelivered copies. ``watermark``
    is null for the first row.
    """
    if id_cols:
        # Map-side partial aggregation collapses redelivered copies before any shuffle.
        df = df.dropDuplicates(list(id_cols))
    d = df.withColumn(_SEG, ordered.time_segment(order[0], segment_ms))
    d = ordered.cluster_segments(d, [], _SEG)
    d = ordered.scan_earlier(d, [], list(order), [("_max_event", "max", F.col(event_col))], _SEG)
    wm = F.col("_max_event") - F.expr(f"INTERVAL {duration_ms(delay)} MILLISECONDS")
    return d.withColumn("watermark", wm).drop("_max_event", _SEG)


def assign_windows(df: DataFrame, time_col: str, size: str, slide: str | None = None) -> DataFrame:
    """Add ``window_start`` / ``window_end`` (half-open, epoch-aligned), one row per window.

    Sliding windows use Spark's ``window`` expression, which expands each row
    into ``size / slide`` windows in one projection.
    """
    w = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    return df.withColumn("_w", w).withColumn("window_start", F.col("_w.start")).withColumn(
        "window_end", F.col("_w.end")).drop("_w")


def drop_late(df: DataFrame) -> DataFrame:
    """Keep window rows whose window ends after the row's watermark."""
    return df.where(F.col("watermark").isNull() | (F.col("window_end") > F.col("watermark")))


def late_rows(df: DataFrame, event_col: str, size: str, delay: str, order=("arrival_ts", "seq"),
              id_cols=("shard", "seq")) -> DataFrame:
    """Rows a tumbling event-time window would drop, with their window end and watermark."""
    d = with_replayed_watermark(df, event_col, delay, order, id_cols)
    d = assign_windows(d, event_col, size)
    return d.where(F.col("window_end") <= F.col("watermark"))


def min_price(ticks: DataFrame, time_col: str, size: str, slide: str | None = None,
              delay: str | None = None, key: str = "ticker", value: str = "price",
              order=("arrival_ts", "seq"), id_cols=("shard", "seq")) -> DataFrame:
    """Minimum price per key and window; late rows are left out when ``delay`` is set.

    Spark's ``min`` skips nulls and orders NaN above every number, so a window
    is NaN only when all its non-null prices are NaN, and null when all are
    null. Being idempotent, the minimum is unchanged by redelivered copies, so
    they are removed only where the watermark needs them removed.
    """
    if delay:
        d = with_replayed_watermark(ticks.select(key, value, time_col, *order, *[c for c in id_cols if c not in order]),
                                    time_col, delay, order, id_cols)
        d = drop_late(assign_windows(d, time_col, size, slide))
    else:
        d = assign_windows(ticks.select(key, value, time_col), time_col, size, slide)
    return d.groupBy(key, "window_start", "window_end").agg(F.min(value).alias("min_price"))


def mean_half_up(value: str) -> Column:
    """Mean of a column with two decimals as ``decimal(6,2)``, rounded half up once, from the exact sum and count."""
    total, n = (F.sum(value) * 100).cast("decimal(30,0)"), F.count(value).cast("decimal(20,0)")
    hundredths = F.call_function("div", 2 * F.abs(total) + n, F.nullif(2 * n, F.lit(0)))
    return (F.signum(total.cast("double")).cast("int") * hundredths / F.lit(100)).cast("decimal(6,2)")


def avg_decimal(readings: DataFrame, key: str, time_col: str, size: str, slide: str | None = None,
                delay: str | None = None, value: str = "temperature",
                order=("arrival_ts", "reading_id"), id_cols=("reading_id",)) -> DataFrame:
    """Mean of non-null values per key and window as ``decimal(6,2)``, rounded half up."""
    cols = list(dict.fromkeys([key, value, time_col, *order, *id_cols]))
    if delay:
        d = with_replayed_watermark(readings.select(*cols), time_col, delay, order, id_cols)
        d = drop_late(assign_windows(d, time_col, size, slide))
    else:
        d = assign_windows(readings.select(*cols).dropDuplicates(list(id_cols)), time_col, size, slide)
    return d.groupBy(key, "window_start", "window_end").agg(
        mean_half_up(value).alias("avg_temperature"))


def room_summary(readings: DataFrame, size: str = "60 seconds", delay: str = "10 seconds") -> DataFrame:
    """Per room and event-time window: float mean, sample count, latest sample time.

    Samples are readings with a temperature; the watermark is replayed over
    the samples in arrival order.
    """
    samples = readings.where(F.col("temperature").isNotNull()).select(
        "room", "sensor_id", "temperature", "measurement_time", "arrival_ts", "reading_id")
    d = with_replayed_watermark(samples, "measurement_time", delay, ("arrival_ts", "reading_id"), ("reading_id",))
    return drop_late(assign_windows(d, "measurement_time", size))


def summarize(windowed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mean (double), count and latest time of samples per ``keys``."""
    return windowed.groupBy(*keys).agg(
        F.avg(F.col("temperature").cast("double")).alias("temperature"),
        F.count(F.lit(1)).alias("sample_count"),
        F.max("measurement_time").alias("last_sample_time"),
    )


def merge_summaries(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Combine partial summaries: count-weighted mean, summed count, latest time."""
    return parts.groupBy(*keys).agg(
        (F.sum(F.col("temperature") * F.col("sample_count")) / F.sum("sample_count")).alias("temperature"),
        F.sum("sample_count").cast("long").alias("sample_count"),
        F.max("last_sample_time").alias("last_sample_time"),
    )


def time_floor(col: str | Column, width: str) -> Column:
    ms = F.unix_millis(F.col(col) if isinstance(col, str) else col)
    w = duration_ms(width)
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(w)))


def with_event_time(df: DataFrame, col: str, delay: str = "10 seconds") -> DataFrame:
    """Use ``col`` as event time with ``delay`` of tolerated disorder (``"0 seconds"`` for in-order input).

    Zone-less timestamps are taken as UTC. On a batch frame the watermark is
    ignored by Spark; use :func:`with_replayed_watermark` to get the same
    lateness decisions in batch.
    """
    c = F.col(col)
    if dict(df.dtypes)[col] == "timestamp_ntz":
        c = F.convert_timezone(F.lit("UTC"), F.current_timezone(), c).cast("timestamp")
    return df.withColumn(col, c).withWatermark(col, delay)


def with_processing_time(df: DataFrame, source: str | None = "arrival_ts", name: str = "proc_time") -> DataFrame:
    """Attach a processing-time column: the envelope's arrival time when present, else the clock.

    Arrival time replays identically; ``current_timestamp()`` is fixed per
    micro-batch and differs on every run.
    """
    if source and source in df.columns:
        return df.withColumn(name, F.col(source))
    return df.withColumn(name, F.current_timestamp())


def window_starts_ms(time_col: str, size: str, slide: str | None = None) -> Column:
    """Epoch-ms starts of every half-open, epoch-aligned window holding ``time_col``."""
    size_ms = duration_ms(size)
    slide_ms = duration_ms(slide) if slide else size_ms
    if size_ms % slide_ms:
        raise ValueError("window size must be a multiple of the slide")
    ms = F.unix_millis(F.col(time_col))
    last = ms - F.pmod(ms, F.lit(slide_ms))
    first = last - F.lit(size_ms - slide_ms)
    return F.sequence(first, last, F.lit(slide_ms))


def branch_windows(df: DataFrame, branches: dict[str, tuple[str, str, str | None, bool]]) -> DataFrame:
    """One row per (input row, branch, window), for several window definitions at once.

    ``branches`` maps a branch name to ``(time_col, size, slide, late_rule)``.
    With ``late_rule`` a window only takes the row when it ends after the
    row's ``watermark`` column. Expanding all branches in one projection lets
    a single aggregation serve every branch, so the input is read, de-duplicated
    and shuffled once however many outputs the job has.
    """
    def open_after_watermark(size_ms: int):
        wm = F.unix_millis(F.col("watermark"))
        return lambda s: wm.isNull() | (s + F.lit(size_ms) > wm)

    def tag(name: str, size_ms: int):
        return lambda s: F.struct(F.lit(name).alias("branch"), s.alias("start_ms"),
                                  (s + F.lit(size_ms)).alias("end_ms"))

    items = []
    for name, (time_col, size, slide, late_rule) in branches.items():
        size_ms = duration_ms(size)
        starts = window_starts_ms(time_col, size, slide)
        if late_rule:
            starts = F.filter(starts, open_after_watermark(size_ms))
        items.append(F.transform(starts, tag(name, size_ms)))
    out = df.withColumn("_bw", F.explode(F.flatten(F.array(*items))))
    return out.select(
        "*", F.col("_bw.branch").alias("branch"),
        F.timestamp_millis(F.col("_bw.start_ms")).alias("window_start"),
        F.timestamp_millis(F.col("_bw.end_ms")).alias("window_end"),
    ).drop("_bw")


def late_rates(df: DataFrame, key: str, event_col: str, size: str, delay: str, period: str = "1 hour",
               order=("arrival_ts", "seq"), id_cols=("shard", "seq")) -> DataFrame:
    """Per key and period of arrival: rows, rows a tumbling window would drop as late, and their share.

    Useful to size a watermark delay: the share falls as the delay grows.
    """
    d = with_replayed_watermark(df, event_col, delay, order, id_cols)
    d = assign_windows(d, event_col, size)
    late = F.col("watermark").isNotNull() & (F.col("window_end") <= F.col("watermark"))
    per = d.groupBy(F.col(key), F.window(order[0], period).start.alias("period_start")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"))
    return per.withColumn("late_rate", F.col("late_rows") / F.col("rows"))
