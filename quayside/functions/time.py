"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_ms(ts: Column | str) -> Column:
    return F.unix_millis(F.col(ts) if isinstance(ts, str) else ts)


def utc_wall_clock(ts: Column | str) -> Column:
    """The UTC wall-clock time of an instant, as ``timestamp_ntz``.

    Counted from the epoch, so neither the session time zone nor its changes
    between summer and winter time play a part.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    seconds = (F.unix_micros(col).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def utc_format(ts: Column | str, pattern: str) -> Column:
    """``date_format`` of an instant in UTC, e.g. ``yyyy-MM-dd--HH``."""
    return F.date_format(utc_wall_clock(ts), pattern)


def iso_utc_ms(ts: Column | str) -> Column:
    """ISO-8601 UTC text with milliseconds: ``2026-05-04T00:00:20.451Z``."""
    return utc_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def floor_time(ts: Column | str, width_ms: int) -> Column:
    """Start of the epoch-aligned bucket of ``width_ms`` holding ``ts``."""
    ms = epoch_ms(ts)
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(width_ms)))


def duration_ms(text: str) -> int:
    """Milliseconds of a duration such as ``"30 seconds"``, ``"5 s"``, ``"100 ms"``."""
    parts = text.strip().split()
    if len(parts) == 1:
        num, unit = parts[0], "ms"
    else:
        num, unit = parts[0], parts[1].lower()
    n = float(num)
    scale = {
        "ms": 1, "millisecond": 1, "milliseconds": 1,
        "s": 1000, "sec": 1000, "second": 1000, "seconds": 1000,
        "m": 60_000, "min": 60_000, "minute": 60_000, "minutes": 60_000,
        "h": 3_600_000, "hour": 3_600_000, "hours": 3_600_000,
        "d": 86_400_000, "day": 86_400_000, "days": 86_400_000,
    }[unit]
    return int(n * scale)
