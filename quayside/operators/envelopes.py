"""Transport envelopes: records with ``(shard, seq)`` identity and redelivered copies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def dedup_records(df: DataFrame, id_cols: Sequence[str] = ("shard", "seq"), watermark: str | None = None) -> DataFrame:
    """Keep each record once, identified by ``id_cols``.

    Redelivered copies are identical in every column, so any copy may be kept.
    On a stream pass ``watermark`` (for example ``"10 minutes"``) to bound the
    de-duplication state by event time on ``arrival_ts``; copies arriving
    further apart than that are no longer recognised.
    """
    if df.isStreaming and watermark:
        return df.withWatermark("arrival_ts", watermark).dropDuplicatesWithinWatermark(list(id_cols))
    return df.dropDuplicates(list(id_cols))
