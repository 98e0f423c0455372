"""Streams into partitioned tables: append, upsert or partition overwrite per micro-batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quayside.sinks import tables
from quayside.streaming import runner


def stream_to_table(stream: DataFrame, path: str, checkpoint: str, partition_by: Sequence[str],
                    mode: str = "append", keys: Sequence[str] | None = None,
                    order_by: Sequence[str] | None = None, id_cols: Sequence[str] | None = None,
                    available_now: bool = True, every: str = "60 seconds") -> StreamingQuery:
    """Commit each micro-batch to the table at ``path`` with :func:`quayside.sinks.tables.write_table`.

    A batch replayed after a failure is harmless: upserts keep the latest row
    by ``order_by``, partition overwrites write the same partitions again, and
    appends skip stored ``id_cols``. Appends without ``id_cols`` keep repeated
    rows: they go through Spark's file sink, whose log in the table folder
    commits each batch once and tells readers which files count. Such a table
    takes no other writer.
    """
    if mode not in tables.MODES:
        raise ValueError(f"unknown write mode {mode!r}; expected one of {tables.MODES}")
    if mode == "append" and not id_cols:
        return runner.start_to_files(stream, path, checkpoint, partition_by=list(partition_by),
                                     available_now=available_now, every=every)

    def commit(batch: DataFrame, batch_id: int) -> None:
        tables.write_table(batch, path, partition_by, mode=mode, keys=keys, order_by=order_by, id_cols=id_cols)

    return runner.start_foreach_batch(stream, commit, checkpoint, available_now=available_now, every=every)
