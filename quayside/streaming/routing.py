"""Routing a stream to several sinks from one query."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.streaming import runner


def split_to_folders(df: DataFrame, tag: str, outputs: dict[str, str], checkpoint: str,
                     fmt: str = "parquet", available_now: bool = True) -> StreamingQuery:
    """Write each micro-batch's rows to the folder named by their ``tag`` value; the tag is dropped.

    One query, one checkpoint: every row lands in exactly one output. The
    batch is persisted while its outputs are written so the source is read
    once per batch, and each write carries the batch id so a replayed batch
    after a failure replaces its own files instead of adding copies. A tag
    without an output fails the query before anything of its batch is written.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            listed = reduce(or_, (F.col(tag).eqNullSafe(F.lit(value)) for value in outputs))
            unlisted = batch.where(~listed).select(tag).first()
            if unlisted:
                raise ValueError(f"no output for {tag} = {unlisted[0]!r}")
            for value, folder in outputs.items():
                part = batch.where(F.col(tag).eqNullSafe(F.lit(value))).drop(tag)
                (part.write.mode("overwrite").format(fmt).save(f"{folder.rstrip('/')}/batch={batch_id}"))
        finally:
            batch.unpersist()

    return runner.start_foreach_batch(df, write, checkpoint, available_now=available_now)


def fan_out_stream(df: DataFrame, branches: dict[str, Callable[[DataFrame], DataFrame]], root: str,
                   checkpoint: str, fmt: str = "parquet", available_now: bool = True) -> StreamingQuery:
    """Run stateless branches over each micro-batch of one source, each to its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for name, build in branches.items():
                build(batch).write.mode("overwrite").format(fmt).save(f"{root.rstrip('/')}/{name}/batch={batch_id}")
        finally:
            batch.unpersist()

    return runner.start_foreach_batch(df, write, checkpoint, available_now=available_now)
