"""Time series from a running stream, in order per series across batches and restarts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quayside.functions.time import duration_ms
from quayside.session import ship_package
from quayside.sinks import series as sink
from quayside.streaming import runner

_SAMPLE = "metric string, labels string, ts_ms long, value double"


def with_lateness(samples: DataFrame, forget_after: str | None = "1 hour") -> DataFrame:
    """Add ``late``: a newer sample of the series came in an earlier batch, so that a time-series store would refuse this one.

    The newest time of each series is keyed state, forgotten when the series has
    been silent for ``forget_after``. A query with such a limit never runs out of
    batches; None keeps every series, which suits runs that end.
    """
    ship_package(samples.sparkSession)

    def compare(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if forget_after and state.hasTimedOut:
            state.remove()
            return
        sent = state.get[0] if state.exists else None
        newest = sent
        for frame in frames:
            newest = int(frame["ts_ms"].max()) if newest is None else max(newest, int(frame["ts_ms"].max()))
            yield frame[["metric", "labels", "ts_ms", "value"]].assign(late=False if sent is None else frame["ts_ms"] < sent)
        state.update((newest,))
        if forget_after:
            state.setTimeoutDuration(duration_ms(forget_after))

    keyed = samples.select(
        sink.series_key(F.col("metric"), F.col("labels")).alias("series"), "metric", F.to_json("labels").alias("labels"), "ts_ms", "value")
    marked = keyed.groupBy("series").applyInPandasWithState(
        compare, f"{_SAMPLE}, late boolean", "newest long", "append",
        GroupStateTimeout.ProcessingTimeTimeout if forget_after else GroupStateTimeout.NoTimeout)
    return marked.withColumn("labels", F.from_json("labels", "map<string,string>"))


def run_series_service(samples: DataFrame, client_factory: Callable[[], object], path: str, checkpoint: str,
                       forget_after: str = "1 hour", available_now: bool = True, every: str = "10 seconds") -> StreamingQuery:
    """Send a stream of samples to a time-series store; receipts go to ``path/receipts``, one folder per batch.

    Late samples are not sent, their receipts say DISCARDED. A batch is landed
    before it is sent. One repeated after a failure is sent again from the same
    state, and replaces its receipts. With ``available_now`` the query ends when
    all samples are sent, and forgets no series; a checkpoint belongs to either
    kind of run.
    """
    def send(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        landed = f"{path}/samples/batch={batch_id}"
        batch.write.mode("overwrite").parquet(landed)
        marked = spark.read.schema(batch.schema).parquet(landed)
        late = marked.where("late").drop("late").withColumns({"status": F.lit("DISCARDED"), "opens_request": F.lit(False)})
        receipts = sink.send_series(marked.where("NOT late").drop("late"), client_factory).unionByName(late)
        receipts.write.mode("overwrite").parquet(f"{path}/receipts/batch={batch_id}")

    return runner.start_foreach_batch(with_lateness(samples, None if available_now else forget_after), send, checkpoint, available_now=available_now, every=every)
