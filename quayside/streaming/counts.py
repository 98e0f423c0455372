"""Running counts per key on a stream, one output row per input row."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StructField, StructType

from quayside.session import ship_package


def running_count_stream(df: DataFrame, key: str, order: list[str], keep: list[str]) -> DataFrame:
    """Add ``running_count`` per ``key`` across micro-batches; the count is keyed state.

    An update-mode ``count`` would emit once per key and batch; this emits
    every row with its position, in ``order`` within a batch.
    """
    ship_package(df.sparkSession)
    fields = [df.schema[c] for c in keep] + [StructField("running_count", LongType())]
    out_schema = StructType(fields)
    state_schema = StructType([StructField("count", LongType())])

    def run(k: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(frames), ignore_index=True).sort_values(order, kind="stable")
        start = int(state.get[0]) if state.exists else 0
        out = rows[keep].copy()
        out["running_count"] = np.arange(start + 1, start + 1 + len(rows), dtype=np.int64)
        state.update((start + len(rows),))
        yield out

    return df.groupBy(key).applyInPandasWithState(run, out_schema, state_schema, "append",
                                                  GroupStateTimeout.NoTimeout)
