"""Delivery of rows to external systems from the executors, in bounded batches.

Each partition opens one client, sends its rows synchronously in batches of
at most ``batch_size`` and closes the client. A send that raises fails the
task, so Spark retries it and, past the retry limit, fails the job: delivery
is at-least-once, and every record carries a stable id so the receiver can
drop repeats. Sending runs in ``mapInPandas`` (Arrow batches), and the
receipts it returns are written once by the caller so that later actions do
not send again.

Record bodies are built beforehand as text columns (``to_json`` and friends,
inside the JVM); the Python side only batches and sends them. A client is
any object with ``send(bodies: list[str]) -> None`` and ``close()``;
:class:`DirectoryClient` writes each batch as one text file with a body per
line into a shared folder, which is how the jobs here run without a broker.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from quayside.session import local_path, ship_package


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``folder``, a local path or the URI of a shared store, and its path there."""
    return fs.FileSystem.from_uri(folder if "://" in folder else os.path.abspath(local_path(folder)))


class DirectoryClient:
    """Writes each sent batch as one JSON-lines file in ``folder``: a local path, or a URI of a shared store."""

    def __init__(self, folder: str):
        self.store, self.folder = open_folder(folder)
        self.store.create_dir(self.folder, recursive=True)

    def send(self, bodies: list[str]) -> None:
        name = uuid.uuid4().hex
        with self.store.open_output_stream(f"{self.folder}/.{name}.tmp", compression=None) as out:
            out.write("".join(f"{body}\n" for body in bodies).encode("utf-8"))
        self.store.move(f"{self.folder}/.{name}.tmp", f"{self.folder}/batch-{name}.jsonl")

    def close(self) -> None:
        pass


def deliver(df: DataFrame, body: str, client_factory: Callable[[], object], batch_size: int = 100) -> DataFrame:
    """Send the ``body`` text of every row and return the receipts, lazily.

    Receipts are the input columns plus ``batch_no`` (per partition) and
    ``status``. Rows are sent in the order they have within each partition,
    so callers sort within partitions to fix an order.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    ship_package(df.sparkSession)
    out_schema = StructType(df.schema.fields + [StructField("batch_no", IntegerType()),
                                                 StructField("status", StringType())])

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        batch_no = 0

        def send(frame: pd.DataFrame) -> pd.DataFrame:
            """Send all rows in batches; one frame of receipts, however small the batches are."""
            nonlocal batch_no
            bodies = frame[body].tolist()
            for start in range(0, len(bodies), batch_size):
                client.send(bodies[start:start + batch_size])
            out = frame.assign(batch_no=batch_no + np.arange(len(frame)) // batch_size, status="SENT")
            batch_no += -(-len(frame) // batch_size)
            return out

        try:
            held = None
            for frame in frames:
                held = frame if held is None else pd.concat([held, frame], ignore_index=True)
                ready = len(held) - len(held) % batch_size
                if ready:
                    yield send(held.iloc[:ready])
                    held = held.iloc[ready:]
            if held is not None and len(held):
                yield send(held)
        finally:
            client.close()

    return df.mapInPandas(run, out_schema)


def message_id(*cols: str) -> Column:
    """A stable message id from record identity columns (equal for redelivered copies)."""
    return F.sha2(F.concat_ws(":", *[F.col(c).cast("string") for c in cols]), 256)


def shard_of(key: Column, shards: int) -> Column:
    """Shard number of a partition key: a content hash, stable across runs."""
    return F.pmod(F.xxhash64(key), F.lit(shards)).cast("int")
