"""Packing documents into training sequences of a fixed length: large-item matching, then best fit."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.storage import stored
from quayside.llm.tokens import encoder, shared_tokenizer
from quayside.llm.workers import tidy
from quayside.session import ship_package
from quayside.sources.tables import table_path


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Place ``counts[length]`` pieces of each length into as few sequences as this method can.

    Pieces above a third of the capacity fit at most twice into a sequence: from
    the longest down, each takes the longest partner that fits. Smaller pieces,
    again from the longest down, go to the smallest gap that holds them, or to
    new sequences. Pieces of equal length are interchangeable, as are sequences
    with equal gaps, so the work depends on the capacity alone and not on how
    many pieces there are.

    Returns runs ``(length, first, sequence, offset)``: from the piece numbered
    ``first`` of that length on, up to the next run, consecutive pieces stand at
    ``offset`` in consecutive sequences from ``sequence`` on.
    """
    left = defaultdict(int, counts)
    placed: dict[int, int] = defaultdict(int)
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
    runs, sequences = [], 0

    def place(length: int, number: int, sequence: int, offset: int) -> None:
        runs.append((length, placed[length], sequence, offset))
        placed[length] += number
        left[length] -= number

    large = [length for length in range(capacity, capacity // 3, -1) if left[length]]
    for length in large:
        while left[length]:
            partner = next((x for x in large if x <= min(length, capacity - length) and left[x] > (x == length)), 0)
            number = left[length] if not partner else left[length] // 2 if partner == length else min(left[length], left[partner])
            place(length, number, sequences, 0)
            if partner:
                place(partner, number, sequences, length)
            gaps[capacity - length - partner].append((sequences, number))
            sequences += number
    for length in range(capacity // 3, 0, -1):
        while left[length]:
            gap = next((gap for gap in range(length, capacity) if gaps[gap]), 0)
            if not gap:
                gap, opened = capacity, max(1, left[length] // (capacity // length))
                gaps[gap].append((sequences, opened))
                sequences += opened
            sequence, room = gaps[gap].pop()
            number = min(room, left[length])
            place(length, number, sequence, capacity - gap)
            gaps[gap - length].append((sequence, number))
            if room > number:
                gaps[gap].append((sequence + number, room - number))
    return runs


def pack_documents(docs: DataFrame, capacity: int = 1024, end_id: int = 2, tokenizer_dir: str | None = None,
                   remembered_words: int = 600_000) -> DataFrame:
    """Pack the token ids of every text, each followed by ``end_id``, into sequences of at most ``capacity`` ids.

    Only documents longer than that are cut: into pieces of ``capacity`` ids,
    the first of which may be shorter. Returns one row per piece: ``doc_id``,
    ``piece`` (from 0), ``start`` (ids of the document before it), ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset`` (its place in the sequence).

    Texts are encoded once and never shuffled. Pieces are numbered per task and
    length as they are made; the totals per length (at most ``capacity`` rows)
    decide the plan, and each piece finds its place by its number. A null text
    counts as empty and gives the end id alone. Rows that repeat a ``doc_id`` are
    packed separately. Each worker keeps the ids of ``remembered_words`` words,
    about 200 bytes each.
    """
    spark = docs.sparkSession
    ship_package(spark)
    tokenizer = shared_tokenizer(spark, tokenizer_dir)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            rows = []
            texts = (text.as_py() for text in batch.column("text"))
            for doc_id, raw in zip(batch.column("doc_id").to_pylist(), encoder(tokenizer.value, remembered_words).encode(texts)):
                ids, start, piece = memoryview(raw + end), 0, 0
                while 4 * start < len(ids):
                    length = (len(ids) // 4 - start - 1) % capacity + 1
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)]), task, made[length]))
                    made[length] += 1
                    start, piece = start + length, piece + 1
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)] if rows else [pa.array([], pa.int64())] * 7, columns)

    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "number"]
    pieces = stored(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(tidy(cut), ", ".join(f"{c} long" for c in columns)), "pieces")

    per_task = stored(pieces.groupBy("length", "task").agg(F.count("*").alias("n")), "piece-counts")
    counts = {row.length: row.n for row in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = np.array(sorted(plan_sequences(counts, capacity)), np.int64).reshape(-1, 4)
    starts = runs[:, 0] * 2**40 + runs[:, 1]

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch.column("number").to_numpy()
            run = runs[np.searchsorted(starts, batch.column("length").to_numpy() * 2**40 + number, side="right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns[:5]), pa.array(run[:, 2] + number - run[:, 1]), pa.array(run[:, 3])],
                [*columns[:5], "sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return pieces.join(before, ["length", "task"]).withColumn("number", F.col("number") + F.col("before")).select(
        *columns[:5], "number").mapInArrow(
        settle, "doc_id long, piece long, start long, length long, ids_crc32 long, sequence_id long, offset long").withColumn("piece", F.col("piece").cast("int"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences of 1,024 token ids."""
    return pack_documents(spark.read.parquet(table_path(base_dir, "documents")))
