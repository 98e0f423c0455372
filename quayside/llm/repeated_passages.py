"""Passages that occur more than once anywhere in a corpus, found with a growing family of suffix arrays and cut out.

A suffix array of a batch lists places of its texts, ordered by what follows
them. Not every place is listed: the windows of ``length`` bytes that share the
smallest fingerprint of any half window inside them share one entry, so about
one place in a quarter window is. Equal windows choose equal places, hence two
equal windows always meet at neighbouring entries. Order is that of 64-bit
fingerprints of the following half window, which puts equal beginnings side by
side as the order of the bytes would.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.shingles import mix
from quayside.llm.storage import Scratch, stored
from quayside.session import ship_package
from quayside.sources.tables import table_path

#: Window starts handled at once, which bounds memory for very long texts.
_SLICE = 1 << 20
_BYTE = np.random.default_rng(21).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_ENTRY = "key long, context long, doc_id long, copy int, start int, windows int"
_SAME_TEXT = ["doc_id", "copy"]


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n, base % 2**64, np.uint64)]))


class _Prints:
    """Fingerprints of any stretch of a text, from running sums."""

    powers, inverses = _powers(_BASE, 0), _powers(pow(_BASE, -1, 2**64), 0)

    def __init__(self, raw: np.ndarray):
        if len(raw) >= len(self.powers):
            size = max(1 << 16, 2 * len(raw))
            _Prints.powers, _Prints.inverses = _powers(_BASE, size), _powers(pow(_BASE, -1, 2**64), size)
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_BYTE[raw] * self.powers[: len(raw)], out=self.sums[1:])

    def all_of(self, length: int) -> np.ndarray:
        """One for each stretch of ``length`` bytes."""
        sums = self.sums[length:] - self.sums[:-length]
        return mix(sums * self.inverses[: len(sums)])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverses[starts] + (ends - starts).astype(np.uint64))


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), 2 * reach
    return np.minimum(values[: len(values) - width + reach], values[width - reach :]) if reach < width else values


def suffixes(raw: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Entries of one text of at least ``length`` bytes: key, fingerprint of all their windows together, first window, number of windows."""
    prints = _Prints(raw)
    halves = prints.all_of(length // 2)
    lowest = _lowest(halves, length - length // 2 + 1)
    # The leftmost smallest half window counts. It changes when a smaller one comes in or when it goes out itself.
    changes = (lowest[1:] != lowest[:-1]) | (halves[: len(lowest) - 1] == lowest[:-1])
    first = np.flatnonzero(np.concatenate([[True], changes]))
    windows = np.diff(first, append=len(lowest))
    return lowest[first], prints.between(first, first + windows - 1 + length), first, windows


def _bytes(text: pa.StringScalar) -> np.ndarray:
    return np.frombuffer((text.as_py() or "").encode("utf-8", "surrogatepass"), np.uint8)


def _entries(length: int):
    def list_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, copy, text in zip(*(batch.column(name) for name in ("doc_id", "copy", "text"))):
                raw = _bytes(text)
                for begin in range(0, len(raw) - length + 1, _SLICE):
                    key, context, first, windows = suffixes(raw[begin : begin + _SLICE + length - 1], length)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(key.view(np.int64)), pa.array(context.view(np.int64)), pa.repeat(doc_id, len(key)), pa.repeat(copy, len(key)),
                        pa.array((first + begin).astype(np.int32)), pa.array(windows.astype(np.int32))], _ENTRY_NAMES)

    return _joined(list_places)


_ENTRY_NAMES = [column.split()[0] for column in _ENTRY.split(", ")]


def _joined(step, rows: int = 1 << 16):
    """``step`` with its many small batches put together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in step(batches):
            waiting.append(batch)
            size += batch.num_rows
            if size >= rows:
                yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
                waiting, size = [], 0
        if waiting:
            yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()

    return run


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.hash("text").alias("copy"), "text")


class SuffixArrays:
    """Suffix arrays of all batches so far, in levels whose sizes double.

    A new batch is scanned together with every level for equal beginnings. Two
    arrays of one level merge into the next before another batch comes in, so an
    entry is rewritten only as often as the number of batches doubles.
    """

    def __init__(self, spark: SparkSession, length: int = 400):
        self.length = length
        self.scratch = Scratch(spark)
        ship_package(spark)
        self.levels: list[tuple[int, DataFrame]] = []

    def add(self, docs: DataFrame) -> DataFrame:
        """Take in a batch. Returns the keys of the beginnings that it shares with another place, its own or an earlier one."""
        array = self.scratch.store(_keyed(docs).mapInArrow(_entries(self.length), _ENTRY).sortWithinPartitions("key"), "suffix-array")
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (level, one), (_, other) = self.levels.pop(), self.levels.pop()
            merged = one.union(other).repartitionByRange("key", "doc_id", "start").sortWithinPartitions("key")
            self.levels.append((level + 1, self.scratch.store(merged, "suffix-array")))
            self.scratch.drop(one)
            self.scratch.drop(other)
        old = [df.select("key", F.lit(False).alias("new")) for _, df in self.levels]
        every = reduce(DataFrame.union, old, array.select("key", F.lit(True).alias("new")))
        self.levels.append((0, array))
        return stored(every.groupBy("key").agg(F.count("*").alias("places"), F.max("new").alias("new")).where(
            "places > 1 AND new").select("key"), "shared-beginnings")

    def entries(self, keys: DataFrame) -> DataFrame:
        """All entries with one of these keys."""
        return reduce(DataFrame.union, [df for _, df in self.levels]).join(keys, "key", "left_semi")

    def close(self) -> None:
        """Delete all arrays."""
        while self.levels:
            self.scratch.drop(self.levels.pop()[1])


def _windows(length: int):
    def list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, copy, text, places in zip(*(batch.column(name) for name in ("doc_id", "copy", "text", "places"))):
                raw = _bytes(text)
                for place in places.as_py():
                    first, number = place["start"], place["windows"]
                    prints = _Prints(raw[first : first + number - 1 + length]).all_of(length)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(prints.view(np.int64)), pa.repeat(doc_id, number), pa.repeat(copy, number),
                        pa.array(np.arange(first, first + number, dtype=np.int32))], ["window", "doc_id", "copy", "start"])

    return _joined(list_windows)


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows ordered by window, those whose window another place has as well.

    Only the first row of the last window is remembered from batch to batch.
    """
    last, found = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks()
        window = rows.column("window").to_numpy()
        first = np.flatnonzero(np.concatenate([[True], window[1:] != window[:-1]]))
        sizes = np.diff(first, append=len(window))
        differs = np.zeros(len(window), bool)
        for name in ("doc_id", "copy", "start"):
            values = rows.column(name).fill_null(-1).to_numpy()
            differs |= values != np.repeat(values[first], sizes)
        twice = np.logical_or.reduceat(differs, first)
        twice[0] |= found
        given = np.repeat(twice, sizes)
        given[0] &= not found
        yield from rows.filter(pa.array(given)).select(["doc_id", "copy", "start"]).to_batches()
        last, found = rows.slice(first[-1], 1).to_batches()[0], bool(twice[-1])


def _cut(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, spans = [], []
            for text, places in zip(batch.column("text"), batch.column("places")):
                raw = _bytes(text)
                edge = np.zeros(len(raw) + 1, np.int64)
                if places.is_valid:
                    first, number = (places.values.field(name).to_numpy() for name in ("start", "windows"))
                    np.add.at(edge, first, 1)
                    np.add.at(edge, first + number - 1 + length, -1)
                gone = np.cumsum(edge[:-1]) > 0
                turns = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0))
                kept.append(raw[~gone].tobytes())
                spans.append([{"start": a, "end": b} for a, b in turns.reshape(-1, 2).tolist()])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(kept, pa.binary()),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))], ["doc_id", "kept", "spans"])

    return cut


def _same_text(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Join by id and text; null ids are equal."""
    found = found.withColumnsRenamed({name: f"_{name}" for name in _SAME_TEXT})
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("copy") == F.col("_copy"))
    return docs.join(found, same, how).select("doc_id", "copy", "text", "places")


def cut_repeats(docs: DataFrame, length: int = 400, batches: int = 4) -> DataFrame:
    """Cut every byte that a string of ``length`` bytes covers which also starts anywhere else in the corpus.

    1. The documents enter a family of suffix arrays in ``batches``, which names
       the entries that share their beginning with another place.
    2. If all windows of an entry occur elsewhere as well, all are repeated.
    3. Where beginnings agree and the rest does not, each window is looked up
       by itself.

    Needs columns ``doc_id`` and ``text``. Returns one row per row of ``docs``:
    ``doc_id``, ``kept`` (the bytes that stay, in UTF-8, possibly cut within a
    character) and ``spans`` (``start`` and ``end`` of each run that was cut, in
    bytes of the whole text). A null text is an empty one. Rows that agree in id
    and text are one document, so they don't repeat each other.
    """
    ship_package(docs.sparkSession)
    arrays = SuffixArrays(docs.sparkSession, length)
    part = F.pmod(F.xxhash64("doc_id"), F.lit(batches))
    keys = reduce(DataFrame.union, [arrays.add(docs.where(part == number)) for number in range(batches)])
    shared = stored(arrays.entries(stored(keys.distinct(), "shared-beginnings")), "shared-entries")
    arrays.close()
    entries = _settled(shared)

    keyed = _keyed(docs)
    repeated = entries.where("repeated").select(*_SAME_TEXT, "place").union(_single_windows(keyed, entries, length))
    found = repeated.groupBy(*_SAME_TEXT).agg(F.collect_list("place").alias("places"))
    return _same_text(keyed, found, "left").mapInArrow(
        _cut(length), "doc_id long, kept binary, spans array<struct<start: long, end: long>>")


def _settled(entries: DataFrame) -> DataFrame:
    """Whether all windows of an entry are repeated, and whether they have to be compared with those of other entries."""
    place = F.struct(*_SAME_TEXT, "start")
    contexts = entries.groupBy("key", "context").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    differing = contexts.groupBy("key").agg((F.count("*") > 1).alias("differs"))
    return stored(entries.join(contexts.join(differing, "key"), ["key", "context"]).select(
        *_SAME_TEXT, F.struct("start", "windows").alias("place"), (F.col("first") != F.col("last")).alias("repeated"),
        (F.col("differs") & (F.col("first") == place)).alias("unsettled")).where("repeated OR unsettled"), "entries")


def _single_windows(keyed: DataFrame, entries: DataFrame, length: int) -> DataFrame:
    """Repeated windows of the unsettled entries.

    A document has each of its windows in one row, so even one that all documents
    share is a small part of all rows: ordering them by window burdens no task.
    """
    unsettled = entries.where("unsettled").groupBy(*_SAME_TEXT).agg(F.collect_list("place").alias("places"))
    windows = _same_text(keyed, unsettled, "inner").mapInArrow(_windows(length), "window long, doc_id long, copy int, start int")
    found = windows.repartition("window").sortWithinPartitions("window").mapInArrow(_repeated, "doc_id long, copy int, start int")
    return stored(found.select(*_SAME_TEXT, F.struct("start", F.lit(1).alias("windows")).alias("place")), "single-windows")


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is cut from each text of the whole ``documents`` table because it repeats elsewhere, and a digest of the rest."""
    cut = cut_repeats(spark.read.parquet(table_path(base_dir, "documents")))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cut.select(
        "doc_id", (F.octet_length("kept") + removed).cast("long").alias("n_bytes"), removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
