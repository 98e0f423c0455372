"""Binary token files: ids in patched frame-of-reference blocks, with an index of blocks and documents.

A file holds, in this order:

* ``TOKPFOR1``;
* blocks of up to 8,192 ids. A block has a header (smallest id, number of ids,
  number of exceptions, bits per id), every id less the smallest one at that
  many bits, and the exceptions: positions, then what is left of each id above
  those bits;
* the index: where each block starts, each document's id and number of ids;
* the footer: where the index starts, number of blocks, number of documents,
  ``TOKPFOR1``.

All numbers are little-endian. A document may begin anywhere in a block.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.storage import create_file, open_file, stored
from quayside.llm.tokens import encoder, shared_tokenizer
from quayside.session import new_run_dir, ship_package
from quayside.sources.tables import table_path

MAGIC = b"TOKPFOR1"
BLOCK_IDS = 8192
#: Share of a block's ids that fit the packed width; the others are exceptions.
FITTING = 0.95
_HEADER, _FOOTER = struct.Struct("<IHHB"), struct.Struct("<QQQ8s")


def pack_block(ids: np.ndarray) -> bytes:
    """One block of 1 to 8,192 unsigned 32-bit ids."""
    least = int(ids.min())
    above = ids - np.uint32(least)
    width = int(np.partition(above, int(FITTING * (len(above) - 1)))[int(FITTING * (len(above) - 1))]).bit_length()
    rest = above >> np.uint32(width) if width < 32 else np.zeros_like(above)
    odd = np.flatnonzero(rest)
    bits = np.unpackbits(above.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :width]
    return b"".join((
        _HEADER.pack(least, len(ids), len(odd), width), np.packbits(bits, bitorder="little").tobytes(),
        odd.astype("<u2").tobytes(), rest[odd].astype("<u4").tobytes()))


def unpack_block(raw: bytes) -> np.ndarray:
    """The ids of a block that :func:`pack_block` made."""
    least, size, exceptions, width = _HEADER.unpack_from(raw)
    end = _HEADER.size + (size * width + 7) // 8
    bits = np.zeros((size, 32), np.uint8)
    packed = np.frombuffer(raw[_HEADER.size : end], np.uint8)
    bits[:, :width] = np.unpackbits(packed, count=size * width, bitorder="little").reshape(size, width)
    ids = np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel()
    at = np.frombuffer(raw, "<u2", exceptions, end)
    ids[at] |= np.frombuffer(raw, "<u4", exceptions, end + 2 * exceptions) << np.uint32(width)
    return ids + np.uint32(least)


class TokenFileWriter:
    """Writes documents one after another; holds one block and the index in memory."""

    def __init__(self, out):
        self.out, self.held, self.n_held, self.n_ids = out, [], 0, 0
        self.blocks, self.doc_ids, self.lengths = [], [], []
        self.out.write(MAGIC)
        self.at = len(MAGIC)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.doc_ids.append(-(2**63) if doc_id is None else doc_id)
        self.lengths.append(len(ids))
        self.n_ids += len(ids)
        self.held.append(ids)
        self.n_held += len(ids)
        if self.n_held >= BLOCK_IDS:
            ready = np.concatenate(self.held)
            whole = len(ready) - len(ready) % BLOCK_IDS
            for start in range(0, whole, BLOCK_IDS):
                self._block(ready[start : start + BLOCK_IDS])
            self.held, self.n_held = [ready[whole:]], len(ready) - whole

    def _block(self, ids: np.ndarray) -> None:
        raw = pack_block(ids)
        self.blocks.append(self.at)
        self.out.write(raw)
        self.at += len(raw)

    def close(self) -> None:
        if self.n_held:
            self._block(np.concatenate(self.held))
        for numbers in (self.blocks, self.doc_ids, self.lengths):
            self.out.write(np.array(numbers, "<i8").tobytes())
        self.out.write(_FOOTER.pack(self.at, len(self.blocks), len(self.doc_ids), MAGIC))
        self.out.close()


class TokenFile:
    """Reads a token file: the index at once, blocks when asked for."""

    def __init__(self, source):
        self.source = source
        source.seek(source.size() - _FOOTER.size)
        self.index_at, n_blocks, n_docs, magic = _FOOTER.unpack(source.read(_FOOTER.size))
        if magic != MAGIC:
            raise ValueError("not a token file")
        source.seek(self.index_at)
        index = np.frombuffer(source.read(8 * (n_blocks + 2 * n_docs)), "<i8")
        self.blocks = np.append(index[:n_blocks], self.index_at)
        self.doc_ids, self.lengths = index[n_blocks : n_blocks + n_docs], index[n_blocks + n_docs :]

    def block(self, number: int) -> np.ndarray:
        self.source.seek(int(self.blocks[number]))
        return unpack_block(self.source.read(int(self.blocks[number + 1] - self.blocks[number])))

    def ids(self, start: int, length: int) -> np.ndarray:
        """Any run of ids of the file, decoding only the blocks that hold it."""
        first, last = start // BLOCK_IDS, (start + length - 1) // BLOCK_IDS
        found = [self.block(number) for number in range(first, last + 1)] if length else [np.empty(0, np.uint32)]
        return np.concatenate(found)[start - first * BLOCK_IDS :][:length]

    def documents(self) -> Iterator[tuple[int | None, Iterator[np.ndarray]]]:
        """Each document's id and its ids in pieces, decoding every block once."""
        number, left = -1, np.empty(0, np.uint32)

        def pieces(length: int) -> Iterator[np.ndarray]:
            nonlocal number, left
            while length:
                if not len(left):
                    number += 1
                    left = self.block(number)
                piece, left = left[:length], left[length:]
                length -= len(piece)
                yield piece

        for doc_id, length in zip(self.doc_ids.tolist(), self.lengths.tolist()):
            yield (None if doc_id == -(2**63) else doc_id), pieces(length)


def write_token_files(docs: DataFrame, folder: str, end_id: int, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every text and write the ids, each followed by ``end_id``, in ascending order of ``doc_id``.

    Each task writes one file of a range of ids; files follow each other in
    the order of ``part``. A null text counts as empty; rows without a
    ``doc_id`` come first, rows that repeat one follow each other in the order
    of their texts. A repeated task writes a new file, and only the files listed
    in the returned table (``part``, ``path``, ``n_ids``) belong to the output.
    """
    spark = docs.sparkSession
    ship_package(spark)
    tokenizer = shared_tokenizer(spark, tokenizer_dir)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, writer = TaskContext.get().partitionId(), None
        path = f"{folder}/{part:06d}-{uuid.uuid4().hex}.tokens"
        for batch in batches:
            texts = (text.as_py() for text in batch.column("text"))
            for doc_id, raw in zip(batch.column("doc_id").to_pylist(), encoder(tokenizer.value).encode(texts)):
                writer = writer or TokenFileWriter(create_file(path))
                writer.add(doc_id, np.append(np.frombuffer(raw, "<u4"), np.uint32(end_id)))
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "n_ids": [writer.n_ids]})

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(ordered.mapInArrow(write, "part long, path string, n_ids long"), "token-manifest")


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document of the listed files: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before it. The running total over
    files needs one row per file.
    """
    ship_package(files.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist()):
                with open_file(path) as source:
                    file, sums = TokenFile(source), []
                    for _, pieces in file.documents():
                        total = 0
                        for piece in pieces:
                            total = zlib.crc32(piece.astype("<u4").tobytes(), total)
                        sums.append(total)
                    missing = file.doc_ids == -(2**63)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(file.doc_ids, mask=missing), pa.array(before + np.cumsum(file.lengths) - file.lengths),
                         pa.array(file.lengths), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    so_far = F.coalesce(F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = files.select("path", so_far.alias("before"))
    spread = placed.repartition(max(1, files.count()))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the token ids of the whole ``documents`` table to binary files, and read every document back from them."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    return read_token_files(write_token_files(docs, new_run_dir(spark, "token-files"), end_id=2))
