"""Web archive (WARC) files: writing pages, normalising whole-file gzip, reading by offset."""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.storage import create_file, open_file, stored
from quayside.session import new_run_dir, ship_package
from quayside.sources.tables import table_path

#: Payloads from this size on are stored once; later copies refer to the first.
SHARED_PAYLOAD_BYTES = 100
_CHUNK = 1 << 20
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def _page_id(record_id: str | None) -> int | None:
    value = (record_id or "none").strip("<>").rpartition(":")[2]
    return None if value == "none" else int(value)


def _header(first_line: str, fields: dict[str, object]) -> bytes:
    lines = [first_line, *(f"{name}: {value}" for name, value in fields.items() if value is not None), "", ""]
    return "\r\n".join(lines).encode("utf-8", "surrogatepass")


def page_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the response holding the same payload."""
    http = _header("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http + (payload if refers_to is None else b"")
    uri = None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    return _header("WARC/1.1", {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": None if refers_to is None else _SAME_PAYLOAD,
        "WARC-Refers-To": None if refers_to is None else _record_id(refers_to),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }) + block + b"\r\n\r\n"


def _read_fields(source) -> tuple[str, dict[str, str], bytes]:
    """First line, fields (names in lower case) and raw bytes of a header; an empty first line at the end."""
    raw, fields = [source.readline()], {}
    while raw[-1] not in (b"\r\n", b"\n", b""):
        raw.append(source.readline())
        name, colon, value = raw[-1].decode("utf-8", "surrogatepass").partition(":")
        if colon:
            fields[name.strip().lower()] = value.strip()
    return raw[0].decode("utf-8", "replace").strip(), fields, b"".join(raw)


def normalise_archive(source, target, index) -> int:
    """Rewrite a WARC stream so that every record is a gzip member of its own.

    ``source`` is the archive as it is: one gzip stream over the whole file, or
    several. It is inflated once, from front to back, and copied in chunks, so
    memory does not grow with the file or its records. ``index`` gets one JSON
    line per record: offset and length of its member, type, id and URI.
    Returns the number of records.
    """
    at, records = 0, 0
    with gzip.GzipFile(fileobj=source) as inflated:
        stream = io.BufferedReader(inflated, _CHUNK)
        while True:
            version, fields, head = _read_fields(stream)
            if not head:
                return records
            if not version:
                continue
            if not version.startswith("WARC/"):
                raise ValueError(f"not a WARC record after {records} records: {version[:40]!r}")
            member, start, left = zlib.compressobj(6, zlib.DEFLATED, 31), at, int(fields["content-length"])
            at += target.write(member.compress(head))
            while left:
                chunk = stream.read(min(left, _CHUNK))
                if not chunk:
                    raise EOFError(f"the archive ends inside record {fields.get('warc-record-id')}")
                left -= len(chunk)
                at += target.write(member.compress(chunk))
            at += target.write(member.compress(b"\r\n\r\n") + member.flush())
            index.write(json.dumps({
                "offset": start, "length": at - start, "type": fields.get("warc-type"),
                "id": fields.get("warc-record-id"), "uri": fields.get("warc-target-uri")}).encode() + b"\n")
            records += 1


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per page into archives that are one gzip stream each, one archive per task.

    Needs ``page_id``, ``url`` and ``html``; the payload is the html in UTF-8, a
    null counts as empty. Of records with equal payloads of at least
    :data:`SHARED_PAYLOAD_BYTES` bytes, the one with the smallest ``page_id`` is
    a response and the others revisit it; rows that repeat that id are responses
    too. ``date`` goes into every record. Returns ``path`` of each archive.
    """
    ship_package(pages.sparkSession)
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    firsts = pages.where(F.octet_length("payload") >= SHARED_PAYLOAD_BYTES).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    placed = pages.join(firsts, "digest", "left").withColumn("refers_to", F.expr("if(page_id <=> first, null, first)"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out = f"{folder}/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz", None
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "digest", "refers_to"))):
                if out is None:
                    out, whole = create_file(path), zlib.compressobj(6, zlib.DEFLATED, 31)
                out.write(whole.compress(page_record(*(x.as_py() for x in row), date)))
        if out is not None:
            out.write(whole.flush())
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    return stored(placed.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(write, "path string"), "archives")


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Normalise each archive of ``path`` (see :func:`normalise_archive`), one per task.

    Returns ``path`` and ``index_path`` of the new archives, and ``records``.
    """
    ship_package(archives.sparkSession)

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                new = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                with open_file(path) as source, create_file(new) as target, create_file(f"{new}.index") as index:
                    records = normalise_archive(source, target, index)
                yield pa.RecordBatch.from_pydict({"path": [new], "index_path": [f"{new}.index"], "records": [records]})

    spread = archives.repartition(max(1, archives.count()))
    return stored(spread.mapInArrow(normalise, "path string, index_path string, records long"), "normalised-archives")


def read_record(source, offset: int, length: int) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of the record whose gzip member stands at ``offset``."""
    source.seek(offset)
    raw = io.BytesIO(gzip.decompress(source.read(length)))
    _, fields, _ = _read_fields(raw)
    block = io.BytesIO(raw.read(int(fields["content-length"])))
    _, http, _ = _read_fields(block)
    return fields, http, block.read()


def read_archives(archives: DataFrame) -> DataFrame:
    """Read every record of normalised archives through their offset indexes.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``
    and ``refers_to``. Size and digest are those of the full payload: measured
    for a response, and as recorded for a revisit.
    """
    ship_package(archives.sparkSession)
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, index_path in zip(batch.column("path").to_pylist(), batch.column("index_path").to_pylist()):
                with open_file(path) as source, open_file(index_path) as index:
                    rows = []
                    for line in index.read().splitlines():
                        entry = json.loads(line)
                        fields, http, payload = read_record(source, entry["offset"], entry["length"])
                        revisit = fields["warc-type"] == "revisit"
                        digest = fields["warc-payload-digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest()
                        rows.append((
                            _page_id(fields["warc-record-id"]), int(http["content-length"]) if revisit else len(payload), digest,
                            fields["warc-type"], _page_id(fields.get("warc-refers-to"))))
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)],
                    ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return archives.repartition(max(1, archives.count())).mapInArrow(read, schema)


def page_archive_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the whole ``pages`` table to web archives, normalise these, and list every record read back."""
    pages = spark.read.parquet(table_path(base_dir, "pages"))
    folder = new_run_dir(spark, "web-archives")
    return read_archives(normalise_archives(write_archives(pages, f"{folder}/whole"), f"{folder}/by-record"))
