"""Web pages as WARC records in ZIP packages, written and read by ranges.

A package is a ZIP file whose members are stored, not compressed: a file of
gzipped WARC records in ``archive/`` and an index of them in ``indexes/``.
Since members are stored, a record can be read where it lies. The reader parses
the package's central directory (ZIP64 included), takes record positions from
the indexes, and reads ranges of neighbouring records in parallel; nothing is
extracted, and large packages are shared among many tasks.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.frames import only, shuffle_partitions
from martwright.workspace import stored

RECORDS_PER_PACKAGE = 50_000
BYTES_PER_PACKAGE = 1 << 30
RANGE_BYTES = 4 << 20
SUFFIX = ".wacz"

_END, _END64, _LOCATOR64, _ENTRY = b"PK\x05\x06", b"PK\x06\x06", b"PK\x06\x07", b"PK\x01\x02"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI and the path in it."""
    if re.match(r"file:/(?!/)", path):
        path = "file://" + path[5:]
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


# Writing


def mark_revisits(records: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Let all but one of the records with equal payloads revisit that one.

    ``records`` has ``record_id``, ``target_uri`` and ``payload`` (binary; NULL
    counts as empty) and may have more columns, which are dropped. Of equal
    payloads of at least ``least_bytes`` bytes, the record with the largest id
    is the response; adds ``refers_to``, its id, to the others. Payloads below
    that size are all responses.
    """
    rows = only(records, ["record_id", "target_uri", "payload"], ["record_id", "target_uri", "payload"])
    rows = rows.withColumn("payload", F.coalesce("payload", F.lit(b"").cast("binary")))
    rows = rows.withColumn("sha1", F.when(F.octet_length("payload") >= least_bytes, F.sha1("payload")))
    kept = rows.groupBy("sha1").agg(F.max("record_id").alias("kept"), F.count("sha1").alias("n")).where("n > 1")
    # Stored, so that the payloads meet a plain table: Spark splits the copies of a common page only then.
    rows = rows.join(stored(kept.select("sha1", "kept"), "kept-payloads"), "sha1", "left")
    return rows.select("record_id", "target_uri", "payload", F.when(F.col("record_id") != F.col("kept"), F.col("kept")).alias("refers_to"))


def write_packages(records: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", status: str = "200 OK") -> int:
    """Write records as packages below ``folder`` and return how many records were written.

    ``records`` is as ``mark_revisits`` returns it, with integer ids. A record with ``refers_to``
    is a revisit and holds no payload, only its length and digest. Each task
    writes packages of bounded size under names of its own; a package appears
    only when it is complete, and a task that runs again replaces its packages.
    """

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = _PackageWriter(folder, TaskContext.get().partitionId())
        for batch in batches:
            for row in batch.to_pylist():
                writer.add(row, _warc_record(row, date, status))
        writer.close()
        yield pa.record_batch([pa.array([writer.total], pa.int64())], names=["n"])

    columns = records.select(F.col("record_id").cast("long"), "target_uri", "payload", F.col("refers_to").cast("long"))
    return columns.mapInArrow(written, "n bigint").agg(F.sum("n")).head()[0] or 0


def _record_name(record_id: int) -> str:
    return f"<urn:record:{record_id}>"


def _warc_record(row: dict, date: str, status: str) -> bytes:
    payload = row["payload"] or b""
    http = f"HTTP/1.1 {status}\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = row["refers_to"] is not None
    block = http if revisit else http + payload
    uri = re.sub(r"[\x00-\x20\x7F%]", lambda c: f"%{ord(c[0]):02X}", row["target_uri"] or "")
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_name(row["record_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": uri if row["target_uri"] is not None else None,
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "WARC-Refers-To": _record_name(row["refers_to"]) if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


class _Sink:
    """What ``zipfile`` needs of a stream that can't seek."""

    def __init__(self, stream: pa.NativeFile):
        self.write, self.flush = stream.write, stream.flush


class _PackageWriter:
    """Writes the packages of one task, one after another."""

    def __init__(self, folder: str, task: int):
        self.system, self.folder = _open(folder)
        self.system.create_dir(self.folder, recursive=True)
        self.task, self.packages, self.total, self.stream = task, 0, 0, None

    def add(self, row: dict, record: bytes) -> None:
        if self.stream is None:
            self.hidden = f"{self.folder}/.{uuid.uuid4().hex}"
            self.stream = self.system.open_output_stream(self.hidden)
            self.zip = zipfile.ZipFile(_Sink(self.stream), "w", zipfile.ZIP_STORED)
            self.member = self.zip.open("archive/data.warc.gz", "w", force_zip64=True)
            self.index, self.offset = [], 0
        data = gzip.compress(record, 4, mtime=0)
        self.member.write(data)
        self.index.append(json.dumps({"id": row["record_id"], "offset": self.offset, "length": len(data), "filename": "data.warc.gz"}))
        self.offset += len(data)
        self.total += 1
        if len(self.index) >= RECORDS_PER_PACKAGE or self.offset >= BYTES_PER_PACKAGE:
            self.close()

    def close(self) -> None:
        if self.stream is None:
            return
        self.member.close()
        self.zip.writestr("indexes/index.jsonl", "\n".join(self.index) + "\n")
        self.zip.close()
        self.stream.close()
        self.system.move(self.hidden, f"{self.folder}/part-{self.task:05d}-{self.packages:04d}{SUFFIX}")
        self.packages, self.stream = self.packages + 1, None


# Reading


class Member(NamedTuple):
    """A stored member of a package: its name and where its bytes lie."""

    name: str
    offset: int
    length: int


def stored_members(file: pa.NativeFile) -> list[Member]:
    """Parse the central directory of a ZIP file and locate its stored members.

    Sizes and positions come from the ZIP64 fields where the plain ones are
    full. Compressed members are left out, since they have no ranges to read.
    """
    size = file.size()
    tail_at = max(0, size - 65_557)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(_END)
    if end < 0:
        raise ValueError("not a ZIP file: it has no end-of-directory record")
    length, start = struct.unpack_from("<2I", tail, end + 12)
    if end >= 20 and tail[end - 20 : end - 16] == _LOCATOR64:
        (end64_at,) = struct.unpack_from("<Q", tail, end - 12)
        end64 = file.read_at(56, end64_at)
        if end64[:4] != _END64:
            raise ValueError("the ZIP64 end-of-directory record is not where its locator says")
        length, start = struct.unpack_from("<2Q", end64, 40)
    directory, at, members = file.read_at(length, start), 0, []
    while directory[at : at + 4] == _ENTRY:
        method, packed, full, name_len, extra_len, comment_len, header = struct.unpack_from("<10xH8x2I3H8xI", directory, at)
        name = directory[at + 46 : at + 46 + name_len].decode("utf-8", "replace")
        extra = directory[at + 46 + name_len : at + 46 + name_len + extra_len]
        packed, header = _zip64(extra, full, packed, header)
        at += 46 + name_len + extra_len + comment_len
        if method and name.startswith(("archive/", "indexes/")):
            raise ValueError(f"{name} is compressed; packages store their members")
        if method == 0:
            local_name, local_extra = struct.unpack("<2H", file.read_at(4, header + 26))
            members.append(Member(name, header + 30 + local_name + local_extra, packed))
    return members


def _zip64(extra: bytes, full: int, packed: int, header: int) -> tuple[int, int]:
    """Packed size and header position, from the ZIP64 extra field if the entry defers to it."""
    at, most = 0, 0xFFFFFFFF
    while at + 4 <= len(extra):
        kind, length = struct.unpack_from("<2H", extra, at)
        if kind == 1:
            values = iter(struct.unpack_from(f"<{length // 8}Q", extra, at + 4))
            _, packed, header = [next(values) if value == most else value for value in (full, packed, header)]
        at += 4 + length
    return packed, header


def _ranges(path: str) -> Iterator[dict]:
    """Ranges of neighbouring records in a package; a record file without an index is one range."""
    system, inner = _open(path)
    with system.open_input_file(inner) as file:
        members = stored_members(file)
        positions: dict[str, list[tuple[int, int]]] = {}
        for member in members:
            if member.name.startswith("indexes/"):
                text = file.read_at(member.length, member.offset)
                text = gzip.decompress(text) if member.name.endswith(".gz") else text
                for line in text.decode().splitlines():
                    if "{" in line:
                        entry = json.loads(line[line.index("{") :])
                        positions.setdefault(entry["filename"], []).append((int(entry["offset"]), int(entry["length"])))
        for member in members:
            if not re.search(r"^archive/.*\.warc(\.gz)?$", member.name):
                continue
            known = sorted(set(positions.get(member.name.rpartition("/")[2], [])))
            if not known:
                yield {"path": path, "offset": member.offset, "length": member.length, "cuts": None}
            held: list[tuple[int, int]] = []
            for offset, length in [*known, (None, 0)]:
                if held and (offset is None or offset + length - held[0][0] > RANGE_BYTES or offset != sum(held[-1])):
                    start = held[0][0]
                    yield {"path": path, "offset": member.offset + start, "length": sum(held[-1]) - start, "cuts": [o - start for o, _ in held]}
                    held = []
                if offset is not None:
                    held.append((offset, length))


def _records(path: str, offset: int, length: int, cuts: list[int] | None) -> Iterator[bytes]:
    """The WARC records of a range, decompressed one at a time."""
    system, inner = _open(path)
    with system.open_input_file(inner) as file:
        if cuts is not None:
            data = memoryview(file.read_at(length, offset))
            for lo, hi in zip(cuts, [*cuts[1:], length], strict=True):
                record = data[lo:hi]
                yield gzip.decompress(record) if record[:2] == b"\x1f\x8b" else bytes(record)
            return
        gzipped, data, at = file.read_at(2, offset) == b"\x1f\x8b", b"", offset
        while at < offset + length or data:
            whole, inflate = b"", zlib.decompressobj(31)
            while gzipped and not inflate.eof or not gzipped and (size := _record_size(data)) is None:
                if not data or not gzipped:
                    more = file.read_at(min(1 << 16, offset + length - at), at)
                    if not more:
                        raise ValueError(f"{path}: a record is cut short")
                    data, at = data + more, at + len(more)
                if gzipped:
                    whole, data = whole + inflate.decompress(data), b""
            if gzipped:
                data = inflate.unused_data
            else:
                whole, data = data[:size], data[size:]
            yield whole


def _record_size(data: bytes) -> int | None:
    """Bytes of the first record in ``data``, or None if it isn't all there."""
    head = data.find(b"\r\n\r\n")
    if head < 0:
        return None
    size = head + 8 + int(_fields(data[:head])["content-length"])
    return size if len(data) >= size else None


def _fields(head: bytes) -> dict[str, str]:
    lines = [line.partition(b":") for line in head.split(b"\r\n")[1:]]
    return {name.decode().lower(): value.strip().decode() for name, _, value in lines}


def _parsed(record: bytes, with_payload: bool) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = rest[: int(fields["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    declared = fields.get("warc-payload-digest", "").partition(":")[2] or None
    found = declared if revisit else _digest(payload)
    http_fields = _fields(http) if revisit else {}
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields["warc-type"],
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_bytes": int(http_fields["content-length"]) if "content-length" in http_fields else len(payload),
        "payload_digest": found,
        "intact": declared is None or declared == found,
        "payload": payload if with_payload and not revisit else None,
    }


def read_packages(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Read all records of the packages below ``folder``.

    Returns per record: ``record_id``, ``record_type``, ``target_uri``,
    ``refers_to``, ``payload_bytes`` and ``payload_digest`` (base-32 SHA-1) of
    the full payload, ``intact`` (false if the payload isn't the one that its
    header names) and ``payload`` (NULL for revisits or without
    ``with_payload``). A folder without packages gives no rows.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", f"*{SUFFIX}").option("recursiveFileLookup", "true").load(folder)
    tasks = shuffle_partitions(spark)

    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.schema([("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("cuts", pa.list_(pa.int64()))])
        for batch in batches:
            for path in batch["path"].to_pylist():
                for found in _ranges(path):
                    yield pa.RecordBatch.from_pylist([found], kind)

    schema = (
        "record_id string, record_type string, target_uri string, refers_to string, "
        "payload_bytes bigint, payload_digest string, intact boolean, payload binary"
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["record_id", "record_type", "target_uri", "refers_to", "payload_bytes", "payload_digest", "intact", "payload"]
        types = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.bool_(), pa.binary()]
        kind = pa.schema(list(zip(names, types, strict=True)))
        for batch in batches:
            for row in batch.to_pylist():
                held, size = [], 0
                for record in _records(**row):
                    held.append(_parsed(record, with_payload))
                    size += len(record)
                    if size > RANGE_BYTES:
                        yield pa.RecordBatch.from_pylist(held, kind)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, kind)

    ranges = files.select("path").repartition(tasks, "path").mapInArrow(located, "path string, offset bigint, length bigint, cuts array<bigint>")
    return ranges.repartition(tasks, "path", "offset").mapInArrow(read, schema)
