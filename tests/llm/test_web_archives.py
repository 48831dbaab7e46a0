"""Packages: an exact round trip, and ZIP files that this library didn't write. All pages are made up."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import struct
import zipfile

import pyarrow as pa
import pytest

from martwright.llm import web_archives as wa

ROWS = [
    (5, "http://a.example/1", b"same"),
    (9, "http://a.example/2", b"same"),
    (7, None, b"same"),
    (1, "http://b.example/\r\nx y", None),
    (2, "", b""),
    (3, "http://c.example/\xe9", b"\r\n\r\nbody\r\n\r\n" * 9),
    (4, "u", b"z" * 3_000_000),
    (6, "u", bytes(range(256)) * 40),
]


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload or b"").digest()).decode()


@pytest.mark.parametrize("per_package", [2, 50_000])
def test_round_trip(spark, scratch, monkeypatch, per_package):
    monkeypatch.setattr(wa, "RECORDS_PER_PACKAGE", per_package)
    rows = spark.createDataFrame([(*row, "x") for row in ROWS], "record_id long, target_uri string, payload binary, sha1 string")
    assert wa.write_packages(wa.mark_revisits(rows.repartition(3)), scratch) == len(ROWS)
    got = {r.record_id: r for r in wa.read_packages(spark, "file:" + scratch).collect()}
    assert len(got) == len(ROWS)
    kept = {digest(b"same"): 9, digest(b""): 2}
    for i, _, payload in ROWS:
        row, of = got[f"<urn:record:{i}>"], kept.get(digest(payload), i)
        assert (row.payload_bytes, row.payload_digest, row.intact) == (len(payload or b""), digest(payload), True)
        assert (row.record_type, row.refers_to) == (("response", None) if of == i else ("revisit", f"<urn:record:{of}>"))
        assert row.payload == (payload or b"" if of == i else None)
    assert got["<urn:record:1>"].target_uri == "http://b.example/%0D%0Ax%20y" and got["<urn:record:7>"].target_uri is None


def test_small_payloads_are_all_responses_and_an_empty_table_writes_nothing(spark, scratch):
    rows = spark.createDataFrame([(1, "u", b"aa"), (2, "u", b"aa"), (3, "u", b"aaa"), (4, "u", b"aaa")], "record_id int, target_uri string, payload binary")
    assert {r.record_id: r.refers_to for r in wa.mark_revisits(rows, 3).collect()} == {1: None, 2: None, 3: 4, 4: None}
    assert wa.write_packages(wa.mark_revisits(rows.where("false")), scratch) == 0
    assert wa.read_packages(spark, scratch).collect() == []


@pytest.mark.parametrize("gzipped", [True, False])
def test_packages_without_an_index(spark, tmp_path, gzipped):
    records = [wa._warc_record({"record_id": i, "target_uri": "u", "payload": b"x" * i * 50_000, "refers_to": None}, "d", "200 OK") for i in range(5)]
    data = b"".join(gzip.compress(r) if gzipped else r for r in records)
    with zipfile.ZipFile(tmp_path / "other.wacz", "w") as package:
        package.writestr("archive/data.warc" + ".gz" * gzipped, data)
        package.writestr("pages/pages.jsonl", "{}", zipfile.ZIP_DEFLATED)
    got = wa.read_packages(spark, str(tmp_path), with_payload=False).collect()
    assert sorted(r.payload_bytes for r in got) == [i * 50_000 for i in range(5)]


def test_directory_with_zip64_fields():
    """A ZIP file put together by hand, with sizes and positions in ZIP64 fields only."""
    data, full = b"stored bytes", 0xFFFFFFFF
    local = struct.pack("<4s5H3I2H", b"PK\x03\x04", 45, 0, 0, 0, 0, 0, full, full, 1, 0) + b"m"
    extra = struct.pack("<2H3Q", 1, 24, len(data), len(data), 0)
    entry = struct.pack("<4s6H3I5H2I", b"PK\x01\x02", 45, 45, 0, 0, 0, 0, 0, full, full, 1, len(extra), 0, 0, 0, 0, full) + b"m" + extra
    start = len(local) + len(data)
    end64 = struct.pack("<4sQ2H2I4Q", b"PK\x06\x06", 44, 45, 45, 0, 0, 1, 1, len(entry), start)
    locator = struct.pack("<4sIQI", b"PK\x06\x07", 0, start + len(entry), 1)
    end = struct.pack("<4s4H2IH", b"PK\x05\x06", 0, 0, 0xFFFF, 0xFFFF, full, full, 0)
    package = local + data + entry + end64 + locator + end
    (member,) = wa.stored_members(pa.PythonFile(io.BytesIO(package), "r"))
    assert package[member.offset : member.offset + member.length] == data
    with pytest.raises(ValueError, match="not a ZIP file"):
        wa.stored_members(pa.PythonFile(io.BytesIO(b"text"), "r"))
