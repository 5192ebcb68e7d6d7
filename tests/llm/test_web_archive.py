"""Packages written and read back, and ZIP files of other writers."""

from __future__ import annotations

import hashlib
import io
import struct
import zipfile

import pytest
from pyspark.sql import functions as F

from nutrispark.llm import jobs
from nutrispark.llm.web_archive import COLUMNS, member_start, read_directory, read_packages, write_packages


def expected_records(pages) -> dict:
    payloads = {p.page_id: (p.html or "").encode() for p in pages}
    last = {}
    for page_id, payload in sorted(payloads.items()):
        if len(payload) >= 1000:
            last[payload] = page_id
    out = {}
    for page_id, payload in payloads.items():
        stored = last.get(payload, page_id)
        revisit = stored != page_id
        out[page_id] = (len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response", stored if revisit else None)
    return out


def test_whole_tables(spark, data_root):
    for folder in ("sf0.01", "odd"):
        pages = spark.read.parquet(f"{data_root}/{folder}/pages.parquet").collect()
        found = jobs.archived_pages(spark, f"{data_root}/{folder}").collect()
        assert len(found) == len(pages)
        assert {r.page_id: tuple(r)[1:] for r in found} == expected_records(pages)


def test_odd_pages(spark, tmp_path):
    """Pages made up for the test."""
    big = "é" * 500
    rows = [(1, "http://a.net/é x\r\nX: y", big), (2, None, big), (2, None, big), (None, "http://n.net/", big), (3, "u", None), (4, "u", ""), (5, "u", "s" * 999), (6, "u", "s" * 999), (7, "u", "\r\n\r\n" * 300_000)]
    packages = write_packages(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path))
    found = sorted(read_packages(packages).collect(), key=lambda r: (r.page_id is not None, r.page_id))
    assert [(r.page_id, r.record_type, r.refers_to) for r in found] == [
        (None, "response", None), (1, "revisit", 2), (2, "response", None), (2, "response", None), *((i, "response", None) for i in (3, 4, 5, 6, 7))
    ]
    assert found[1].url == "http://a.net/%C3%A9%20x%0D%0AX:%20y" and found[1].payload is None and found[1].payload_bytes == 1000
    assert bytes(found[-1].payload) == b"\r\n\r\n" * 300_000
    empty = write_packages(spark.createDataFrame(rows, "page_id long, url string, html string").limit(0), str(tmp_path))
    assert read_packages(empty).columns == COLUMNS and read_packages(empty).count() == 0


def reader(data: bytes):
    return lambda length, offset: data[offset : offset + length]


def test_directories_of_other_writers():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        package.writestr("packed.txt", b"x" * 100, zipfile.ZIP_DEFLATED)
        package.writestr("größe.txt", b"stored bytes")
        package.comment = b"a comment"
    data = out.getvalue()
    members = read_directory(reader(data), len(data))
    start = member_start(reader(data), members["größe.txt"])
    assert data[start : start + members["größe.txt"].size] == b"stored bytes"
    with pytest.raises(ValueError):
        member_start(reader(data), members["packed.txt"])
    with pytest.raises(ValueError):
        read_directory(reader(b"no archive"), 10)


def test_64_bit_directory():
    """A small file whose directory uses the 64-bit fields, as written for files over 4 GB."""
    name, body, big = b"a", b"hello", 0xFFFFFFFF
    local = struct.pack("<4s5H3I2H", b"PK\x03\x04", 45, 0, 0, 0, 0, 0, len(body), len(body), 1, 0) + name + body
    extra = struct.pack("<HHQQQ", 1, 24, len(body), len(body), 0)
    entry = struct.pack("<4s6H3I5H2I", b"PK\x01\x02", 45, 45, 0, 0, 0, 0, 0, big, big, 1, len(extra), 0, 0, 0, 0, big) + name + extra
    end64 = struct.pack("<4sQ2H2I4Q", b"PK\x06\x06", 44, 45, 45, 0, 0, 1, 1, len(entry), len(local))
    locator = struct.pack("<4sIQI", b"PK\x06\x07", 0, len(local) + len(entry), 1)
    end = struct.pack("<4s4H2IH", b"PK\x05\x06", 0, 0, 0xFFFF, 0xFFFF, big, big, 0)
    data = local + entry + end64 + locator + end
    member = read_directory(reader(data), len(data))["a"]
    start = member_start(reader(data), member)
    assert data[start : start + member.size] == body


def test_digest_column_is_hex(spark, small_dir):
    assert jobs.archived_pages(spark, small_dir).filter(~F.col("payload_digest").rlike("^[0-9a-f]{40}$")).count() == 0


def test_large_ids_beside_nulls(spark, tmp_path):
    """Pages made up for the test: two copies that are long enough to be stored once, and a short page."""
    rows = [(2**60 + 3, None, "x" * 2000), (2**60 + 1, None, "x" * 2000), (None, None, "short")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = read_packages(write_packages(pages, str(tmp_path))).collect()
    assert {(r.page_id, r.refers_to) for r in found} == {(2**60 + 3, None), (2**60 + 1, 2**60 + 3), (None, None)}
