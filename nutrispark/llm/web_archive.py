"""Web pages as WARC records inside ZIP packages, read without unpacking.

A package holds ``archive/data.warc.gz``, stored as it is, and ``indexes/index.cdxj``
with the place of every record in it. The reader finds both through the package's
central directory, 64-bit packages included, and fetches only byte ranges.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutrispark.llm.storage import materialize

RECORDS = "archive/data.warc.gz"
INDEX = "indexes/index.cdxj"

# Payloads under this size are always stored.
MIN_REVISIT_BYTES = 1000

# Neighbouring records are fetched together up to this many bytes.
RANGE_BYTES = 4_000_000

RECORD_ID = "urn:page:"


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record, compressed on its own."""
    http = (
        f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    ).encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{RECORD_ID}{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if revisit:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: <{RECORD_ID}{refers_to}>")
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 3, mtime=0)


def mark_revisits(pages: DataFrame) -> DataFrame:
    """Add ``payload_digest`` (hex SHA-1 of ``html``) and ``refers_to`` to pages.

    Of pages with equal payloads of at least ``MIN_REVISIT_BYTES`` bytes the one
    with the largest id is stored and the others refer to it. Null html is an
    empty payload. Pages without an id are always stored.
    """
    html = F.coalesce("html", F.lit(""))
    digested = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("payload_digest"))
    stored = (
        digested.filter((F.octet_length("html") >= MIN_REVISIT_BYTES) & F.col("page_id").isNotNull())
        .groupBy("payload_digest")
        .agg(F.max("page_id").alias("stored"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .select("payload_digest", "stored")
    )
    return digested.join(materialize(stored, "stored_pages"), "payload_digest", "left").withColumn(
        "refers_to", F.when(F.col("stored") != F.col("page_id"), F.col("stored"))
    ).drop("stored")


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """Write all pages as packages in ``folder``; returns their ``path`` and number of ``records``.

    ``pages`` has page_id, url and html; repeated rows give a record each. Every
    task writes packages under names of its own, and only complete ones are
    returned.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"pages-{uuid.uuid4().hex}.wacz"
        index, offset = [], 0
        with store.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(RECORDS, "w", force_zip64=True) as member:
                for frame in frames:
                    for page in frame.itertuples(index=False):
                        data = _record(page.page_id, page.url, page.html.encode(), page.payload_digest, page.refers_to, date)
                        member.write(data)
                        index.append(json.dumps({"offset": offset, "length": len(data), "filename": RECORDS}))
                        offset += len(data)
            package.writestr(INDEX, "\n".join(index))
        if index:
            yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [len(index)]})

    # Ids pass through Python as text: beside a null, pandas would round large numbers.
    marked = mark_revisits(pages).withColumns({c: F.col(c).cast("string") for c in ("page_id", "refers_to")})
    return materialize(marked.mapInPandas(write, "path string, records long"), "packages")


@dataclass(frozen=True)
class Member:
    """A member of a ZIP file: where its directory entry says it lies, and how it is kept."""

    header: int
    size: int
    method: int


def read_directory(read_at, size: int) -> dict[str, Member]:
    """Members of a ZIP file by name, from its central directory.

    ``read_at(length, offset)`` gives bytes of the file. The 64-bit directory is
    used where the file has one.
    """
    tail_at = max(0, size - 65_557 - 20)
    tail = read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP directory found")
    length, start = struct.unpack("<II", tail[end + 12 : end + 20])
    locator = tail[end - 20 : end] if end >= 20 else b""
    if locator.startswith(b"PK\x06\x07"):
        (at,) = struct.unpack("<Q", locator[8:16])
        length, start = struct.unpack("<QQ", read_at(56, at)[40:56])
    directory, members, at = read_at(length, start), {}, 0
    while directory[at : at + 4] == b"PK\x01\x02":
        flags, method = struct.unpack("<HH", directory[at + 8 : at + 12])
        packed, full, name_len, extra_len, comment_len = struct.unpack("<IIHHH", directory[at + 20 : at + 34])
        (header,) = struct.unpack("<I", directory[at + 42 : at + 46])
        name = directory[at + 46 : at + 46 + name_len].decode("utf-8" if flags & 0x800 else "cp437")
        extra = directory[at + 46 + name_len : at + 46 + name_len + extra_len]
        while len(extra) >= 4:
            kind, width = struct.unpack("<HH", extra[:4])
            if kind == 1:  # 64-bit values, only those that do not fit above
                wide = iter(struct.unpack(f"<{width // 8}Q", extra[4 : 4 + width // 8 * 8]))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + width :]
        members[name] = Member(header, packed, method)
        at += 46 + name_len + extra_len + comment_len
    return members


def member_start(read_at, member: Member) -> int:
    """Where a stored member's bytes begin."""
    if member.method:
        raise ValueError("only stored members can be read by range")
    name_len, extra_len = struct.unpack("<HH", read_at(30, member.header)[26:30])
    return member.header + 30 + name_len + extra_len


def record_ranges(index: bytes) -> Iterator[list[tuple[int, int]]]:
    """Places of the index's records, neighbours grouped to be fetched together."""
    group: list[tuple[int, int]] = []
    for line in index.splitlines():
        entry = json.loads(line[line.index(b"{") :])
        offset, length = int(entry["offset"]), int(entry["length"])
        if group and (offset != sum(group[-1]) or offset + length - group[0][0] > RANGE_BYTES):
            yield group
            group = []
        group.append((offset, length))
    if group:
        yield group


def _field(head: dict[str, str], name: str) -> int | None:
    value = head.get(name, "").strip("<>").removeprefix(RECORD_ID)
    return int(value) if value else None


def _headers(block: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in block.decode().split("\r\n")[1:] if ": " in line)


def _hex(digest: str) -> str:
    """A digest field as lower-case hex; archives write SHA-1 in hex or base 32."""
    value = digest.rpartition(":")[2]
    return base64.b32decode(value).hex() if len(value) == 32 else value.lower()


def parse_record(data: bytes) -> tuple:
    """(page_id, url, record_type, payload_bytes, payload_digest, refers_to, payload) of one record.

    A stored payload is measured; a revisit, which has none, states its size and digest.
    """
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    warc = _headers(head)
    http, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    kind, url = warc["WARC-Type"], warc.get("WARC-Target-URI")
    if kind == "revisit":
        size, digest, payload = int(_headers(http)["Content-Length"]), _hex(warc["WARC-Payload-Digest"]), None
    else:
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    return _field(warc, "WARC-Record-ID"), url, kind, size, digest, _field(warc, "WARC-Refers-To"), payload


COLUMNS = ["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]


def read_packages(packages: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the packages listed in column ``path``.

    Returns page_id, url, record_type, payload_bytes, payload_digest, refers_to
    and, if asked for, payload (null for revisits).
    """
    columns = COLUMNS if payloads else COLUMNS[:-1]

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for frame in frames for p in frame["path"]):
            store, name = fs.FileSystem.from_uri(path)
            with store.open_input_file(name) as file:

                def read_at(length: int, offset: int, file=file) -> bytes:
                    file.seek(offset)
                    return file.read(length)

                members = read_directory(read_at, file.size())
                index_at, data_at = member_start(read_at, members[INDEX]), member_start(read_at, members[RECORDS])
                for group in record_ranges(read_at(members[INDEX].size, index_at)):
                    first = group[0][0]
                    data = read_at(sum(group[-1]) - first, data_at + first)
                    rows = [parse_record(data[o - first : o - first + n]) for o, n in group]
                    out = pd.DataFrame(rows, columns=COLUMNS, dtype=object).astype({"page_id": "Int64", "refers_to": "Int64"})
                    yield out[columns]

    schema = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long"
    spread = packages.select("path").repartition(max(1, packages.count()))
    return spread.mapInPandas(read, schema + ", payload binary" * payloads)
