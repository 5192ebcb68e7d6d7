"""Deliveries in every format, with rows and files made up for the tests."""

from __future__ import annotations

import io
import json
import tempfile
import zipfile

import pytest
from nutrispark.plans import release as rp
from nutrispark.sources.json_documents import parse_documents


def zipped(**members) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        for name, text in members.items():
            archive.writestr(name.replace("_", "."), text)
    return out.getvalue()


def contents(published: rp.PublishedRelease) -> dict:
    return {name: sorted(map(repr, df.collect())) for name, df in published.release.tables().items()}


def test_documents_count_as_a_whole(spark):
    good = '﻿[{"樣本數": 3,\n "標準差": 8.30},\n {"俗名": null}]'
    files = {
        "good.json": good.encode(), "one.json": '{"俗名": "a"}'.encode(), "none.json": b"[]",
        "cut.json": good[:-1].encode(), "bytes.json": b"[\xff]", "mixed.json": b"[{}, 1]", "empty.json": b"",
        "some.zip": zipped(x_json=good, y_json="{", z_txt="{}"), "other.zip": zipped(z_txt="{}"), "bad.zip": b"PK",
    }
    rows = spark.createDataFrame([(k, bytearray(v)) for k, v in files.items()], "path string, content binary")
    found = parse_documents(rows).collect()
    records = sorted((r.file_name, r.number_of_samples, r.standard_deviation, r.common_name) for r in found
                     if r.reason is None and r.number_of_samples)
    assert records == [("good.json", "3", "8.30", None), ("some.zip/x.json", "3", "8.30", None)]
    assert sum(r.reason is None for r in found) == 5
    assert sorted(r.file_name for r in found if r.reason) == [
        "bad.zip", "bytes.json", "cut.json", "empty.json", "mixed.json", "other.zip", "some.zip/y.json"]


def test_a_damaged_table_is_noticed(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="confirm-")
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "id bigint, name string")
    assert rp.write_table(rows, f"{root}/good", ["id"], confirm=True).count() == 3
    read = rp.read_table
    monkeypatch.setattr(rp, "read_table", lambda *args: read(*args).distinct())
    with pytest.raises(RuntimeError, match="differ"):
        rp.write_table(rows, f"{root}/bad", ["id"], confirm=True)
