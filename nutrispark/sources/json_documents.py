"""Reading deliveries whose files are whole JSON documents, plain or in ZIP archives.

Each document is one object or an array of objects, written over any number of
lines. A document counts as a whole: if it is not valid JSON, none of its records
are taken and one row says why. Files are read in parallel, each by one task,
which needs memory for the file's largest document.
"""

from __future__ import annotations

import io
import sys
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from nutrispark.schema import RAW_COLUMNS
from nutrispark.sources.json_feed import read_objects, record_values
from nutrispark.sources.zip_feed import BROKEN

# The Python functions below run on executors; shipping them by value means
# executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_COLUMNS = ["file_name", "reason", *RAW_COLUMNS]

# Records handed back to Spark at a time.
_CHUNK = 20_000


def _rejected(name: str, reason: str) -> pd.DataFrame:
    return pd.DataFrame([[name, reason, *[None] * len(RAW_COLUMNS)]], columns=_COLUMNS)


def _document(name: str, content: bytes) -> Iterator[pd.DataFrame]:
    try:
        objects = read_objects(content.decode("utf-8-sig"))
    except (ValueError, RecursionError) as err:
        yield _rejected(name, f"not a JSON document of records: {err}")
        return
    for at in range(0, len(objects), _CHUNK):
        rows = [[name, None, *record_values(o)] for o in objects[at : at + _CHUNK]]
        yield pd.DataFrame(rows, columns=_COLUMNS)


def _archive(path: str, content: bytes) -> Iterator[pd.DataFrame]:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except BROKEN as err:
        yield _rejected(path, f"unreadable archive: {err}")
        return
    members = [m for m in archive.namelist() if m.lower().endswith(".json")]
    if not members:
        yield _rejected(path, "archive holds no JSON member")
    for member in members:
        try:
            text = archive.read(member)
        except BROKEN as err:
            yield _rejected(f"{path}/{member}", f"unreadable member: {err}")
            continue
        yield from _document(f"{path}/{member}", text)


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in batches:
        for path, content in zip(frame["path"], frame["content"]):
            yield from (_archive if path.lower().endswith(".zip") else _document)(path, bytes(content))


def parse_documents(files: DataFrame) -> DataFrame:
    """Records of JSON files and of the ``.json`` members of ZIP archives.

    ``files`` has ``path`` and ``content``, as the ``binaryFile`` source gives.
    Returns ``file_name``, ``reason`` and the raw feed columns: one row per record,
    with no ``reason``; and one row with a ``reason`` and nothing else for each
    broken document and each archive without a JSON member.
    """
    columns = ", ".join(f"{c} string" for c in _COLUMNS)
    return files.select("path", "content").mapInPandas(_read, columns)
