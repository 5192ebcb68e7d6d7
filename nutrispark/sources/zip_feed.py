"""Reading feed files delivered inside ZIP archives.

Archives are listed from their directories, then each member whose name ends in
``.json`` or ``.jsonl`` is inflated as a stream by a task of its own, straight
from storage, so neither an archive nor a member has to fit in memory. The lines
go through the same parsing as plain files.
"""

from __future__ import annotations

import io
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutrispark.schema import RAW_COLUMNS
from nutrispark.sources.json_feed import UNREADABLE, parse_lines

# The Python functions below run on executors; shipping them by value means
# executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

JSON_SUFFIXES = (".json", ".jsonl")

# What damaged, encrypted or unknown archives and members raise, and texts that are not
# UTF-8 (a ValueError, as for a place outside a damaged archive).
BROKEN = (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError, ValueError)

# Lines handed to Spark at a time.
_CHUNK = 20_000


def _open(path: str) -> io.BufferedIOBase:
    store, name = fs.FileSystem.from_uri(path)
    return store.open_input_file(name)


def _members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in batches:
        out = []
        for path in frame["path"]:
            try:
                with _open(path) as source, zipfile.ZipFile(source) as archive:
                    names = [m for m in archive.namelist() if m.lower().endswith(JSON_SUFFIXES)]
                out += [(path, name, None) for name in names] or [(path, None, "archive holds no JSON member")]
            except BROKEN as err:
                out.append((path, None, f"unreadable archive: {err}"))
        yield pd.DataFrame(out, columns=["archive", "file_name", "reason"], dtype=object)


def _lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["archive", "file_name", "line_no", "line", "reason"]
    for frame in batches:
        for path, member in zip(frame["archive"], frame["file_name"]):
            rows: list[tuple] = []
            try:
                with _open(path) as source, zipfile.ZipFile(source) as archive, archive.open(member) as packed:
                    for number, line in enumerate(io.TextIOWrapper(packed, "utf-8", newline="\n"), start=1):
                        rows.append((path, member, number, line.rstrip("\n").rstrip("\r"), None))
                        if len(rows) >= _CHUNK:
                            yield pd.DataFrame(rows, columns=columns)
                            rows = []
            except BROKEN as err:
                rows.append((path, member, None, None, f"unreadable member: {err}"))
            if rows:
                out = pd.DataFrame(rows, columns=columns)
                yield out.astype({"line_no": "Int64"})


def archive_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of every JSON member of the archives below ``paths``.

    Returns ``archive, file_name, line_no, line, reason``. ``reason`` is set instead
    of a line for an archive that holds no JSON member or cannot be opened, and where
    reading a member broke off.
    """
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(paths).select("path")
    tasks = spark.sparkContext.defaultParallelism
    found = archives.repartition(tasks).mapInPandas(_members, "archive string, file_name string, reason string")
    # Members are dealt evenly: an archive may hold one or thousands.
    members = found.repartition(tasks * 4, "archive", "file_name")
    schema = "archive string, file_name string, line_no bigint, line string, reason string"
    lines = members.where(F.col("file_name").isNotNull()).select("archive", "file_name").mapInPandas(_lines, schema)
    empty = F.lit(None)
    return lines.unionByName(
        members.where(F.col("file_name").isNull()).select(
            "archive", "file_name", empty.cast("bigint").alias("line_no"), empty.cast("string").alias("line"), "reason"
        )
    )


def parse_archives(lines: DataFrame) -> DataFrame:
    """Parse archive lines as ``parse_lines`` does.

    Archives and members that could not be read have a row with ``status``
    unreadable and the ``reason``.
    """
    read = parse_lines(lines.where(F.col("reason").isNull()).drop("reason"))
    broken = lines.where(F.col("reason").isNotNull()).withColumn("status", F.lit(UNREADABLE))
    return read.unionByName(broken.select("*", *(F.lit(None).cast("string").alias(c) for c in RAW_COLUMNS)))
