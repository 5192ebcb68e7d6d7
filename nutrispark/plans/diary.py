"""The current food diary as a written table that batches are merged into.

Diary entries arrive more than once: exact resends, and corrections that
replace an earlier version (the copy with the latest ``logged_at`` wins).
The table is stored as an append-only set of batch folders below one root;
its current content is the latest version of every entry over all batches.
Merging a batch only appends, so re-merging a batch, or merging batches in
any order, gives the same current table, and a merge stopped part-way leaves
nothing a reader sees (Spark commits a folder's files at the end of the write).
``compact`` rewrites the current content as one snapshot that later reads
start from.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from nutrispark.operators.analytics import current_entries

ENTRY_SCHEMA = (
    "entry_id bigint, user_id bigint, eaten_at timestamp_ntz, logged_at timestamp, "
    "code string, grams double, meal_slot string"
)
ENTRY_COLUMNS = ["entry_id", "user_id", "eaten_at", "logged_at", "code", "grams", "meal_slot"]


def _stamp() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


class DiaryTable:
    """Current diary entries kept below ``root`` in a shared file system."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def merge(self, batch: DataFrame, label: str | None = None) -> str:
        """Append one batch of diary rows; returns the folder written.

        Each batch is reduced to its own latest version per entry before it
        is written, so resends inside a batch cost nothing later.
        """
        folder = f"{self.root}/batch-{label or ''}{'-' if label else ''}{_stamp()}"
        current_entries(batch.select(*ENTRY_COLUMNS)).write.mode("errorifexists").parquet(folder)
        return folder

    def _read(self, pattern: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(ENTRY_SCHEMA).parquet(f"{self.root}/{pattern}")
        except AnalysisException:
            return None

    def history(self) -> DataFrame:
        """Every written version of every entry (snapshot and batches)."""
        parts = [p for p in (self._read("snapshot-*"), self._read("batch-*")) if p is not None]
        if not parts:
            return self.spark.createDataFrame([], ENTRY_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def current(self) -> DataFrame:
        """One row per entry: its version with the latest ``logged_at``."""
        return current_entries(self.history()).select(*ENTRY_COLUMNS)

    def compact(self) -> str:
        """Write the current content as a snapshot folder; batches stay readable.

        Readers union snapshots and batches and keep the latest version, so a
        snapshot never changes the result, it only shortens later scans once
        old batch folders are retired by the table's owner.
        """
        folder = f"{self.root}/snapshot-{_stamp()}"
        self.current().write.mode("errorifexists").parquet(folder)
        return folder
