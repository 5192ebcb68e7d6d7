"""Daily nutrient totals kept up to date while diary entries stream in.

A Structured Streaming query reads diary entries (in arrival order) and
handles each micro-batch with ``foreachBatch``:

1. the batch is merged into the diary table (latest ``logged_at`` wins);
2. the (person, day) keys it touches are collected, including the days of
   earlier versions of the same entries, so a correction moves its
   contribution and a late entry reopens a past day;
3. totals for exactly those keys are recomputed from the current diary and
   written as a new version, stamped with the batch id, together with one
   marker row per key (a day can lose all its rows).

The result table is, per (person, day), the rows of its newest version.
Progress is checkpointed by the streaming query; after a restart a batch may
run again and write the same version once more, which reads collapse. Entries
count however late they arrive, so no watermark drops any of them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from nutrispark.operators.analytics import DIARY_NUTRIENTS, current_entries, daily_totals
from nutrispark.operators.normalize import Release
from nutrispark.plans.diary import ENTRY_COLUMNS, ENTRY_SCHEMA, DiaryTable

TOTALS_SCHEMA = "user_id bigint, day date, nutrient string, unit string, total double, version bigint"
RESULT_COLUMNS = ["user_id", "day", "nutrient", "unit", "total"]


class DailyIntakeState:
    """The folders a stream keeps below ``root``: diary entries and totals."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.entries = DiaryTable(spark, f"{self.root}/entries")

    def apply_batch(self, release: Release, batch: DataFrame, batch_id: int, names: list[str]) -> None:
        """Merge one batch and write new totals for the keys it touches."""
        batch = batch.select(*ENTRY_COLUMNS)
        merged = self.entries.merge(batch, label=f"{batch_id:012d}")
        touched = self.spark.read.schema(ENTRY_SCHEMA).parquet(merged).select("entry_id")
        # Kept, since every step below needs the keys and would search the history for them again.
        keys = (
            self.entries.history()
            .join(touched, "entry_id", "left_semi")
            .select("user_id", F.to_date("eaten_at").alias("day"))
            .distinct()
            .checkpoint()
        )
        # Only entries with some version on a touched (person, day) can change
        # those days' totals; their latest versions are found without
        # aggregating the rest of the diary.
        history = self.entries.history()
        involved = (
            history.withColumn("day", F.to_date("eaten_at"))
            .join(keys, ["user_id", "day"], "left_semi")
            .select("entry_id")
            .distinct()
        )
        current = (
            current_entries(history.join(involved, "entry_id", "left_semi"))
            .withColumn("day", F.to_date("eaten_at"))
            .join(keys, ["user_id", "day"], "left_semi")
            .drop("day")
        )
        totals = daily_totals(release, current, names).select(*RESULT_COLUMNS)
        markers = keys.select(
            "user_id",
            "day",
            F.lit(None).cast("string").alias("nutrient"),
            F.lit(None).cast("string").alias("unit"),
            F.lit(None).cast("double").alias("total"),
        )
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]
        (
            totals.unionByName(markers)
            .withColumn("version", F.lit(batch_id).cast("bigint"))
            .write.mode("errorifexists")
            .parquet(f"{self.root}/totals/batch-{batch_id:012d}-{stamp}")
        )

    def totals(self) -> DataFrame:
        """The result table: per (person, day) the rows of its newest version."""
        try:
            written = self.spark.read.schema(TOTALS_SCHEMA).parquet(f"{self.root}/totals/batch-*")
        except AnalysisException:
            return self.spark.createDataFrame([], ", ".join(TOTALS_SCHEMA.split(", ")[:-1]))
        newest = written.groupBy("user_id", "day").agg(F.max("version").alias("version"))
        return (
            written.join(newest, ["user_id", "day", "version"], "left_semi")
            .where(F.col("nutrient").isNotNull())
            .groupBy("user_id", "day", "nutrient", "unit")
            .agg(F.max("total").alias("total"))
            .select(*RESULT_COLUMNS)
        )


def start_daily_intake_stream(
    release: Release,
    entries: DataFrame,
    state_root: str,
    checkpoint: str,
    names: list[str] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over ``entries`` (a streaming DataFrame of diary rows)."""
    names = names or DIARY_NUTRIENTS
    state = DailyIntakeState(entries.sparkSession, state_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        state.apply_batch(release, batch, batch_id, names)

    writer = entries.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
