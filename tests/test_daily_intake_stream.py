"""Daily totals kept up to date batch by batch."""

from __future__ import annotations

import datetime as dt
import tempfile

from nutrispark.operators.clean import clean_feed
from nutrispark.operators.normalize import normalize
from nutrispark.plans.diary import ENTRY_SCHEMA
from nutrispark.schema import PROTEIN
from nutrispark.streaming.daily_intake import DailyIntakeState

from .feed_rows import feed, row


def test_a_batch_passes_over_the_history_three_times(spark, monkeypatch):
    """Made-up entries: the second batch moves the first entry to another day."""
    passed = spark.sparkContext.accumulator(0)

    def count(frames):
        for frame in frames:
            passed.add(len(frame))
            yield frame

    def entries(*rows):
        return spark.createDataFrame(
            [(n, 1, dt.datetime(2026, 1, day), dt.datetime(2026, 2, logged), "N0417", 100.0, "lunch") for n, day, logged in rows],
            ENTRY_SCHEMA,
        )

    release = normalize(clean_feed(feed(spark, [row()])))
    state = DailyIntakeState(spark, tempfile.mkdtemp(prefix="stream-"))
    state.apply_batch(release, entries((1, 1, 1), (2, 1, 1)), 0, [PROTEIN])
    history = state.entries.history
    monkeypatch.setattr(state.entries, "history", lambda: history().mapInPandas(count, ENTRY_SCHEMA))
    state.apply_batch(release, entries((1, 2, 2)), 1, [PROTEIN])
    assert {(r.day.day, r.total) for r in state.totals().collect()} == {(1, 14.6), (2, 14.6)}
    assert passed.value <= 3 * 3
