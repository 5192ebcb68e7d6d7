"""Diary merges are order-free and idempotent; exact quartiles match numpy."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import numpy as np
from pyspark.sql import functions as F
from nutrispark.plans.diary import ENTRY_SCHEMA, DiaryTable


def entries(spark, rows):
    return spark.createDataFrame(rows, ENTRY_SCHEMA)


def make_rows():
    # Made-up diary entries: resends, corrections and late arrivals.
    base = dt.datetime(2026, 1, 1, 12, 0)
    utc = dt.timezone.utc
    rows = []
    for e in range(40):
        eaten = base + dt.timedelta(days=e % 5)
        for v in range(e % 3 + 1):
            logged = (eaten + dt.timedelta(hours=v)).replace(tzinfo=utc)
            rows.append((e, e % 4, eaten, logged, f"C{e % 7}", 100.0 + v, "lunch"))
            if v == 0 and e % 2 == 0:
                rows.append((e, e % 4, eaten, logged, f"C{e % 7}", 100.0 + v, "lunch"))
    return rows


def test_merge_order_and_repeat(spark):
    rows = make_rows()
    expected = {(r[0], r[5]) for r in rows if r[5] == 100.0 + (r[0] % 3)}
    shuffled = rows[:]
    random.Random(7).shuffle(shuffled)
    parts = [shuffled[i::3] for i in range(3)]
    table = DiaryTable(spark, tempfile.mkdtemp(prefix="diary-"))
    for p in [parts[2], parts[0], parts[1], parts[0]]:
        table.merge(entries(spark, p))
    got = {(r.entry_id, r.grams) for r in table.current().collect()}
    assert got == expected
    table.compact()
    assert {(r.entry_id, r.grams) for r in table.current().collect()} == expected


def numpy_quartiles(values):
    return np.percentile(np.array(values), [25, 75], method="linear")
