"""Reports on hand-built releases, and the plan of a single-term search."""

from __future__ import annotations

import math

from nutrispark import jobs
from nutrispark.operators import clean, normalize

from .feed_rows import feed, row


def _release(spark, rows):
    return normalize.normalize(clean.clean_feed(feed(spark, rows)))


def test_search_reads_only_the_grams_of_its_term(spark, tiny_dir, capsys):
    jobs.search_foods_match(spark, tiny_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "PushedFilters" in plan and "雞胸肉" in "".join(x for x in plan.splitlines() if "PushedFilters" in x and "gram" in x)


def test_ratio_without_a_nutrient_name_gives_no_measurement(spark):
    rows = feed(spark, [row(analysis_item=None, content_per_100g="1/2/3"), row(analysis_item="P/M/S", content_per_100g="1/ 2 /x/4")])
    found = normalize.measurements(clean.clean_feed(rows)).collect()
    assert [r.value_per_100g for r in found] == [1.0, 2.0, None]
