"""Every job with reference SQL returns the same rows as DuckDB does."""

from __future__ import annotations

import pytest

from nutrispark import jobs
from nutrispark.operators.sql_reference import available, reference_sql

from .helpers import assert_same_rows

NAMES = available()

# Sums rounded to one decimal may differ by one step where the unrounded sum
# lies on a rounding boundary, because floating-point sums depend on order.
ROUNDING_STEP = {"recipe_nutrition": 0.1 + 1e-9, "recipe_edible_portion": 0.1 + 1e-9}


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    n = assert_same_rows(df, reference_sql(name), small_dir, abs_tol=ROUNDING_STEP.get(name, 1e-9))
    assert n >= 0


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    df = getattr(jobs, name)(spark, odd)
    assert_same_rows(df, reference_sql(name), odd, abs_tol=ROUNDING_STEP.get(name, 1e-9))
