"""Cleaning keeps every row and parses units, numbers and spaces strictly."""

from __future__ import annotations

import pytest

from nutrispark.operators.clean import clean_feed, column_profile, loss_audit

from .feed_rows import feed, row


def cleaned_one(spark, **changes):
    return clean_feed(feed(spark, [row(**changes)])).collect()[0]


@pytest.mark.parametrize(
    "raw, expected",
    [("  10.5  ", 10.5), ("50%", 50.0), ("150%", 150.0), ("-5%", -5.0), ("abc", None), ("n/a", None),
     ("\u300012.5%\u3000", 12.5), ("", None), (None, None), ("1e2", 100.0), ("NaN", None), ("7d", None)],
)
def test_waste_rate(spark, raw, expected):
    assert cleaned_one(spark, waste_percentage=raw).waste_rate == expected


@pytest.mark.parametrize(
    "raw, expected",
    [("100克", 100.0), ("\u300050\u3000", 50.0), ("", None), ("約一份", None), ("601.0克", 601.0), ("1,000", None)],
)
def test_serving_size(spark, raw, expected):
    assert cleaned_one(spark, per_unit_weight=raw).serving_size == expected


@pytest.mark.parametrize(
    "raw, expected",
    [("3", 3), (" 3 ", 3), ("3.0", 3), ("2.5", 3), ("-2.5", -3), ("1e2", 100), ("n.d.", None), ("", None),
     ("3000000000", None), ("0x10", None)],
)
def test_sample_count(spark, raw, expected):
    assert cleaned_one(spark, number_of_samples=raw).sample_count == expected


@pytest.mark.parametrize(
    "raw, expected", [("1.5e-3", 0.0015), ("-0.5", -0.5), ("3.2e-2", 0.032), ("-", None), ("", None), (None, None)]
)
def test_std_deviation(spark, raw, expected):
    assert cleaned_one(spark, standard_deviation=raw).std_deviation == expected


@pytest.mark.parametrize(
    "raw, expected",
    [("維生素B群  & C", "維生素B群 & C"), ("維生素B群   & C", "維生素B群  & C"), ("a    b", "a  b"),
     ("a\t\tb", "a\t\tb"), ("  一般成分 ", "一般成分"), (None, None)],
)
def test_double_spaces(spark, raw, expected):
    assert cleaned_one(spark, analysis_category=raw).nutrient_category == expected


def test_trim_and_blank(spark):
    r = cleaned_one(
        spark,
        sample_name="  白飯\u3000",
        sample_name_en="   ",
        common_name="\u00a0",
        content_description="",
        content_unit=" ",
        food_category="",
        analysis_item="β-胡蘿蔔素",
        integration_code="\ufeffA1\t",
    )
    assert r.name_zh == "白飯"
    assert r.name_en is None and r.alias is None and r.description is None and r.unit is None
    assert r.category == ""
    assert r.nutrient_name == "β-胡蘿蔔素"
    assert r.code == "\ufeffA1\t"


def test_nulls_keep_rows(spark):
    df = feed(spark, [row(integration_code=None), row(content_per_100g=None), row()])
    out = clean_feed(df).collect()
    assert len(out) == 3
    assert out[0].code is None and out[1].value_raw is None


def test_profile_counts(spark):
    df = feed(spark, [row(integration_code=" A1 "), row(integration_code="A1"), row(integration_code=None),
                      row(integration_code="  ")])
    prof = {r.field: r for r in column_profile(df).collect()}
    code = prof["integration_code"]
    assert (code.null_count, code.blank_count, code.padded_count, code.distinct_count) == (1, 1, 2, 2)
    assert len(prof) == 14


def test_loss_audit(spark):
    df = feed(spark, [
        row(integration_code=None),
        row(analysis_item=None),
        row(analysis_item="P/M/S", content_per_100g="1.5/2"),
        row(content_per_100g="Tr"),
        row(content_per_100g=""),
    ])
    counts = {r.reason: r.row_count for r in loss_audit(clean_feed(df)).collect()}
    assert counts == {"null_code": 1, "null_nutrient_name": 1, "malformed_ratio": 1,
                      "unparsed_value": 1, "empty_value": 1}
