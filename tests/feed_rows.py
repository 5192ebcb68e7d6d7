"""Hand-built feed rows for unit tests (made up for the tests)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nutrispark.schema import RAW_COLUMNS, RAW_SCHEMA

BASE = dict(
    food_category="堅果類", integration_code="N0417", sample_name="烤核桃", sample_name_en="Roasted walnut",
    common_name="", content_description="整粒", waste_percentage="0", per_unit_weight="28克",
    analysis_category="一般成分", analysis_item="粗蛋白", content_unit="g", content_per_100g="14.6",
    number_of_samples="4", standard_deviation="0.7",
)


def row(**changes) -> tuple:
    values = {**BASE, **changes}
    return tuple(values[c] for c in RAW_COLUMNS)


def feed(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, RAW_SCHEMA)


def base_fixture(spark: SparkSession) -> DataFrame:
    """Three foods, seven measurements: firm tofu, chestnut pumpkin and smoked salmon."""
    tofu = dict(food_category="豆類", integration_code="D0310", sample_name="板豆腐", sample_name_en="Firm tofu",
                per_unit_weight="320克")
    pumpkin = dict(food_category="蔬菜類", integration_code="V0822", sample_name="栗南瓜",
                   sample_name_en="Chestnut pumpkin", waste_percentage="18%", per_unit_weight="900.0克")
    salmon = dict(food_category="魚貝類", integration_code="W0156", sample_name="煙燻鮭魚",
                  sample_name_en="Smoked salmon", content_description="切片", per_unit_weight="40")
    energy = dict(analysis_category="熱量", analysis_item="熱量", content_unit="kcal")
    return feed(spark, [
        row(**tofu, **energy, content_per_100g="88"),
        row(**tofu, content_per_100g=" 8.7 "),
        row(**tofu, analysis_category="礦物質", analysis_item="鈉", content_unit="mg", content_per_100g="6"),
        row(**pumpkin, **energy, content_per_100g="74"),
        row(**pumpkin, analysis_item="膳食纖維", content_per_100g="2.9"),
        row(**salmon, content_per_100g="23.8"),
        row(**salmon, analysis_category="脂肪酸", analysis_item="P/M/S", content_unit=None,
            content_per_100g="2.40/3.15/1.10"),
    ])
