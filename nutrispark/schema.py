"""Feed field names, table schemas and the nutrient names the jobs depend on."""

from __future__ import annotations

from pyspark.sql import types as T

# The 14 feed fields: (key in the delivered JSON, column in the raw table,
# cleaned column name). The JSON keys are the feed's own Chinese labels.
FEED_FIELDS = [
    ("食品分類", "food_category", "category"),
    ("整合編號", "integration_code", "code"),
    ("樣品名稱", "sample_name", "name_zh"),
    ("樣品英文名稱", "sample_name_en", "name_en"),
    ("俗名", "common_name", "alias"),
    ("內容物描述", "content_description", "description"),
    ("廢棄率", "waste_percentage", "waste_rate"),
    ("每單位重", "per_unit_weight", "serving_size"),
    ("分析項分類", "analysis_category", "nutrient_category"),
    ("分析項", "analysis_item", "nutrient_name"),
    ("含量單位", "content_unit", "unit"),
    ("每100克含量", "content_per_100g", "value_raw"),
    ("樣本數", "number_of_samples", "sample_count"),
    ("標準差", "standard_deviation", "std_deviation"),
]

RAW_COLUMNS = [raw for _, raw, _ in FEED_FIELDS]
JSON_KEYS = [key for key, _, _ in FEED_FIELDS]

# Every raw feed column is text; numbers are parsed during cleaning.
RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

# Cleaned column order (one row per feed row).
CLEAN_ORDER = [
    "code", "name_zh", "name_en", "category", "alias", "description",
    "waste_rate", "serving_size", "nutrient_category", "nutrient_name",
    "unit", "value_raw", "sample_count", "std_deviation",
]

# Optional text fields that become null when blank.
BLANK_TO_NULL_COLUMNS = ("name_en", "alias", "description", "unit")

# Marks stripped before reading unit numbers: the percent sign, the gram mark
# 克 and the full-width space U+3000.
WASTE_RATE_MARKS = "%\u3000"
SERVING_SIZE_MARKS = "克\u3000"

# The eight food attributes that make up one food row.
FOOD_ATTRIBUTES = [
    "code", "name_zh", "name_en", "category", "alias", "description",
    "waste_rate", "serving_size",
]

# The compound ratio nutrient and the three nutrients it is split into,
# in part order: polyunsaturated (P), monounsaturated (M), saturated (S).
RATIO_NUTRIENT = "P/M/S"
RATIO_PARTS = [
    "脂肪酸比例-多元不飽和(P)",
    "脂肪酸比例-單元不飽和(M)",
    "脂肪酸比例-飽和(S)",
]
RATIO_PREFIX = "脂肪酸比例"

# Nutrient names the analytics use: energy, crude protein, crude fat,
# total carbohydrate, sodium and vitamin C.
ENERGY = "熱量"
PROTEIN = "粗蛋白"
FAT = "粗脂肪"
CARBOHYDRATE = "總碳水化合物"
SODIUM = "鈉"
VITAMIN_C = "維生素C"

# Water, ash and alcohol, which make up the rest of a food's weight.
WATER = "水分"
ASH = "灰分"
ALCOHOL = "酒精"

# Published tables, in release order.
TABLE_NAMES = ["categories", "nutrient_categories", "foods", "nutrients", "food_nutrients"]

FOODS_COLUMNS = [
    "id", "code", "name_zh", "name_en", "category_id", "alias", "description",
    "waste_rate", "serving_size",
]
NUTRIENTS_COLUMNS = ["id", "category_id", "name", "unit"]
FACT_COLUMNS = ["food_id", "nutrient_id", "value_per_100g", "sample_count", "std_deviation"]
