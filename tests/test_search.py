"""Indexed search returns exactly what a substring scan returns."""

from __future__ import annotations

from pyspark.sql import functions as F

from nutrispark.operators.search import food_postings, match_foods, match_nutrients, match_terms, nutrient_postings, per_text

# Made-up food names for the test, with repeated characters, mixed case,
# Greek letters, punctuation and LIKE wildcards.
FOODS = [
    (1, "A1", "雞胸肉(水煮)", "Chicken Breast, Boiled", "雞肉"),
    (2, "A2", "1111", "eleven", None),
    (3, "A3", "11111", None, "ONE"),
    (4, "A4", "β-胡蘿蔔素", "Beta Carotene", "50%_off"),
    (5, "A5", "蛋", "Egg", ""),
    (6, "A6", "皮蛋豆腐", "PRESERVED egg tofu", "皮蛋"),
    (7, None, "ΑΣ soup", "ΑΣ", None),
    (8, "A8", "  padded  ", "x", "y"),
]
TERMS = ["雞胸肉", "111", "1111", "11111", "β-胡", "50%_", "%", "_", "蛋", "皮蛋", "egg", "EGG",
         "ΑΣ", "ασ", "  p", "", None, "chicken breast", "ck", "不存在的字", "o"]


def foods_df(spark):
    return spark.createDataFrame(FOODS, "id bigint, code string, name_zh string, name_en string, alias string")


def brute_force(terms):
    out = set()
    for tid, term in enumerate(terms):
        if not term:
            continue
        t = term.lower()
        for fid, _, zh, en, alias in FOODS:
            fields = [zh] if len(term) < 3 else [zh, en, alias]
            if any(f is not None and t in f.lower() for f in fields):
                out.add((tid, fid))
    return out


def test_batch_search_equals_scan(spark):
    foods = foods_df(spark)
    postings = food_postings(foods)
    terms = spark.createDataFrame(list(enumerate(TERMS)), "term_id bigint, term string")
    got = {tuple(r) for r in match_foods(terms, foods, postings).collect()}
    assert got == brute_force(TERMS)


def test_case_sensitive_match(spark):
    foods = foods_df(spark)
    postings = food_postings(foods)
    terms = spark.createDataFrame([(0, "egg"), (1, "PRESERVED"), (2, "preserved"), (3, "蛋")], "term_id bigint, term string")
    got = {tuple(r) for r in match_terms(terms, foods, postings, ["name_en"], ["name_en"], True).collect()}
    assert got == {(0, 6), (1, 6)}


def test_postings_shape(spark):
    foods = foods_df(spark)
    posts = food_postings(foods)
    assert posts.where(F.col("food_id") == 5).count() == 1
    assert posts.groupBy("food_id", "field", "gram").count().where("count > 1").count() == 0
    grams = {r.gram for r in posts.where((F.col("food_id") == 2) & (F.col("field") == "name_zh")).collect()}
    assert grams == {"111"}


def test_nutrient_search(spark):
    nutrients = spark.createDataFrame(
        [(1, "β-胡蘿蔔素", "ug"), (2, "鈉", "mg"), (3, "脂肪酸C18:2", "mg"), (4, "維生素C", "mg")],
        "id bigint, name string, unit string",
    )
    terms = spark.createDataFrame([(0, "β-胡"), (1, "C18:"), (2, "鈉"), (3, "維生素")], "term_id bigint, term string")
    got = {tuple(r) for r in match_nutrients(terms, nutrients, nutrient_postings(nutrients)).collect()}
    assert got == {(0, 1), (1, 3), (3, 4)}


def test_a_text_that_many_terms_share_is_searched_once(spark):
    foods = foods_df(spark)
    terms = spark.createDataFrame([(i, t) for i, t in enumerate(["egg", "蛋", None, "egg", "", "egg"])], "term_id bigint, term string")
    searched = []

    def find(texts):
        searched.extend(r.term for r in texts.collect())
        return match_foods(texts, foods, food_postings(foods))

    found = sorted(map(tuple, per_text(terms, find).collect()))
    assert found == sorted(map(tuple, match_foods(terms, foods, food_postings(foods)).collect()))
    assert sorted(searched) == ["", "egg", "蛋"]
