"""Planted questions are found, changed values included, and other texts left alone."""

from __future__ import annotations

import random
import re
import time

from nutrispark.llm import jobs
from nutrispark.llm.decontamination import BenchmarkIndex, WordCodes, find_benchmark_leaks

# A question made up for the test.
QUESTION = (
    "On Monday the baker Anna sold 12 loaves of bread to her neighbour Boris for 30 euros. "
    "Later that day Anna gave 4 loaves away. How many loaves did Anna have left if she baked 50 kg?"
)
RENAMED = QUESTION.replace("Anna", "Clara").replace("Boris", "Dmitri").replace("12", "77").replace("50 kg", "90 lb")
# The same name stands for several people: not the same question.
MIXED = QUESTION.replace("Anna sold", "Clara sold").replace("Anna gave", "Erik gave").replace("did Anna", "did Frida")


def filler(seed: int, words: int = 200) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(4000)}x" for _ in range(words)) + "."


def leaks(spark, docs, items, **options):
    found = find_benchmark_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), **options
    )
    return sorted((r.doc_id, r.item_id, r.new_values) for r in found.collect())


def test_exact_and_changed_questions(spark):
    docs = [
        (1, filler(1) + " " + QUESTION + " " + filler(2)), (2, filler(3) + " " + RENAMED), (3, MIXED), (4, filler(4)), (5, None), (6, ""),
        (7, QUESTION.upper()[:20]), (8, filler(5) + " " + MIXED + " " + RENAMED), (9, QUESTION[: len(QUESTION) // 2]), (1, QUESTION), (10, "12 " * 50_000),
    ]
    items = [(100, QUESTION), (101, filler(9, 30)), (102, None), (103, "too short"), (104, "1 2 3 4 5 6 7"), (100, QUESTION)]
    expected = sorted([(1, 100, False)] * 4 + [(2, 100, True)] * 2 + [(8, 100, True)] * 2)
    assert leaks(spark, docs, items) == expected
    assert leaks(spark, docs, items, benchmark_chars=100) == expected
    assert leaks(spark, docs, []) == [] == leaks(spark, [], items)


def test_names_that_open_sentences_or_have_two_words(spark):
    """The questions are made up for the test."""
    apples = "Anna buys 12 apples. Anna eats 3 apples. How many apples has Anna left?"
    bread = "In the morning Anna Smith sells some bread to the man next door, and then Anna Smith walks home with 9 euros."
    docs = [(1, filler(1) + " " + apples.replace("Anna", "Tom")), (2, bread.replace("Anna Smith", "Tom")), (3, apples.replace("Anna eats", "Tom eats"))]
    assert leaks(spark, docs, [(100, apples), (101, bread)]) == [(1, 100, True), (2, 101, True)]


def test_copies_in_any_case_and_without_plain_words(spark):
    """The questions are made up for the test."""
    sum_up, title = "Compute 12 + 7 * 3 - 5 / 2", "The Old Man Of The Sea Who Lost His Hat"
    docs = [(1, QUESTION.lower()), (2, filler(1) + " " + QUESTION.upper()), (3, filler(2) + " " + sum_up), (4, title), (5, title.lower()), (6, sum_up.replace("7", "8"))]
    expected = [(1, 100, False), (2, 100, False), (3, 101, False), (4, 102, False), (5, 102, False), (6, 101, True)]
    assert leaks(spark, docs, [(100, QUESTION), (101, sum_up), (102, title)]) == expected


def test_short_and_unspaced_questions(spark):
    """The questions are made up for the test."""
    chinese, short, word = "小明有十二個蘋果吃了三個還剩幾個", "Who wrote Hamlet?", "Paris."
    docs = [(1, f"{filler(1)} {chinese}。{filler(2)}"), (2, "He asked who wrote Hamlet and left"), (3, "paris"), (4, "In Paris, who wrote this?"), (5, chinese[:6])]
    assert leaks(spark, docs, [(100, chinese), (101, short), (102, word)]) == [(1, 100, False), (2, 101, False), (3, 102, False)]


def test_large_ids_beside_nulls(spark):
    docs, items = [(2**60 + 1, QUESTION), (None, QUESTION), (2**60 + 3, QUESTION)], [(2**60 + 5, QUESTION), (None, QUESTION)]
    found = find_benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(d, i) for d, _ in docs for i, _ in items}


def test_templates_equal_plain_search():
    """Questions made up of few words and values, against a search of all places for whole copies of their template."""
    rng = random.Random(8)
    verbs = ["sold", "gave", "took", "made"]

    def story(names: list[str], numbers: list[int], order: list[int]) -> str:
        return " ".join(f"then {names[i]} {verbs[i]} exactly {numbers[i]} of them to the old shop," for i in order)

    def drawn() -> tuple[list[str], list[int]]:
        return [rng.choice(["Anna", "Boris", "Clara"]) for _ in verbs], [rng.randrange(3) for _ in verbs]

    found = 0
    for _ in range(400):
        order = rng.sample(range(4), 3)
        (names, numbers), (others, values) = drawn(), drawn()
        index = BenchmarkIndex([("1", story(names, numbers, order))])
        text = f"{filler(rng.randrange(9), 20)} {story(others, values, order)} {filler(1, 9)}"
        pairs = {(a, b) for i in order for a, b in ((names[i], others[i]), (numbers[i], values[i]))}
        consistent = len({a for a, _ in pairs}) == len(pairs)
        assert [m[2] for m in index.matches([None, text, ""], WordCodes()) if m[2] == 1.0] == [1.0] * consistent
        found += consistent
    assert 20 < found < 380


def test_repeated_near_matches_take_time_in_proportion():
    """Texts that repeat a question with other names inside it, or the opening of very many."""
    index = BenchmarkIndex([("1", QUESTION)] + [(str(i), f"In the year of the great flood word{i} came to {filler(i, 20)}") for i in range(3000)])
    spent = []
    for copies in (1000, 4000):
        text = " ".join([MIXED, "In the year of the great flood"] * copies)
        start = time.process_time()
        assert list(index.matches([text], WordCodes())) == []
        spent.append(time.process_time() - start)
    assert spent[1] < 10 * spent[0] + 0.5


def test_whole_table(spark, small_dir):
    """Every document that shares most five-word runs with an item is found, and few others."""
    def runs(text):
        words = re.findall(r"\w+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    items = {r.item_id: runs(r.text) for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").collect()}
    expected = set()
    for doc in spark.read.parquet(f"{small_dir}/documents.parquet").collect():
        have = runs(doc.text)
        expected |= {(doc.doc_id, i) for i, w in items.items() if w and len(w & have) >= 0.8 * len(w)}
    found = {(r.doc_id, r.item_id) for r in jobs.benchmark_leaks(spark, small_dir).collect()}
    assert found == expected and found
