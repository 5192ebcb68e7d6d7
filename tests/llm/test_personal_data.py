"""Spans against Python's regular expressions, checksums and masking."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from nutrispark.llm import jobs
from nutrispark.llm.personal_data import find_personal_data, mask_personal_data


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


PLAIN = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
]


def plain_spans(text: str | None) -> list[tuple[int, int, str, int]]:
    return sorted(
        (m.start(), rank, kind, m.end())
        for rank, (kind, pattern, valid) in enumerate(PLAIN)
        for m in re.finditer(pattern, text or "")
        if valid(m[0])
    )


# Invented addresses and numbers; the card numbers are public test numbers.
TEXTS = [
    None, "", "no data here 12", "a@b.c_d@e.f, x@y.z. é😀 me+you@host.example.org.", "1.2.3.4.5.6.7.8 300.1.1.1 001.002.003.004",
    "pay 4111 1111 1111 1111 or 4111-1111-1111-1112 now", "+49 (30) 1234-567 and +1 2", "@@ a@b a@b.c@d.e", "+" * 30 + "1" * 40,
    "9" * 50_000, "a" * 100_000, "x@y.z " * 3000, "1-2-3-4-5 6 7 8 9 0 1 2 3 4", "m@n" + ".o" * 20_000, "12.34.56.78 " * 1200, "+12345678\u0660",
]


def test_base_kinds_equal_plain_matching(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for row in find_personal_data(docs).collect():
        found = [(s.start, s.rank, s.kind, s.end) for s in row.spans if s.rank < len(PLAIN)]
        assert found == plain_spans(row.text), (row.text or "")[:60]


def test_whole_tables(spark, data_root):
    for folder in ("sf0.01", "odd"):
        docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
        total = 0
        for row in find_personal_data(docs).select("text", "spans").collect():
            expected = plain_spans(row.text)
            total += len(expected)
            assert [(s.start, s.rank, s.kind, s.end) for s in row.spans if s.rank < len(PLAIN)] == expected
        assert total > 0
        counts = jobs.document_personal_data(spark, f"{data_root}/{folder}")
        assert counts.agg(F.sum(F.expr("n_email + n_ip + n_card + n_phone"))).first()[0] == total


def kinds(spark, text: str) -> list[str]:
    return [s.kind for s in find_personal_data(spark.createDataFrame([(text,)], "text string")).first().spans]


def test_checksums_and_context(spark):
    """The account numbers are documentation examples, the other numbers are made up."""
    assert "iban" in kinds(spark, "transfer to DE89 3704 0044 0532 0130 00 today")
    assert "iban" in kinds(spark, "GB82WEST12345698765432")
    assert "iban" not in kinds(spark, "transfer to DE88 3704 0044 0532 0130 00 today")
    assert kinds(spark, "her SSN is 123-45-6789") == ["ssn"]
    assert kinds(spark, "part 123-45-6789 is sold out") == []


def test_context_and_words_next_to_numbers(spark):
    """Made-up numbers, and account numbers from documentation, in lists and before other words."""
    assert kinds(spark, "SSN 219-09-9999, 078-05-1120") == ["ssn", "ssn"]
    assert kinds(spark, "219-09-9999, 078-05-1120 (SSN)") == ["ssn", "ssn"]
    assert kinds(spark, "SSN 219-09-9999" + " and" * 12 + " 078-05-1120") == ["ssn"]
    for text in ("ES91 2100 0418 4502 0005 1332 BIC CAIXESBB", "DE89370400440532013000 EUR", "IBAN NO93 8601 1117 947 OK"):
        spans = find_personal_data(spark.createDataFrame([(text,)], "text string")).first().spans
        found = [text[s.start : s.end] for s in spans if s.kind == "iban"]
        assert len(found) == 1 and not found[0].endswith(("BIC", "EUR", "OK"))


def test_masking(spark):
    """Invented addresses and public test numbers."""
    rows = [("write to a.b@c.org, or call +49 30 1234567!",), ("card 4111 1111 1111 1111; 4111 1111 1111 1112",), (None,), ("plain",), ("",)]
    masked = [r[0] for r in spark.createDataFrame(rows, "text string").select(mask_personal_data(F.col("text"))).collect()]
    assert masked == ["write to <email>, or call <phone>!", "card <card>; 4111 1111 1111 1112", None, "plain", ""]


def test_clashing_column_is_replaced(spark):
    docs = spark.createDataFrame([(1, "a@b.cd", 5)], "doc_id long, text string, spans int")
    assert find_personal_data(docs).first().spans[0].kind == "email"
    assert find_personal_data(docs.limit(0)).count() == 0
