"""Running a user's SQL text over the published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nutrispark.operators.normalize import Release

DEFAULT_QUERY = "SELECT * FROM foods LIMIT 10"


def first_statement(text: str) -> str:
    """The text up to the first ``;`` that is not inside quotes or a comment."""
    quote = None
    i = 0
    while i < len(text):
        ch = text[i]
        if quote:
            if ch == "\\" and quote != "`":
                i += 2
                continue
            if ch == quote:
                quote = None
        elif ch in ("'", '"', "`"):
            quote = ch
        elif text.startswith("--", i):
            end = text.find("\n", i)
            i = len(text) if end < 0 else end
            continue
        elif text.startswith("/*", i):
            end = text.find("*/", i + 2)
            i = len(text) if end < 0 else end + 2
            continue
        elif ch == ";":
            return text[:i]
        i += 1
    return text


def run_sql(spark: SparkSession, release: Release, text: str | None = None) -> DataFrame:
    """Result of the first statement of ``text`` with the five tables visible by name.

    Without text, a preview of ten foods. Empty text is rejected. The SQL is
    Spark's own dialect and is planned by Catalyst like any other job.
    """
    if text is None:
        text = DEFAULT_QUERY
    statement = first_statement(text).strip()
    if not statement:
        raise ValueError("empty SQL text")
    for name, df in release.tables().items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)
