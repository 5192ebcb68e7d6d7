"""Column expressions for cleaning feed text and reading numbers from it.

Everything here returns a ``Column`` built from Spark's built-in functions, so
it stays inside whole-stage code generation and runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode space separators removed at both ends of every feed value:
# U+0020, U+00A0, U+1680, U+2000-U+200A, U+202F, U+205F and U+3000.
# Tabs, newlines and U+FEFF are deliberately not in this set.
UNICODE_SPACES = (
    "\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)

# A plain decimal number: optional sign, digits with an optional decimal
# point (at least one digit), optional exponent. NaN, infinity, hex, type
# suffixes such as "7d", inner spaces and thousands separators are rejected.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c: Column | str) -> Column:
    """Trim Unicode space separators from both ends; null stays null."""
    return F.btrim(_col(c), F.lit(UNICODE_SPACES))


def blank_to_null(c: Column | str) -> Column:
    """Null for a value that is empty after trimming, else the trimmed value."""
    return F.nullif(utrim(c), F.lit(""))


def parse_double(c: Column | str) -> Column:
    """Read already-trimmed text as a double when it is a plain decimal number.

    The regex guard keeps Spark from accepting forms such as ``7d`` or
    ``0x1p3``; the guarded cast then cannot fail.
    """
    s = _col(c)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def parse_int_rounded(c: Column | str) -> Column:
    """Read already-trimmed text as an int, rounding halves away from zero.

    The text goes through ``decimal(38,0)`` so ``3.0``, ``2.5`` and ``1e2``
    become 3, 3 and 100; values outside the 32-bit range become null.
    """
    s = _col(c)
    return F.when(
        s.rlike(NUMBER_PATTERN), s.try_cast("decimal(38,0)").try_cast("int")
    )


def strip_chars(c: Column | str, chars: str) -> Column:
    """Remove every occurrence of each character in ``chars``."""
    out = _col(c)
    for ch in chars:
        out = F.replace(out, F.lit(ch), F.lit(""))
    return out


def halve_double_spaces(c: Column | str) -> Column:
    """Replace each non-overlapping pair of U+0020 spaces with one, left to right.

    A literal replace in one pass: two spaces give one, three give two.
    """
    return F.replace(_col(c), F.lit("  "), F.lit(" "))


def round_half_away(c: Column | str, digits: int) -> Column:
    """Round a double to ``digits`` decimals, halves away from zero.

    Works on the magnitude so negative values mirror positive ones, and
    uses ``floor(x * scale + 0.5)`` so the result does not depend on the
    engine's own rounding mode for doubles.
    """
    x = _col(c)
    scale = float(10**digits)
    # From 2**52 on a double has no fraction left to round, and a long may overflow.
    mag = F.when(F.abs(x) * scale >= F.lit(2.0**52), F.abs(x)).otherwise(
        F.floor(F.abs(x) * scale + F.lit(0.5)) / F.lit(scale)
    )
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(
        F.signum(x) * mag
    )


def contains_ci(haystack: Column | str, needle: Column | str) -> Column:
    """Case-insensitive literal substring test using Unicode lower-casing."""
    return F.contains(F.lower(_col(haystack)), F.lower(_col(needle)))


def ascii_lower(c: Column | str) -> Column:
    """Fold only ASCII letters to lower case, as SQL ``LIKE`` in SQLite does."""
    return F.translate(
        _col(c), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )


def char_ngrams(c: Column | str, n: int) -> Column:
    """Distinct ``n``-character substrings of a string (by code point).

    Strings shorter than ``n`` and null give an empty array, never a
    shorter gram: ``sequence`` would count down otherwise.
    """
    s = _col(c)
    length = F.char_length(s)
    grams = F.transform(
        F.sequence(F.lit(1), length - F.lit(n - 1)),
        lambda i: F.substring(s, i, F.lit(n)),
    )
    return F.when(
        s.isNotNull() & (length >= F.lit(n)), F.array_distinct(grams)
    ).otherwise(F.array().cast("array<string>"))
