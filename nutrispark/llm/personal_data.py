"""Find and mask personal data in texts.

Regular expressions propose spans, checksums confirm those that have one, and
words nearby raise or lower a span's score. Everything runs in Spark's own
functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spans scoring less are dropped.
MIN_SCORE = 0.5
CONTEXT_SCORE = 0.4
CONTEXT_CHARS = 40

# A match and the text up to the next of its kind have three characters or more, so
# this many neighbours always reach over the context.
CONTEXT_MATCHES = CONTEXT_CHARS // 3 + 1

PART = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _card(match: Column) -> Column:
    digits = _digits(match)
    return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)


def _iban(match: Column) -> Column:
    """ISO 13616: the number with its first four characters last leaves 1 modulo 97."""
    compact = F.regexp_replace(match, " ", "")
    moved = F.concat(F.substr(compact, F.lit(5)), F.substring(compact, 1, 4))
    # Letters count as 10 to 35, so they shift the number by two places.
    rest = F.aggregate(
        F.transform(F.split(moved, ""), lambda c: F.ascii(c)),
        F.lit(0),
        lambda rest, c: F.when(c >= 65, rest * 100 + c - 55).otherwise(rest * 10 + c - 48) % 97,
    )
    return F.length(compact).between(15, 34) & (rest == 1)


# Length of an account number by country (ISO 13616).
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """Numbers of their country's length, so that a word after them stays out; else any length."""
    known = (rf"(?:{c.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}" for n, c in IBAN_LENGTHS.items())
    other = r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?"
    return rf"(?<![A-Za-z0-9])(?:{'|'.join([*known, other])})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``needs`` is a cheap test that a text can hold any. A match that passes
    ``valid`` has the score ``score``, and ``CONTEXT_SCORE`` more next to a word of
    ``context``.
    """

    name: str
    pattern: str
    needs: str
    score: float
    context: str
    valid: Callable[[Column], Column] = lambda match: F.lit(True)


# Quantifiers are possessive and matches start where a run of their characters
# does (or where the last match ended), so that long runs take linear time.
KINDS = (
    Kind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        0.9,
        "mail|contact|write|address",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"[0-9]\.[0-9]",
        0.5,
        r"\bip\b|host|server|address",
        lambda match: match.rlike(rf"^{PART}(?:\.{PART}){{3}}$"),
    ),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9]", 0.8, "card|visa|credit|pay", _card),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        r"\+[0-9]",
        0.6,
        "phone|call|tel|mobile",
        lambda match: F.length(_digits(match)).between(9, 15),
    ),
    Kind(
        "iban",
        _iban_pattern(),
        "[A-Z]{2}[0-9]{2}",
        0.9,
        "iban|account|bank|konto",
        _iban,
    ),
    # Nothing but its neighbourhood tells this number from others of its shape.
    Kind(
        "ssn",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        "[0-9]-[0-9]",
        0.3,
        r"\bssn\b|social security",
    ),
)

SPAN = "array<struct<start:int,rank:int,kind:string,end:int,score:double>>"
FOUND = "array<struct<gap:string,match:string,score:double>>"

# Sums run over blocks of this many numbers, so that long arrays take linear time.
SUM_BLOCK = 500


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def totals_before(numbers: Column) -> Column:
    """For each number of an array the sum of all before it."""
    empty = F.array().cast("array<int>")

    def block_totals(total: Column, block: Column) -> Column:
        return F.aggregate(
            block,
            F.struct(total.alias("total"), empty.alias("before")),
            lambda s, x: F.struct(
                (s["total"] + x).alias("total"), F.concat(s["before"], F.array(s["total"])).alias("before")
            ),
        )

    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / SUM_BLOCK).cast("int")),
        lambda i: F.slice(numbers, i * SUM_BLOCK + 1, SUM_BLOCK),
    )
    start = F.struct(F.lit(0).alias("total"), F.array().cast("array<array<int>>").alias("parts"))
    summed = F.aggregate(
        blocks,
        start,
        lambda s, block: _let(
            block_totals(s["total"], block),
            lambda b: F.struct(b["total"].alias("total"), F.concat(s["parts"], F.array(b["before"])).alias("parts")),
        ),
        lambda s: F.flatten(s["parts"]),
    )
    return F.when(F.size(numbers) > 0, summed).otherwise(empty)


def find_kind(text: Column, kind: Kind) -> Column:
    """Every match of a kind with the text before it since the last one, and its score.

    Context is the text around a match, other matches included. The score is null
    for matches that fail. The last element holds the text after all matches and a
    null match.
    """
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    gaps = F.split(text, kind.pattern, -1)

    def judge(s: Column, gap: Column, i: Column) -> Column:
        def text_of(first: Column, last: Column, part: Callable[[Column], Column]) -> Column:
            return F.array_join(F.transform(F.sequence(first, last), part), "")

        def match_at(k: Column) -> Column:
            return F.coalesce(F.get(s["m"], k), F.lit(""))

        before = text_of(
            F.greatest(i - CONTEXT_MATCHES, F.lit(0)), i, lambda k: F.concat(match_at(k - 1), F.get(s["g"], k))
        )
        after = text_of(
            i + 1,
            F.least(i + 1 + CONTEXT_MATCHES, F.size(s["g"]) - 1),
            lambda k: F.concat(F.get(s["g"], k), match_at(k)),
        )
        near = F.concat_ws(" ", F.right(before, F.lit(CONTEXT_CHARS)), F.substring(after, 1, CONTEXT_CHARS))
        score = _let(
            F.lit(kind.score) + F.when(near.rlike(f"(?i){kind.context}"), CONTEXT_SCORE).otherwise(0.0),
            lambda score: F.when(score >= MIN_SCORE, F.least(score, F.lit(1.0))),
        )
        match = F.get(s["m"], i)
        return F.struct(
            gap.alias("gap"), match.alias("match"), F.when(match.isNotNull() & kind.valid(match), score).alias("score")
        )

    found = _let(
        F.struct(matches.alias("m"), gaps.alias("g")),
        lambda s: F.transform(s["g"], lambda gap, i: judge(s, gap, i)),
    )
    return F.when(text.rlike(kind.needs), found.cast(FOUND)).otherwise(F.array().cast(FOUND))


def _spans(found: Column, kind: Kind, rank: int) -> Column:
    """Passing matches with their places in code points."""
    widths = F.transform(found, lambda f: F.length(f["gap"]) + F.coalesce(F.length(f["match"]), F.lit(0)))

    def span(f: Column, before: Column) -> Column:
        start = before + F.length(f["gap"])
        return F.struct(
            start.alias("start"),
            F.lit(rank).alias("rank"),
            F.lit(kind.name).alias("kind"),
            (start + F.length(f["match"])).alias("end"),
            f["score"].alias("score"),
        )

    placed = F.zip_with(found, totals_before(widths), span)
    some = F.exists(found, lambda f: f["score"].isNotNull())
    return F.when(some, F.filter(placed, lambda s: s["score"].isNotNull()).cast(SPAN)).otherwise(F.array().cast(SPAN))


def find_personal_data(docs: DataFrame, text_col: str = "text", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Add ``spans``: personal data in the whole text, by start and then kind.

    A span has ``start`` and ``end`` in code points (end exclusive), ``kind`` and
    ``score``. Matches of one kind never overlap, those of different kinds may.
    Null and empty texts have no spans. A column named ``spans`` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    kept = docs.drop("spans", *(f"_{k.name}" for k in kinds))
    found = kept.select("*", *(find_kind(text, k).alias(f"_{k.name}") for k in kinds))
    spans = F.concat(*(_spans(F.col(f"_{k.name}"), k, i) for i, k in enumerate(kinds)))
    return found.select(*kept.columns, F.sort_array(spans).alias("spans"))


def mask_personal_data(text: Column, kinds: tuple[Kind, ...] = KINDS) -> Column:
    """The text with every piece of personal data replaced by its kind, as in ``<email>``.

    Kinds are masked one after another, longer-shaped ones first, so where two
    overlap the first takes the span. Null stays null.
    """
    order = ("email", "iban", "phone", "card", "ip", "ssn")
    for kind in sorted(kinds, key=lambda k: order.index(k.name) if k.name in order else len(order)):
        text = _let(text, _masking(kind))
    return text


def _masking(kind: Kind) -> Callable[[Column], Column]:
    return lambda text: _let(find_kind(text, kind), lambda found: _masked(text, found, kind))


def _masked(text: Column, found: Column, kind: Kind) -> Column:
    replaced = F.transform(
        found,
        lambda f: F.concat(
            f["gap"], F.when(f["score"].isNotNull(), f"<{kind.name}>").otherwise(F.coalesce(f["match"], F.lit("")))
        ),
    )
    some = F.exists(found, lambda f: f["score"].isNotNull())
    return F.when(some, F.array_join(replaced, "")).otherwise(text)
