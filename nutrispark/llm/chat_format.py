"""Turn chat and instruction records of many layouts into one training format.

The set of a record's nested field paths is hashed, leaving out paths that no
layout declares; the hash selects a declared mapping from that layout to turns of
a role and a text. Everything runs in Spark's own functions.

The format marks every turn and escapes marks that occur inside texts, so it
can be read back without loss.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

# Marks of this format and of other common ones: none may stand unescaped in a text.
CONTROL = r"\|(?:im_start|im_sep|im_end|endoftext|system|user|assistant|end)\|>|/?s>|/?INST\]|/?SYS>>"

TURN = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """How records with certain field paths become turns.

    ``paths`` must all be there, ``optional`` ones may be. Fields that no layout
    names, such as an id, make no difference. ``turns`` is a SQL
    expression over the variant column ``record`` that gives an array of
    (role, text) structs.
    """

    name: str
    paths: tuple[str, ...]
    turns: str
    optional: tuple[str, ...] = ()

    def fingerprints(self) -> list[str]:
        """Path lists of every allowed combination, as ``path_list`` writes them."""
        chosen = (c for n in range(len(self.optional) + 1) for c in combinations(self.optional, n))
        return [",".join(sorted({*self.paths, *extra})) for extra in chosen]


def _text(path: str) -> str:
    return f"try_variant_get(record, '$.{path}', 'string')"


def _pair(role: str, path: str) -> str:
    return f"named_struct('role', '{role}', 'text', {_text(path)})"


def _list(path: str, role: str, text: str) -> str:
    kind = f"array<struct<`{role}`:string,`{text}`:string>>"
    return f"transform(try_variant_get(record, '$.{path}', '{kind}'), t -> named_struct('role', t.`{role}`, 'text', t.`{text}`))"


_INPUT = f"concat_ws('\\n\\n', {_text('instruction')}, nullif({_text('input')}, ''))"

LAYOUTS = (
    Layout("turn", ("role", "text"), f"array(named_struct('role', {_text('role')}, 'text', {_text('text')}))"),
    Layout("messages", ("messages", "messages[].content", "messages[].role"), _list("messages", "role", "content")),
    Layout(
        "conversations", ("conversations", "conversations[].from", "conversations[].value"), _list("conversations", "from", "value")
    ),
    Layout("prompt", ("prompt", "response"), f"array({_pair('user', 'prompt')}, {_pair('assistant', 'response')})"),
    Layout("completion", ("completion", "prompt"), f"array({_pair('user', 'prompt')}, {_pair('assistant', 'completion')})"),
    Layout(
        "instruction",
        ("instruction", "output"),
        f"array(named_struct('role', 'user', 'text', {_INPUT}), {_pair('assistant', 'output')})",
        optional=("input",),
    ),
)

# Names that other layouts use for the three roles.
ROLES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def path_list(record: Column, known: set[str] | None = None) -> Column:
    """Sorted field paths of a variant of up to three levels, joined by commas; only ``known`` ones if given."""

    def keys(value: Column) -> Column:
        fields = F.try_variant_get(value, "$", "map<string,variant>")
        return F.coalesce(F.map_keys(fields), F.array().cast("array<string>"))

    def elements(value: Column) -> Column:
        return F.coalesce(F.try_variant_get(value, "$", "array<variant>"), F.array().cast("array<variant>"))

    fields = F.coalesce(
        F.map_entries(F.try_variant_get(record, "$", "map<string,variant>")),
        F.array().cast("array<struct<key:string,value:variant>>"),
    )
    nested = F.transform(
        fields,
        lambda f: F.concat(
            F.array(f["key"]),
            F.transform(keys(f["value"]), lambda k: F.concat(f["key"], F.lit("."), k)),
            F.flatten(
                F.transform(
                    elements(f["value"]),
                    lambda e: F.transform(keys(e), lambda k: F.concat(f["key"], F.lit("[]."), k)),
                )
            ),
        ),
    )
    paths = F.flatten(nested)
    if known is not None:
        paths = F.filter(paths, lambda path: path.isin(*sorted(known)))
    return F.array_join(F.array_sort(F.array_distinct(paths)), ",")


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Add ``fingerprint``, ``layout`` and ``turns`` to records in the variant column ``record``.

    A record whose fields fit no layout (null and empty ones too) has null layout and
    turns; ``unmatched_records`` finds those. Null roles and texts become empty.
    """
    declared = {path for known in layouts for path in (*known.paths, *known.optional)}
    printed = records.withColumn("fingerprint", F.xxhash64(path_list(F.col("record"), declared)))
    layout, turns = F.lit(None).cast("string"), F.lit(None).cast(TURN)
    for known in reversed(layouts):
        fits = F.col("fingerprint").isin(*(F.xxhash64(F.lit(p)) for p in known.fingerprints()))
        layout = F.when(fits, F.lit(known.name)).otherwise(layout)
        turns = F.when(fits, F.expr(known.turns)).otherwise(turns)
    names = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))

    def clean(turn: Column) -> Column:
        role = F.coalesce(turn["role"], F.lit(""))
        return F.struct(
            F.coalesce(F.element_at(names, role), role).alias("role"), F.coalesce(turn["text"], F.lit("")).alias("text")
        )

    return printed.withColumn("layout", layout).withColumn("turns", F.transform(turns, clean))


def unmatched_records(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Records that fit no layout, with all their field ``paths``, so that a mapping can be declared for them."""
    unmatched = canonical_turns(records, layouts).filter("layout is null")
    return unmatched.select(*records.columns, path_list(F.col("record")).alias("paths"))


def escape(text: Column) -> Column:
    r"""Put a backslash before every backslash and inside every control string."""
    return F.regexp_replace(text, rf"(?=\\)|(?<=[<\[])(?={CONTROL})", r"\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_turns(turns: Column) -> Column:
    """Pieces of the formatted conversation, each with ``loss``: whether to train on it.

    The pieces joined are the whole text. Only what assistants say is trained on.
    """

    def pieces(turn: Column) -> Column:
        def piece(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        opening = F.concat(F.lit(START), escape(turn["role"]), F.lit(SEPARATOR))
        return F.array(
            piece(opening, F.lit(False)),
            piece(escape(turn["text"]), turn["role"] == "assistant"),
            piece(F.lit(END), F.lit(False)),
        )

    return F.flatten(F.transform(turns, pieces))


def parse_turns(formatted: Column) -> Column:
    """Turns of a formatted conversation."""
    blocks = F.filter(F.split(formatted, rf"\Q{END}\E"), lambda b: b != "")

    def turn(block: Column) -> Column:
        halves = F.split(F.substr(block, F.lit(len(START) + 1)), rf"\Q{SEPARATOR}\E")
        return F.struct(
            unescape(F.get(halves, F.lit(0))).alias("role"), unescape(F.get(halves, F.lit(1))).alias("text")
        )

    return F.transform(blocks, turn)


def format_conversations(records: DataFrame, id_col: str = "conv_id", order_col: str = "turn") -> DataFrame:
    """One formatted text per conversation.

    ``records`` has the id, an order and the variant column ``record``; a
    conversation's records are joined in order, ties by their turns. Returns the
    id, ``formatted`` and ``pieces`` as ``format_turns`` gives them. A null id is
    one conversation of its own. Records without a known layout are left out, and so
    are conversations of nothing else; ``unmatched_records`` returns them.
    """
    part = F.struct(F.col(order_col), F.coalesce("turns", F.array().cast(TURN)).alias("turns"))
    canonical = canonical_turns(records).select(id_col, F.when(F.col("layout").isNotNull(), part).alias("part"))
    ordered = F.flatten(F.transform(F.sort_array(F.collect_list("part")), lambda p: p["turns"]))
    turns = canonical.groupBy(id_col).agg(ordered.alias("turns"), F.count("part").alias("n")).filter("n > 0")
    pieces = turns.select(id_col, format_turns(F.col("turns")).alias("pieces"))
    return pieces.select(
        id_col, F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("formatted"), "pieces"
    )
