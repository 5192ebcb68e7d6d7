"""Find benchmark questions in documents, reworded ones with other values included.

Words are reduced to a template: numbers, units and names become typed
placeholders. Windows of the template are looked up by hash, and a hit counts
only if the values in its slots are replaced consistently: where the question
says the same name twice, so must the document. Windows of the plain lower-case
words are looked up too, which finds copies in any case and questions that are
mostly numbers or names.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nutrispark.llm.storage import materialize

WINDOW_WORDS = 5
MIN_SHARE = 0.8

# A window must keep this many words that are no placeholders. Where none of an item's
# windows does, as in arithmetic, those that keep the most are searched.
MIN_PLAIN_WORDS = 3

# Characters of benchmark text held by each task at a time.
BENCHMARK_CHARS = 10_000_000

# Units that count as such after a number.
UNITS = frozenset(
    "mm cm m km in ft mi mg g kg t lb oz ml l s sec min h hr hours minutes seconds days weeks years "
    "w kw kwh v a hz k c f usd eur gbp percent dollars euros cents".split()
)

NUMBER = re.compile(r"[-+]?[$€£]?\d[\d.,:/]*%?")
QUANTITY = re.compile(r"([-+]?[$€£]?\d[\d.,:/]*)([^\W\d]+|%)")
EDGES = re.compile(r"^[\W_]+|[\W_]+$")

# Characters that are words of their own, since their scripts put no spaces between
# words: Thai, Lao, Burmese, Khmer, Japanese kana and Chinese characters.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")

# Lowest bits of a word's code: what kind of word it is.
NUMERIC, UNIT, CAPITAL, ENDS_SENTENCE, EMPTY, KINDS = 1, 2, 4, 8, 16, 31
SLOT_NUMBER, SLOT_UNIT, SLOT_NAME = 32, 64, 96

# Stands between documents that are looked up together; no benchmark text holds it.
BREAK = 1 << 62 | ENDS_SENTENCE

# Characters of documents looked up together.
BATCH_CHARS = 200_000

MAX_WORDS_KEPT = 100_000

FIRST_BITS = 20


class WordCodes(dict):
    """Code of each raw word: a hash of its lower-case core with its kind in the lowest bits."""

    def __missing__(self, raw: str) -> int:
        if len(self) >= MAX_WORDS_KEPT:
            self.clear()
        # Most words are letters alone, or with one mark after them.
        core = raw if raw.isalpha() else raw[:-1]
        if core.isalpha():
            kind = ENDS_SENTENCE if raw[-1] in ".!?:" else 0
        else:
            core = EDGES.sub("", raw)
            kind = ENDS_SENTENCE if raw.rstrip("\"')]»”")[-1:] in (".", "!", "?", ":") else 0
        lower = core.lower()
        if core.isalpha():
            kind |= UNIT if lower in UNITS else 0
            kind |= CAPITAL if lower[0] != core[0] and not core.isupper() else 0
        elif NUMBER.fullmatch(raw.strip("()[]\"'.,;:!?")) or QUANTITY.fullmatch(core):
            kind |= NUMERIC
        elif not core:
            kind |= EMPTY
        else:
            kind |= UNIT if lower in UNITS else 0
            kind |= CAPITAL if core[0].isupper() and not core.isupper() else 0
        code = (xxhash.xxh64_intdigest(lower) >> 1) & ~KINDS | kind
        self[raw] = code
        return code


def coded_words(text: str | None, codes: WordCodes) -> np.ndarray:
    """Codes of a text's words; those without letters or digits are left out."""
    text = text or ""
    if not text.isascii():
        text = UNSPACED.sub(r" \g<0> ", text)
    raw = np.fromiter(map(codes.__getitem__, text.split()), dtype=np.int64)
    return raw[(raw & EMPTY) == 0]


def template(raw: np.ndarray, openers: bool) -> tuple[np.ndarray, np.ndarray]:
    """Coded words as a template, and the hashes of the words that it stands for.

    A name is a run of capitalised words, kept as one slot with its first word; a
    unit is one only after a number. A capitalised word that opens a sentence may
    be a name or not: it counts as one if ``openers`` is true.
    """
    before = np.concatenate(([ENDS_SENTENCE], raw[:-1])) if len(raw) else raw
    opens = (before & ENDS_SENTENCE) > 0
    number = (raw & NUMERIC) > 0
    unit = ((raw & UNIT) > 0) & ((before & NUMERIC) > 0)
    name = ((raw & CAPITAL) > 0) & ~number & ~unit
    if not openers:
        name &= ~opens
    first = ~name | opens
    first[1:] |= ~name[:-1]
    words = (raw & ~KINDS)[first]
    slots = words.copy()
    for kind, slot in ((name, SLOT_NAME), (unit, SLOT_UNIT), (number, SLOT_NUMBER)):
        slots[kind[first]] = slot
    return slots, words


def window_hashes(words: np.ndarray, size: int = WINDOW_WORDS) -> np.ndarray:
    """Hash of every run of ``size`` codes."""
    if len(words) < size:
        return np.empty(0, np.uint64)
    words = words.view(np.uint64)
    total = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        total = (total ^ words[i : len(total) + i]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total


class WindowTable:
    """Window hashes of many texts, for lookups."""

    def __init__(self, windows: list[np.ndarray]):
        hashes = np.concatenate([*windows, np.empty(0, np.uint64)])
        self.order = np.argsort(hashes, kind="stable").astype(np.int32)
        self.hashes = hashes[self.order]
        # Most windows of a document are ruled out by their first bits alone.
        self.starts = np.zeros(1 << FIRST_BITS, bool)
        self.starts[self.hashes >> np.uint64(64 - FIRST_BITS)] = True

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Places in ``hashes`` whose hash the table holds."""
        places = np.flatnonzero(self.starts[hashes >> np.uint64(64 - FIRST_BITS)])
        if not len(places):
            return places
        at = np.minimum(np.searchsorted(self.hashes, hashes[places]), len(self.hashes) - 1)
        return places[self.hashes[at] == hashes[places]]

    def windows(self, hashes: np.ndarray) -> np.ndarray:
        """The windows, as first given, that have one of some hashes; each once, however often it is asked for."""
        found = np.unique(hashes)
        low = np.searchsorted(self.hashes, found)
        count = np.searchsorted(self.hashes, found, side="right") - low
        return self.order[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())]


@dataclass
class Question:
    """One benchmark text as a template: its words, and where its windows worth searching start.

    Windows that repeat an earlier one are left out; ``hashes`` are in ascending order.
    """

    slots: np.ndarray
    words: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray


def _question(raw: np.ndarray, openers: bool) -> Question:
    slots, words = template(raw, openers)
    hashes = window_hashes(slots)
    plain = np.convolve(slots > SLOT_NAME, np.ones(WINDOW_WORDS, int), "valid") if len(hashes) else np.empty(0, int)
    starts = np.flatnonzero(plain >= min(MIN_PLAIN_WORDS, max(1, plain.max(initial=0))))
    found, first = np.unique(hashes[starts], return_index=True)
    return Question(slots, words, found, starts[first])


def slots_agree(question: Question, at: np.ndarray, words: np.ndarray, places: np.ndarray) -> bool:
    """Whether each value in the question's slots always meets one value in the document.

    Window ``at[i]`` of the question lies at ``places[i]`` of the document.
    """
    steps = np.arange(WINDOW_WORDS)
    ours = (at[:, None] + steps).ravel()
    theirs = (places[:, None] + steps).ravel()
    held = question.slots[ours] <= SLOT_NAME
    pairs = np.unique(np.stack([question.words[ours[held]], words[theirs[held]]]), axis=1)
    return len(np.unique(pairs[0])) == pairs.shape[1]


def _best_alignment(question: Question, at: np.ndarray, places: np.ndarray, words: np.ndarray) -> float:
    """Largest share of the question's windows that one place of the document repeats consistently.

    Hits are sorted by their shift, so those near each shift lie side by side and are
    looked at together: work grows with the hits, not with their square.
    """
    order = np.argsort(places - at, kind="stable")
    at, places = at[order], places[order]
    shift = places - at
    slack = max(2, len(question.words) // 10)
    centres, counts = np.unique(shift, return_counts=True)
    low, high = np.searchsorted(shift, centres - slack), np.searchsorted(shift, centres + slack, side="right")
    needed, best = MIN_SHARE * len(question.starts), 0.0
    for i in np.argsort(-counts, kind="stable"):
        if high[i] - low[i] < max(needed, best * len(question.starts)):
            continue
        near = slice(low[i], high[i])
        order = np.lexsort((np.abs(shift[near] - centres[i]), at[near]))
        windows, first = np.unique(at[near][order], return_index=True)
        share = len(windows) / len(question.starts)
        if share > best and share >= MIN_SHARE and slots_agree(question, windows, words, places[near][order][first]):
            best = share
        if best == 1.0:
            break
    return best


class TemplateIndex:
    """Templates of a set of questions under one reading of sentence openers."""

    def __init__(self, texts: list[np.ndarray], openers: bool):
        self.openers = openers
        self.questions = [_question(raw, openers) for raw in texts]
        self.table = WindowTable([q.hashes for q in self.questions])
        self.sizes = np.array([len(q.hashes) for q in self.questions], np.int64)
        self.owner = np.repeat(np.arange(len(texts), dtype=np.int32), self.sizes)

    def shares(self, raw: np.ndarray) -> Iterator[tuple[int, float]]:
        """Number of each question that a text repeats, and the share of its windows found."""
        slots, words = template(raw, self.openers)
        hashes = window_hashes(slots)
        places = self.table.places(hashes)
        entries = self.table.windows(hashes[places])
        owners, count = np.unique(self.owner[entries], return_counts=True)
        for owner in owners[count >= MIN_SHARE * self.sizes[owners]].tolist():
            question = self.questions[owner]
            window = np.minimum(np.searchsorted(question.hashes, hashes[places]), len(question.hashes) - 1)
            own = question.hashes[window] == hashes[places]
            share = _best_alignment(question, question.starts[window[own]], places[own], words)
            if share:
                yield owner, share


class CopyIndex:
    """Lower-case words of a set of questions, for finding word-for-word copies in any case.

    A question of fewer words than a window is one window of its own size.
    """

    def __init__(self, texts: list[np.ndarray]):
        sizes = np.minimum([len(raw) for raw in texts] or [0], WINDOW_WORDS)
        self.parts = [self._part(texts, np.flatnonzero(sizes == size), size) for size in np.unique(sizes[sizes > 0]).tolist()]

    @staticmethod
    def _part(texts: list[np.ndarray], chosen: np.ndarray, size: int) -> tuple:
        windows = [np.unique(window_hashes(texts[i] & ~KINDS, size), return_counts=True) for i in chosen]
        owner = np.repeat(chosen, [len(hashes) for hashes, _ in windows])
        total = np.zeros(len(texts), np.int64)
        total[chosen] = [count.sum() for _, count in windows]
        return size, WindowTable([hashes for hashes, _ in windows]), owner, np.concatenate([count for _, count in windows]), total

    def shares(self, raw: np.ndarray) -> dict[int, float]:
        """Number of each question that a text copies, and the share of its windows found."""
        found, words = {}, raw & ~KINDS
        for size, table, owner, count, total in self.parts:
            # A single word is a question only where it is the whole text.
            if size == 1 and len(words) > 1:
                continue
            entries = table.windows(window_hashes(words, size))
            if len(entries):
                owners, group = np.unique(owner[entries], return_inverse=True)
                share = np.bincount(group, count[entries]) / total[owners]
                found |= {o: s for o, s in zip(owners.tolist(), share.tolist()) if s >= MIN_SHARE}
        return found


class BenchmarkIndex:
    """A set of questions, for lookups of what a text repeats."""

    def __init__(self, items: list[tuple[int | None, str | None]]):
        codes = WordCodes()
        texts = [coded_words(t, codes) for _, t in items]
        self.item_ids = [i for i, _ in items]
        self.copies = CopyIndex(texts)
        self.templates = [TemplateIndex(texts, openers) for openers in (False, True)]

    def suspects(self, texts: list[np.ndarray]) -> np.ndarray:
        """Numbers of the coded texts that hold any window of a question, by one lookup of all of them."""
        raw = np.concatenate([part for text in texts for part in (text, [BREAK])])
        lookups = [(raw & ~KINDS, size, table) for size, table, *_ in self.copies.parts]
        lookups += [(template(raw, index.openers)[0], WINDOW_WORDS, index.table) for index in self.templates]
        found = []
        for words, size, table in lookups:
            ends = np.flatnonzero(words == BREAK & ~KINDS)
            found.append(np.searchsorted(ends, table.places(window_hashes(words, size))))
        return np.unique(np.concatenate([*found, np.empty(0, np.int64)]))

    def matches(self, texts: list[str | None], codes: WordCodes) -> Iterator[tuple[int, int | None, float, bool]]:
        """(text number, item_id, share of windows found, whether values differ) for each question in some texts."""
        coded = [coded_words(text, codes) for text in texts]
        for number in self.suspects(coded).tolist():
            copied = self.copies.shares(coded[number])
            found = dict(copied)
            for index in self.templates:
                for owner, share in index.shares(coded[number]):
                    found[owner] = max(share, found.get(owner, 0.0))
            for owner, share in found.items():
                yield number, self.item_ids[owner], share, owner not in copied


def _batches(texts: pd.Series) -> Iterator[tuple[int, int]]:
    """Ranges of texts that are looked up together."""
    batch = texts.str.len().fillna(0).cumsum() // BATCH_CHARS
    edges = [0, *(np.flatnonzero(np.diff(batch)) + 1).tolist(), len(texts)]
    return zip(edges, edges[1:])


def _search(index: Broadcast) -> Callable[[Column], Column]:
    """A function of a text column that lists what each text repeats of a broadcast index."""

    @F.pandas_udf("array<struct<item_id: long, share: double, new_values: boolean>>")
    def search(frames: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codes = WordCodes()
        for texts in frames:
            found: list[list[dict]] = [[] for _ in range(len(texts))]
            listed = texts.tolist()
            for first, end in _batches(texts):
                for number, item, share, new in index.value.matches(listed[first:end], codes):
                    found[first + number].append({"item_id": item, "share": share, "new_values": new})
            yield pd.Series(found, dtype=object)

    return search


def match_columns(benchmark: DataFrame, text: Column, benchmark_chars: int = BENCHMARK_CHARS) -> list[Column]:
    """Columns that list the benchmark items a text repeats, as ``item_id, share, new_values``.

    The benchmark (``item_id`` and ``text``) is sent to every task, as a set cut by its
    size into blocks of about ``benchmark_chars`` characters. There is a column for
    each block; use one at a time, so that tasks hold one block.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(chars // benchmark_chars) + 1
    columns = []
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        index = benchmark.sparkSession.sparkContext.broadcast(BenchmarkIndex([tuple(r) for r in part.collect()]))
        columns.append(_search(index)(text))
    return columns


def find_benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    benchmark_chars: int = BENCHMARK_CHARS,
) -> DataFrame:
    """One row per document and benchmark item that the document repeats.

    ``benchmark`` has ``item_id`` and ``text``. Returns the id column, ``item_id``,
    ``share`` of the item's five-word windows found (0.8 or more) and
    ``new_values``: true if the document puts other numbers, units or names into
    the item's slots. An item is found by its words as they are, in any case, or as
    a template; the latter needs a window that keeps a plain word. An item under five
    words is found where a text has all of them in a row, one of a single word only
    where it is the whole text; null and empty items match nothing. In scripts without
    spaces each character is a word. Repeated documents and items each give their own
    rows; a null id stays null. Each block of a very large benchmark takes one pass
    over the documents.
    """
    passes = [
        docs.select(F.col(id_col), F.inline(matches)) for matches in match_columns(benchmark, F.col(text_col), benchmark_chars)
    ]
    return reduce(DataFrame.union, passes)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", benchmark_chars: int = BENCHMARK_CHARS) -> DataFrame:
    """The rows whose text repeats no benchmark item, decided for each row by itself."""
    first, *others = match_columns(benchmark, F.col(text_col), benchmark_chars)
    kept = docs.filter(F.size(first) == 0)
    for matches in others:
        kept = materialize(kept, "no_leaks").filter(F.size(matches) == 0)
    return kept
