"""Exact tokenisation that encodes frequent words once."""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable
from functools import lru_cache

from tokenizers import Tokenizer

# Texts are cut before white space and between a letter and closing punctuation.
# No token of the supported splitting rules crosses such a cut.
_LETTER = "A-Za-zÀ-ÖØ-öø-ɏ"
_WORD = rf"[{_LETTER}]+(?=[.,!?;:)]|[ \t\n\r]|$)|[^ \t\n\r]+"
_WORDS = re.compile(_WORD)
_SPACED_WORDS = re.compile(rf"[ \t\n\r]*(?:{_WORD}|$)")
_OTHER_SPACE = re.compile(r"[^\S \t\n\r]")

# Words that are remembered by each Python worker.
WORDS_KEPT = 2_000_000


class _WordIds(dict[str, bytes]):
    """Ids of words; a word that is asked for the first time is learned."""

    def __init__(self, learn: Callable[[str], bytes]):
        super().__init__()
        self.learn = learn

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self.learn(word)
        return ids


class _UnusualSpace(ValueError):
    """A word holds white space that the cuts do not know."""


class TextEncoder:
    """Encodes texts with a tokenizer file, remembering the ids of recent words.

    For tokenizers that split texts into words before anything else, so that a
    word's ids do not depend on its neighbours. Texts with unusual white space
    are encoded in one piece. Names of special tokens inside a text give these tokens,
    as the tokenizers library has it, or are ordinary text if ``names_are_text``.
    """

    def __init__(self, path: str, words_kept: int = WORDS_KEPT, names_are_text: bool = False):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = names_are_text
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values() if t.special]
        self.special = [] if names_are_text else special
        self.words_kept = words_kept
        self.known = _WordIds(self._learn)
        self.older: dict[str, bytes] = {}
        one, spaced, upper = map(self._encode, ["ab é", "ab\n  é ", "AB É"])
        self.words = _WORDS if one == spaced else _SPACED_WORDS
        self.folds_case = one == upper

    def _encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()

    def _learn(self, word: str) -> bytes:
        """Ids of a word that is not known: remembered from before, or encoded."""
        ids = self.older.get(word)
        if ids is not None:
            return ids
        if _OTHER_SPACE.search(word):
            raise _UnusualSpace
        parts = self.words.findall(word) if self.words is _WORDS else [word]
        return self._encode(word) if parts == [word] else b"".join(map(self.known.__getitem__, parts))

    def encode(self, text: str | None) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers; none for null."""
        if not text:
            return b""
        if any(name in text for name in self.special):
            return self._encode(text)
        if len(self.known) > self.words_kept // 2:
            # Words not seen again before the next change are forgotten.
            self.older, self.known = self.known, _WordIds(self._learn)
        # The lower case of a capital sigma depends on what follows it.
        text = text.lower() if self.folds_case and "Σ" not in text else text
        # Where white space leaves no ids, words between spaces are looked up whole.
        words = text.split(" ") if self.words is _WORDS else self.words.findall(text)
        try:
            return b"".join(map(self.known.__getitem__, words))
        except _UnusualSpace:
            return self._encode(text)


@lru_cache(maxsize=2)
def text_encoder(path: str, words_kept: int = WORDS_KEPT, names_are_text: bool = False) -> TextEncoder:
    """One encoder per file and Python worker, kept for later tasks."""
    return TextEncoder(path, words_kept, names_are_text)
