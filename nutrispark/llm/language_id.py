"""Language identification by error-correcting output codes.

Every language has a codeword. One binary n-gram classifier per bit tells
languages with a 1 there from those with a 0, and a text gets the language whose
codeword costs the least loss over all bits. A few wrong bits do no harm, since
codewords are far apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"

# Buckets that letter trigrams are hashed to.
BUCKETS = 1 << 14

# Up to this many languages every possible bit is used; beyond, random ones.
EXHAUSTIVE_LANGUAGES = 7
RANDOM_BITS = 63

# A best codeword with less than this share of the belief is flagged as ambiguous.
AMBIGUOUS = 0.75

# Bytes as letters: a-z and all parts of non-ASCII characters; the rest is space.
_LETTERS = np.array([b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], dtype=np.uint32)


def trigrams(text: str) -> np.ndarray:
    """Buckets of a text's letter trigrams, those with the spaces around words included."""
    letters = _LETTERS[np.frombuffer(f" {text.lower()} ".encode(), np.uint8)]
    mixed = (letters[:-2] * 0x9E3779B1 + letters[1:-1] * 0x85EBCA77 + letters[2:] * 0xC2B2AE3D).astype(np.uint32)
    return (mixed ^ (mixed >> 15)) * np.uint32(0x2C1B3C6D) >> 18


def has_letter(text: str | None) -> bool:
    """Whether any character is a letter of some script."""
    return text is not None and any(map(str.isalpha, text))


def codewords(languages: int) -> np.ndarray:
    """One row of -1 and 1 per language, far apart from each other."""
    if languages <= EXHAUSTIVE_LANGUAGES:
        columns = np.arange(1, 1 << max(languages - 1, 0))
        rows = [np.zeros(len(columns), int)] + [columns >> i & 1 for i in range(languages - 1)]
        return 2 * np.array(rows[:languages]).reshape(languages, len(columns)) - 1
    rng = np.random.default_rng(0)
    tries = [2 * rng.integers(0, 2, (languages, RANDOM_BITS)) - 1 for _ in range(50)]
    return max(tries, key=lambda c: -(c @ c.T - 2 * RANDOM_BITS * np.eye(languages)).max())


@dataclass
class LanguageModel:
    """Languages, their codewords and the bit classifiers' weights by trigram bucket."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, belief from 0 to 1, and whether a second language comes close."""
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0, True
        grams = trigrams(text)
        margins = self.weights[grams].sum(axis=0) / np.sqrt(len(grams))
        losses = np.logaddexp(0, -self.codes * margins).sum(axis=1)
        belief = np.exp(losses.min() - losses)
        best = int(losses.argmin())
        score = float(belief[best] / belief.sum())
        return self.languages[best], score, score < AMBIGUOUS


def train_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from every labelled text.

    Trigrams are counted where the texts lie and summed by language and bucket;
    only these sums, at most ``BUCKETS`` per language, reach the driver. Rows
    with a null language or text teach nothing.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for frame in frames:
            for lang, text in zip(frame["lang"], frame["text"]):
                total = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                total += np.bincount(trigrams(text), minlength=BUCKETS)
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": used.astype(np.int32), "n": total[used]})

    texts = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    sums = (
        texts.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    ).toPandas()
    languages = sorted(sums["lang"].unique())
    counts = np.full((len(languages), BUCKETS), 0.5)
    counts[[languages.index(x) for x in sums["lang"]], sums["bucket"]] += sums["n"]
    chance = counts / counts.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    ones, zeros = (codes > 0).astype(float), (codes < 0).astype(float)
    weights = np.log(chance.T @ (ones / np.maximum(ones.sum(0), 1)) + 1e-12) - np.log(
        chance.T @ (zeros / np.maximum(zeros.sum(0), 1)) + 1e-12
    )
    return LanguageModel(languages, codes, weights.astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``ambiguous`` to every row.

    Texts that are null or have no letter, and all texts if the model knows no
    language, give 'und' with score 0 and count as ambiguous. Columns of ``docs``
    with these names are replaced.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([known.value.predict(t) for t in texts], columns=["lang_pred", "score", "ambiguous"])

    added = ["lang_pred", "score", "ambiguous"]
    kept = docs.drop(*added)
    # A filter on the result of a deterministic function would call it a second time,
    # in Python workers of its own.
    found = predict.asNondeterministic()(F.col(text_col))
    return kept.withColumn("_language", found).select(*kept.columns, "_language.*")
