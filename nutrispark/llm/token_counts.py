"""Exact token counts, with huge texts encoded in overlapping chunks.

The tokens of a chunk are those of the whole text but for some at its edges. Two
chunks are therefore joined at a token that both hold at the same place of their
overlap. In byte pair encoding, tokens are the encoding of their text if and only
if every two neighbours are the encoding of theirs. That holds within each chunk,
and the shared token has a neighbour from either side, so the joined tokens are
exactly those of the whole text. If two chunks share no token, the overlap grows,
at last to the beginning of the text.
"""

from __future__ import annotations

from array import array
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

# Characters encoded at a time, and those that two chunks have in common at first.
CHUNK = 1 << 16
OVERLAP = 256

# The model writes a space as this mark, and adds one before the text.
SPACE = "▁"
_MARK_BYTES = len(SPACE.encode())

# Values of the model file's fields.
_BPE, _NORMAL, _BYTE, _USER_DEFINED = 2, 1, 6, 4


class SplicingEncoder:
    """Encodes texts of any length with a sentencepiece model."""

    def __init__(self, path: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        self.model = SentencePieceProcessor(model_file=path)
        self.chunk, self.overlap = chunk, overlap
        proto = ModelProto.FromString(self.model.serialized_model_proto())
        rules, kinds = proto.normalizer_spec, {p.type for p in proto.pieces}
        # Other models change texts before encoding them, or keep some strings
        # whole, so places in a chunk cannot be told from its tokens.
        self.splices = (
            proto.trainer_spec.model_type == _BPE
            and {_NORMAL, _BYTE} <= kinds
            and _USER_DEFINED not in kinds
            and not rules.precompiled_charsmap
            and rules.add_dummy_prefix
            and rules.escape_whitespaces
            and not rules.remove_extra_whitespaces
            and not proto.trainer_spec.treat_whitespace_as_suffix
        )
        self.sizes = np.array([1 if p.type == _BYTE else len(p.piece.encode()) for p in proto.pieces], np.int64)

    def encode(self, text: str) -> array:
        """Ids of the whole text, without begin, end or other special tokens."""
        if not self.splices:
            return array("i", self.model.encode(text))
        done, end = array("i", self.model.encode(text[: self.chunk])), self.chunk
        while end < len(text):
            overlap, joint = self.overlap, None
            while joint is None:
                start = max(0, end - overlap)
                following = array("i", self.model.encode(text[start : end + self.chunk]))
                joint = self._joint(done, following, text[start:end]) if start else (0, 0)
                overlap *= 4
            del done[joint[0] :]
            done.extend(following[joint[1] :])
            end += self.chunk
        return done

    def _joint(self, before: array, after: array, shared: str) -> tuple[int, int] | None:
        """Places of a token that both encodings have at the same place of their shared text."""
        size = len(shared.replace(" ", SPACE).encode())
        # No token is shorter than a byte, so these are all tokens of the shared text.
        left, right = np.array(before[-size:]), np.array(after[: size + _MARK_BYTES])
        left_at = size - np.cumsum(self.sizes[left][::-1])[::-1]
        right_at = np.cumsum(self.sizes[right]) - self.sizes[right] - _MARK_BYTES
        in_left, in_right = np.flatnonzero(left_at >= 0), np.flatnonzero((right_at >= 0) & (right_at < size))
        _, i, j = np.intersect1d(
            left_at[in_left] * len(self.sizes) + left[in_left],
            right_at[in_right] * len(self.sizes) + right[in_right],
            assume_unique=True,
            return_indices=True,
        )
        if not len(i):
            return None
        return len(before) - len(left) + int(in_left[i[0]]), int(in_right[j[0]])


@lru_cache(maxsize=2)
def splicing_encoder(path: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> SplicingEncoder:
    """One encoder per model and Python worker, kept for later tasks."""
    return SplicingEncoder(path, chunk, overlap)


def count_tokens(
    docs: DataFrame,
    model: str,
    limit: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk: int = CHUNK,
    overlap: int = OVERLAP,
) -> DataFrame:
    """Bytes and tokens of every text, and whether the tokens are more than ``limit``.

    ``model`` is the path of a sentencepiece model that executors can read. Returns
    the id column, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``, one row per
    row of ``docs``: repeated and null ids are kept, other columns are left out.
    Null texts are empty and have no tokens. Names of special tokens inside a text
    are ordinary text.
    """

    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        encoder = splicing_encoder(model, chunk, overlap)
        return pd.Series([len(encoder.encode(text)) for text in texts], dtype="int64")

    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(
        F.col(id_col), F.octet_length(text).cast("long").alias("n_bytes"), counted(text).alias("n_tokens")
    )
    return found.withColumn("over_limit", F.col("n_tokens") > limit)
