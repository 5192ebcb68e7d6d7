"""Token ids of a corpus as flat binary files that readers map into memory.

A shard is three files: ``.bin`` holds the ids of its documents one after another
as unsigned 16- or 32-bit integers, ``.off`` the documents' 64-bit offsets in it
(one more than documents), ``.doc`` their 64-bit ids. Shards are in document
order, and a shard's base is the number of ids in all shards before it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutrispark.llm.tokens import text_encoder

# Stands for a null document id in the files.
NO_ID = np.iinfo(np.int64).min

# Documents handed back to Spark at a time.
READ_DOCS = 1000


@dataclass(frozen=True)
class Shard:
    """One shard: its files' common path, id width, size and the ids before it."""

    path: str
    dtype: str
    docs: int
    tokens: int
    base: int


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> list[Shard]:
    """Encode all texts, each followed by ``end_id``, and write them in ascending id order.

    Null ids come first, null texts count as empty, and repeated ids are all
    written, ordered by text. A task writes its shard under a name of its own and reports it when
    complete, so a task that runs again leaves at most files that no shard
    names. The driver gets one row per shard and adds up the bases.
    """

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(tokenizer)
        wide = max(encoder.tokenizer.get_vocab_size(), end_id + 1) > 1 << 16
        dtype = "<u4" if wide else "<u2"
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"shard-{uuid.uuid4().hex}"
        end = np.array([end_id], "<u4").tobytes()
        lengths, ids = [0], []
        with store.open_output_stream(f"{root}/{name}.bin") as out:
            for frame in frames:
                for doc, text in zip(frame["id"], frame["text"]):
                    encoded = np.frombuffer(encoder.encode(text) + end, "<u4")
                    out.write(encoded.astype(dtype).tobytes())
                    lengths.append(len(encoded))
                    ids.append(NO_ID if doc is None else int(doc))
        offsets = np.cumsum(lengths, dtype=np.int64)
        for suffix, values in (("off", offsets), ("doc", np.array(ids, np.int64))):
            with store.open_output_stream(f"{root}/{name}.{suffix}") as out:
                out.write(values.astype("<i8").tobytes())
        place = TaskContext.get().partitionId()
        yield pd.DataFrame([(place, name, dtype, len(ids), int(offsets[-1]))], columns=["place", "name", "dtype", "docs", "tokens"])

    ordered = (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id", "text")
        # As text: beside a null, pandas would round large numbers.
        .withColumn("id", F.col("id").cast("string"))
    )
    parts = ordered.mapInPandas(write, "place int, name string, dtype string, docs long, tokens long").collect()
    shards, base = [], 0
    for part in sorted(parts, key=lambda p: p.place):
        shards.append(Shard(f"{folder}/{part.name}", part.dtype, part.docs, part.tokens, base))
        base += part.tokens
    return shards


def map_file(path: str, dtype: str) -> np.ndarray:
    """A file's integers, memory-mapped where the store allows it."""
    store, name = fs.FileSystem.from_uri(path)
    if not store.get_file_info(name).size:
        return np.empty(0, dtype)
    local = isinstance(store, fs.LocalFileSystem)
    source = pa.memory_map(name) if local else store.open_input_file(name)
    return np.frombuffer(source.read_buffer(), dtype)


def read_token_files(spark: SparkSession, shards: list[Shard]) -> DataFrame:
    """Every document of the shards: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers.
    """

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for shard in frame.itertuples(index=False):
                tokens = map_file(f"{shard.path}.bin", shard.dtype)
                offsets = map_file(f"{shard.path}.off", "<i8")
                docs = map_file(f"{shard.path}.doc", "<i8")
                for first in range(0, shard.docs, READ_DOCS):
                    ids = docs[first : first + READ_DOCS]
                    at = offsets[first : first + len(ids) + 1]
                    yield pd.DataFrame(
                        {
                            "doc_id": pd.Series(ids).astype("Int64").mask(ids == NO_ID),
                            "start": shard.base + at[:-1],
                            "n_tokens": np.diff(at),
                            "ids": [tokens[a:b].astype("<u4").tobytes() for a, b in zip(at, at[1:])],
                        }
                    )

    rows = [(s.path, s.dtype, s.docs, s.tokens, s.base) for s in shards]
    files = spark.createDataFrame(rows, "path string, dtype string, docs long, tokens long, base long")
    return files.mapInPandas(read, "doc_id long, start long, n_tokens long, ids binary")
