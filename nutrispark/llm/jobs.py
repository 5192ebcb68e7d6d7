"""Runnable jobs over a folder of corpus tables.

Each takes a session and the folder, which holds ``documents``, ``pages`` and
``benchmark`` as Parquet tables. Tokenizer files are looked for in the folder
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutrispark.llm.chat_format import format_conversations, parse_turns, unescape
from nutrispark.llm.decontamination import find_benchmark_leaks
from nutrispark.llm.language_id import identify_languages, train_language_model
from nutrispark.llm.merkle_manifest import folded_root, leaf_digest, merkle_manifest, proof_digest
from nutrispark.llm.packing import pack_pieces, token_pieces
from nutrispark.llm.periodic_runs import find_periodic_runs
from nutrispark.llm.personal_data import find_personal_data
from nutrispark.llm.quality_rules import judge_quality
from nutrispark.llm.simhash_dedup import near_duplicates
from nutrispark.llm.storage import materialize, new_folder
from nutrispark.llm.token_counts import count_tokens
from nutrispark.llm.tokens import WORDS_KEPT
from nutrispark.llm.token_files import read_token_files, write_token_files
from nutrispark.llm.url_filter import judge_urls, page_links
from nutrispark.llm.web_archive import read_packages, write_packages

# Host, start of path and verdict of each rule for web pages.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

# Near-duplicates: words per shingle and bits that may differ.
SHINGLE_WORDS = 3
MAX_BITS = 2

SEQUENCE_TOKENS = 2048

# Documents with more tokens do not fit in a model's context.
CONTEXT_TOKENS = 4096

BASE_KINDS = ("email", "ip", "card", "phone")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents repeat, also with other numbers and names."""
    return find_benchmark_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations for training and summarise what can be read back.

    ``conversations`` has conv_id, turn, role and text. Digests cover the turns
    parsed from the formatted text, and the text under the loss mask.
    """
    record = F.to_variant_object(F.struct("role", "text")).alias("record")
    formatted = format_conversations(conversations.select("conv_id", "turn", record))
    turns = parse_turns(F.col("formatted"))
    trained = F.transform(F.filter("pieces", lambda p: p["loss"]), lambda p: unescape(p["text"]))
    read = formatted.select("conv_id", "formatted", turns.alias("turns"), F.array_join(trained, "").alias("loss"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL's rule, else by its aliases'."""
    pages = _table(spark, data_dir, "pages")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    judged = judge_urls(pages.select("page_id", "url"), rules, page_links(pages))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judge_quality(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them.

    A document is held out of the training if the CRC-32 of its id leaves 2
    modulo 4.
    """
    remainder = F.crc32(F.col("doc_id").cast("string")) % 4
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", F.coalesce(remainder == 2, F.lit(False)).alias("held_out")
    )
    model = train_language_model(docs.filter("not held_out and lang is not null"))
    return identify_languages(docs.drop("lang"), model).drop("text")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to binary files and read them back."""
    shards = write_token_files(
        _table(spark, data_dir, "documents"), new_folder(spark, "token_files"), _tokenizer("byte_bpe_50k.json"), end_id=2
    )
    return read_token_files(spark, shards).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def pack_documents(docs: DataFrame, words_kept: int = WORDS_KEPT, names_are_text: bool = False) -> DataFrame:
    """Place the tokens of all documents in sequences of ``SEQUENCE_TOKENS``."""
    pieces = token_pieces(
        docs, _tokenizer("word_bpe_49k.json"), end_id=0, capacity=SEQUENCE_TOKENS, words_kept=words_kept, names_are_text=names_are_text
    )
    summed = materialize(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "token_pieces")
    return pack_pieces(summed, SEQUENCE_TOKENS)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the folder's documents into training sequences."""
    return pack_documents(_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = near_duplicates(_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BITS)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, and spans as ``kind:start:end``."""
    found = find_personal_data(_table(spark, data_dir, "documents").select("doc_id", "text"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind):
        return F.filter("spans", lambda s: s["kind"] == kind)

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to packaged web archives and read their records back."""
    packages = write_packages(_table(spark, data_dir, "pages"), new_folder(spark, "packages"))
    return read_packages(packages, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def verified_documents(docs: DataFrame) -> DataFrame:
    """Hash all documents into a manifest and check received copies against it.

    ``docs`` has doc_id, source, lang, n_chars and text, and ``received``, the text
    as it arrived. A copy is verified if its leaf and the manifest's proof lead to
    the manifest's root.
    """
    leaf = leaf_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars", "text")))
    arrived = leaf_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars", "received")))
    same = F.col("received").eqNullSafe(F.col("text"))
    rows = docs.select("doc_id", "source", leaf.alias("leaf"), F.when(~same, arrived).alias("changed"))
    found = merkle_manifest(rows, "source", "doc_id", "leaf")
    folded = folded_root(F.coalesce("changed", "leaf"), F.col("proof")).alias("folded_root")
    return found.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), folded).withColumn(
        "verified", F.col("folded_root") == F.col("root")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed the context."""
    return count_tokens(_table(spark, data_dir, "documents"), _tokenizer("piece_bpe_32k.model"), CONTEXT_TOKENS)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document (doc_id, text): their number, digests, and the longest for its period."""

    def better(best, run):
        """The run that repeats more often; the runs come by start and period."""
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    found = find_periodic_runs(docs).withColumn("best", F.aggregate("runs", none, better))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
