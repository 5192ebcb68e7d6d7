"""Prepare a corpus for training: five stages from raw documents to packed sequences.

``STAGES`` lists them in order. Each takes the session, the documents that the
stage before kept and the folder of input tables; its result is written as a
Parquet table, which the next stage reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutrispark.llm import jobs
from nutrispark.llm.decontamination import drop_leaks
from nutrispark.llm.language_id import UNDETERMINED, identify_languages, train_language_model
from nutrispark.llm.personal_data import mask_personal_data
from nutrispark.llm.simhash_dedup import near_duplicates
from nutrispark.llm.storage import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Python workers still hold memory of earlier stages, so tokenising gets less.
WORDS_KEPT = 60_000


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; fill in missing languages.

    The model learns from the documents that have one; if none has, all stay. Null
    texts and texts without letters go.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.select(*COLUMNS)
    judged = identify_languages(docs.select(*COLUMNS), model)
    return judged.filter(F.col("lang_pred") != UNDETERMINED).select(
        *(F.coalesce("lang", "lang_pred").alias("lang") if c == "lang" else c for c in COLUMNS)
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Documents are told apart by id and text, so different texts that share an id, or
    have none, are decided one by one. Rows equal in both keep one.
    """
    row = F.struct("doc_id", F.xxhash64("text").alias("text"))
    keyed = docs.select(*COLUMNS, row.alias("row"))
    groups = materialize(near_duplicates(keyed, jobs.SHINGLE_WORDS, jobs.MAX_BITS, id_col="row"), "near_duplicates")
    surplus = materialize(groups.filter("row != component_id").select("row").distinct(), "surplus")
    repeated = materialize(groups.groupBy("row").count().filter("count > 1").select("row"), "repeated")
    kept = keyed.join(surplus, "row", "left_anti")
    if not repeated.isEmpty():
        once = kept.join(repeated, "row", "left_semi").dropDuplicates(["row"])
        kept = kept.join(repeated, "row", "left_anti").unionByName(once)
    return kept.select(*COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat an item of the folder's benchmark table."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    return drop_leaks(docs.select(*COLUMNS), benchmark)


def mask_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in texts by its kind; all documents stay."""
    masked = docs.select(*COLUMNS).withColumn("text", mask_personal_data(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of all documents in training sequences; texts cannot forge special tokens."""
    return jobs.pack_documents(docs, WORDS_KEPT, names_are_text=True)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
