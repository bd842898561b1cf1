"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes ``(spark, docs, data_dir)`` and works on everything the stage
before it kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.llm import language_id, minhash_dedup, piece_tokenizer, private_data, source_mixing
from sparkmill.operators.relational import checked_broadcast
from sparkmill.sources.tables import materialize, read_table

LEAST_CONFIDENCE = 0.3
NEAR_DUPLICATE = 80


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter and those whose words fit no language better than the others."""
    found = language_id.identify(docs, language_id.train(docs))
    known = (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_CONFIDENCE)
    return found.where(known).select(*docs.columns)


def keep_first_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of documents at least ``NEAR_DUPLICATE`` percent alike, keep one.

    Rows are told apart by a hash of all their columns, so document ids may be null or repeated.  Of rows that are
    equal in every column one stays as well.
    """
    row = F.xxhash64(*docs.columns).alias("row")
    found = minhash_dedup.near_duplicates(docs.select(row, "text"), "row", threshold=NEAR_DUPLICATE)
    counted = found.groupBy("row").agg(F.count(F.lit(1)).alias("copies"), F.first("kept").alias("kept"))
    special = materialize(counted.where("copies > 1 OR NOT kept"), "special_documents")
    # Only these few rows are looked up, so that the texts need not be shuffled.
    rows = docs.select(row, F.struct(*docs.columns).alias("doc")).join(checked_broadcast(special), "row", "left")
    repeated = rows.where("kept AND copies > 1").dropDuplicates(["row"])
    return rows.where("copies IS NULL").unionByName(repeated).select("doc.*")


def redact_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return private_data.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of small sources, thin large ones, and shuffle."""
    return source_mixing.mix_sources(docs).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, each checked by decoding."""
    return piece_tokenizer.encode(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_identified),
    ("near_duplicates", keep_first_of_near_duplicates),
    ("private_data", redact_private_data),
    ("mixing", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each one's result before the next begins."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"corpus_{name}")
    return docs
