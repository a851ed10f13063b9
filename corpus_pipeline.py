"""Preparation of a text corpus for training, in five stages.

Each stage gets every document that the one before kept.  The first four drop
documents and leave the rest as they are; the last turns them into token ids.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.llm import bpe, contamination, language, quality, simhash
from rentlake.session import new_work_dir

#: Lowest chance of good quality with which a document stays.
LEAST_QUALITY = 0.3


def _set_aside(docs: DataFrame) -> DataFrame:
    """The texts, with all other columns under private names, so that no result replaces one of them."""
    return docs.select(*(F.col(f"`{c}`").alias(c if c == "text" else f"__own_{c}") for c in docs.columns))


def _restored(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The documents that are left, as they came."""
    return found.select(*(F.col(c if c == "text" else f"`__own_{c}`").alias(c) for c in docs.columns))


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a classifier learnt from ``labels`` finds to be junk."""
    weights = quality.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.score(docs, weights, into="__quality").where(F.col("__quality") >= LEAST_QUALITY).select(*docs.columns)


def keep_clear_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a language, or with one that is hard to tell."""
    found = language.identify(_set_aside(docs), language.fit(docs))
    return _restored(found.where(~F.col("lang_ambiguous")), docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one(docs, shingle=3, max_bits=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that share too many words with passages of ``benchmark``."""
    found = contamination.find_passages(_set_aside(docs), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _restored(found.where(~contamination.is_contaminated()), docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode documents, and decode them again to show that nothing is lost."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.round_trip(docs, path).select(
        "doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("is_lossless"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_quality),
    ("language", keep_clear_language),
    ("near-duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of an export folder, writing and reading the result of each."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    work = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
