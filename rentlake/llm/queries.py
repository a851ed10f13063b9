"""Corpus jobs over an export folder: every function takes ``(spark, folder)`` and returns a DataFrame.

They read the tables ``documents``, ``labels``, ``benchmark`` and
``embeddings`` and apply the operators of this package to whole tables.
Tokenizer files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlake.llm import (bpe, contamination, language, minhash, neighbours, quality, scoring, simhash,
                          token_counts, token_files, toxicity)
from rentlake.llm.samples import agreed_labels

#: E-mail addresses and IPv4 addresses; e-mail addresses that touch count as one.  A search starts only where a run of
#: their characters does and never goes back, so that its time grows with the length of the text.
PERSONAL_ADDRESSES = (r"(?<![A-Za-z0-9._%+-])(?:[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)++"
                      r"|\b\d{1,3}(?:\.\d{1,3}){3}\b")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def run_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; digests show the ids and the text that came back."""
    coded = bpe.round_trip(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), keep=["doc_id"])
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def run_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of every document to ranked binary files and digest what is read back."""
    files = token_files.write(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), end_id=1)

    def digest(batch: pa.RecordBatch) -> list[pa.Array]:
        lists = batch.column("token_ids")
        bounds, flat = lists.offsets.to_numpy(), lists.values.to_numpy().astype("<u4")
        return [pa.array(np.diff(bounds), pa.int64()),
                pa.array([zlib.crc32(flat[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.int64())]

    return token_files.read(files, columns=[T.StructField("n_tokens", T.LongType()),
                                            T.StructField("ids_crc32", T.LongType())], compute=digest)


def run_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document shares with the benchmark, and whether that is too much."""
    found = contamination.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"),
                                        keep=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        contamination.is_contaminated().alias("contaminated"))


def run_simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def run_minhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates by their shared word shingles, and the one document of each group that stays."""
    found = minhash.near_duplicates(_table(spark, folder, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def _held_out(parts: int, part: int) -> F.Column:
    """Whether a document belongs to the part that models never learn from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts == part


def run_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a model learnt from four fifths of them."""
    docs, held_out = _table(spark, folder, "documents"), _held_out(5, 0)
    weights = quality.fit(docs.where(~held_out), _table(spark, folder, "labels").where(~held_out))
    return quality.score(docs, weights, into="score", keep=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def run_toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity with a model learnt from two thirds of them."""
    docs, held_out = _table(spark, folder, "documents"), _held_out(3, 1)
    weights = toxicity.fit(docs.where(~held_out), _table(spark, folder, "labels").where(~held_out))
    return toxicity.score(docs, weights, into="score", keep=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def run_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify every document's language with a model learnt from three quarters of them."""
    docs, held_out = _table(spark, folder, "documents"), _held_out(4, 2)
    model = language.fit(docs.where(~held_out))
    return language.identify(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
        F.col("lang_ambiguous").alias("ambiguous"))


def run_target_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Score how much more every document resembles those of good quality than all documents."""
    good = agreed_labels(_table(spark, folder, "labels"), "quality").where("quality = 1").select(
        "doc_id", F.lit(True).alias("is_good"))
    # Labels grow with the documents, so the join is planned for large ones at every size.
    docs = _table(spark, folder, "documents").select("doc_id", "text").join(good.hint("merge"), "doc_id", "left")
    return scoring.cross_entropy_difference(docs, "is_good")


def run_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return neighbours.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def run_masked_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document before and after masking e-mail and network addresses."""
    path = _tokenizer("byte_bpe_50k.json")
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    trees = token_counts.with_token_trees(token_counts.masking_edits(docs, PERSONAL_ADDRESSES, "[address]"), path)
    before = trees.withColumn("n_tokens", F.col("token_tree.tokens")[1].cast("long"))
    after = token_counts.apply_edits(before, path, keep=["doc_id", "n_tokens", "edits"])
    return after.select("doc_id", "n_tokens", F.size("edits").alias("n_edits"),
                        F.col("token_tree.tokens")[1].cast("long").alias("n_tokens_masked"), "encoded_bytes")
