"""Cross-entropy difference: how much more a text resembles a target corpus than all text.

Two n-gram models share one vocabulary, the 256 values of UTF-8 bytes, and one
table of n-grams counted over the whole corpus.  One model has the counts of
target texts, the other those of all texts.  A text's score is the mean over its
tokens of the target model's loss less the background model's.

The table grows with the corpus and is never sent around whole.  N-grams that make
up at least one in ``FREQUENT`` of all tokens, ``FREQUENT`` at most, are
broadcast; the others join the texts that hold them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlake.llm.text import Block, blocks, map_texts
from rentlake.session import shared_dir, ship_package

#: Most n-grams in the table that every task gets.
FREQUENT = 1 << 20
#: Tokens in an n-gram, and the weight of the single-token model when its history is rare.
ORDER, SMOOTHING = 5, 4.0


def ngrams(block: Block) -> np.ndarray:
    """The n-gram that ends at each byte of a block, as a number; bytes before a text count as zero."""
    sizes = np.diff(block.bounds)
    place = np.arange(len(block.data)) - np.repeat(block.bounds[:-1], sizes)
    key = block.data.astype(np.int64)
    for back in range(1, ORDER):
        key[back:] |= np.where(place[back:] >= back, block.data[:-back].astype(np.int64), 0) << (8 * back)
    return key


def ngram_losses(docs: DataFrame, is_target: str, text: str = "text") -> DataFrame:
    """Every n-gram of the corpus with its count and its loss under both models.

    Returns ``ngram``, ``n_all``, ``target_loss`` and ``all_loss`` (natural
    logarithms).  Counts cover all texts; ``is_target`` names a boolean column, where
    null means false.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = batch.column("target").fill_null(False).to_numpy(zero_copy_only=False)
            for block in blocks(batch.column("text")):
                mine = np.repeat(marks[block.first:block.first + block.size], np.diff(block.bounds))
                keys = np.sort(ngrams(block) << 1 | mine)
                starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else keys
                sizes = np.diff(np.append(starts, len(keys)))
                found = keys[starts]
                yield pa.RecordBatch.from_arrays([pa.array(found >> 1), pa.array(np.where(found & 1, sizes, 0)),
                                                  pa.array(sizes)], names=["ngram", "n_target", "n_all"])

    columns = docs.select(F.col(text).alias("text"), F.col(is_target).alias("target"))
    counts = (columns.mapInArrow(count, "ngram long, n_target long, n_all long").groupBy("ngram")
              .agg(F.sum("n_target").alias("n_target"), F.sum("n_all").alias("n_all")).checkpoint())
    token = F.col("ngram").bitwiseAND(F.lit(255))
    sums = [F.sum("n_target").alias("s_target"), F.sum("n_all").alias("s_all")]
    total = counts.agg(*sums).first()
    singles = F.broadcast(counts.groupBy(token.alias("token")).agg(*sums).select(
        "token", *(((F.col(f"s_{m}") + 1) / ((total[f"s_{m}"] or 0) + 256)).alias(f"p_{m}") for m in ("target", "all"))))
    history = F.shiftright("ngram", 8)
    histories = counts.groupBy(history.alias("history")).agg(*sums)

    def loss(model: str) -> F.Column:
        return -F.log((F.col(f"n_{model}") + SMOOTHING * F.col(f"p_{model}")) / (F.col(f"s_{model}") + SMOOTHING))

    return (counts.withColumns({"history": history, "token": token}).join(histories, "history").join(singles, "token")
            .select("ngram", "n_all", loss("target").alias("target_loss"), loss("all").alias("all_loss")))


def cross_entropy_difference(docs: DataFrame, is_target: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text; lower scores are closer to the target texts.

    Returns ``key``, ``n_tokens``, ``target_loss`` and ``all_loss`` per token,
    and ``score``, their difference.  Null and empty texts have no tokens and
    null losses.  Each row of ``docs`` gives one row.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared_dir(spark)
    losses = ngram_losses(docs, is_target, text).checkpoint()
    total = losses.agg(F.sum("n_all")).first()[0] or 0
    frequent = F.col("n_all") * FREQUENT >= total
    known = losses.where(frequent).select("ngram", "target_loss", "all_loss").toArrow()
    order = np.argsort(known.column("ngram").to_numpy())
    shared = spark.sparkContext.broadcast([known.column(c).to_numpy()[order] for c in known.column_names])

    def look_up(batch: pa.RecordBatch) -> list[pa.Array]:
        table, target, everything = shared.value
        sizes, sums, rare, cuts = [], [], [], [0]
        for block in blocks(batch.column("text")):
            keys = ngrams(block)
            at = np.minimum(np.searchsorted(table, keys), max(len(table) - 1, 0))
            found = table[at] == keys if len(table) else np.zeros(len(keys), bool)
            doc = np.repeat(np.arange(block.size), np.diff(block.bounds))
            hit, miss = np.flatnonzero(found), np.flatnonzero(~found)
            sizes.append(np.diff(block.bounds))
            sums.append(np.stack([np.bincount(doc[hit], t[at[hit]], block.size) for t in (target, everything)]).astype(float))
            rare.append(keys[miss])
            cuts += (np.searchsorted(doc[miss], np.arange(1, block.size + 1)) + cuts[-1]).tolist()
        both = np.concatenate(sums, axis=1) if sums else np.zeros((2, 0))
        flat = np.concatenate(rare) if rare else np.zeros(0, np.int64)
        return [pa.array(np.concatenate(sizes) if sizes else np.zeros(0, np.int64), pa.int64()), pa.array(both[0]),
                pa.array(both[1]), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(flat, pa.int64()))]

    number, many = T.DoubleType(), T.ArrayType(T.LongType())
    scored = map_texts(
        docs.select(F.col(key).alias("key"), F.col(text).alias("text")),
        [T.StructField("n_tokens", T.LongType()), T.StructField("target_sum", number), T.StructField("all_sum", number),
         T.StructField("rare", many)], look_up, ["key"]).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    rare = (scored.select("row", F.explode("rare").alias("ngram"))
            .join(losses.where(~frequent), "ngram").groupBy("row")
            .agg(F.sum("target_loss").alias("target_rare"), F.sum("all_loss").alias("all_rare")))
    joined = scored.drop("rare").join(rare, "row", "left")
    per_token = {m: (F.col(f"{m}_sum") + F.coalesce(f"{m}_rare", F.lit(0.0)))
                 / F.when(F.col("n_tokens") > 0, F.col("n_tokens")) for m in ("target", "all")}
    return joined.select(F.col("key").alias(key), "n_tokens", per_token["target"].alias("target_loss"),
                         per_token["all"].alias("all_loss"), (per_token["target"] - per_token["all"]).alias("score"))
