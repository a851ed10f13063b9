"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each set where over half the text's shingles have
it set in their hash.  Two fingerprints that differ in at most ``d`` bits share
at least ``8 - d`` of their eight bytes, position by position.  The index
therefore lists fingerprints under the values of groups of byte positions, pairs
in a posting tally the positions they share, those that reach the guaranteed
number stay, and a bit count verifies them.  A list under one byte alone would
hold a 256th of all documents, so each key joins the bytes of several positions.

Postings longer than ``PAIR_LIMIT`` are not paired.  Their fingerprints meet at
common neighbours instead: two values that differ in two bits both differ in
one bit from some third value, and whatever meets there is linked in a star.  That
loses no link and makes no pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlake.llm.text import ASCII_SPACES, Block, blocks, byte_set, gather_spans, map_texts, words
from rentlake.operators.graph import connected_components
from rentlake.session import shared_dir, ship_package

#: Fingerprints in one posting that are compared pair by pair.
PAIR_LIMIT = 32
SEED = 42

_NOT_SPACE = ~byte_set(ASCII_SPACES)
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def block_fingerprints(block: Block, shingle: int) -> np.ndarray:
    """Fingerprints of the texts of a block as unsigned 64-bit numbers."""
    starts, ends, first = words(block, _NOT_SPACE)
    counts = np.diff(first)
    result = np.zeros(block.size, np.uint64)
    if not len(starts):
        return result
    values, bounds = gather_spans(_LOWER[block.data], starts, ends)
    line = np.full(len(values) + len(starts), 0x20, np.uint8)
    line[np.arange(len(values)) + np.repeat(np.arange(len(starts)), ends - starts)] = values
    at = bounds + np.arange(len(bounds))
    # Shingle i starts at word i; texts shorter than a shingle are one shingle.
    sizes = np.where(counts == 0, 0, np.maximum(counts - shingle + 1, 1))
    begin, cuts = gather_spans(np.arange(len(starts)), first[:-1], first[:-1] + sizes)
    end = begin + np.repeat(np.minimum(counts, shingle), sizes)
    text, digest = line.tobytes(), xxhash.xxh64_intdigest
    hashes = np.array([digest(text[a:b], SEED) for a, b in zip(at[begin].tolist(), (at[end] - 1).tolist(), strict=True)],
                      np.uint64)
    filled = np.flatnonzero(sizes)
    for low in range(0, len(filled), 256):
        some = filled[low:low + 256]
        bits = np.unpackbits(hashes[cuts[some[0]]:cuts[some[-1] + 1]].astype(">u8").view(np.uint8)).reshape(-1, 64)
        ones = np.add.reduceat(bits, cuts[some] - cuts[some[0]], axis=0, dtype=np.int64)
        result[some] = np.packbits(2 * ones > sizes[some][:, None], axis=1).view(">u8").ravel()
    return result


def fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3, into: str = "fingerprint",
                 keep: list[str] | None = None) -> DataFrame:
    """Add each whole text's SimHash over word shingles, as a long; texts without words have 0."""
    ship_package(docs.sparkSession)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        found = [block_fingerprints(b, shingle) for b in blocks(batch.column(text))]
        return [pa.array(np.concatenate(found or [np.zeros(0, np.uint64)]).view(np.int64))]

    return map_texts(docs, [T.StructField(into, T.LongType())], compute, keep)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def links(values: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``(src, dst)`` that join all fingerprints within ``max_bits`` bits, 2 at most.

    ``values`` has distinct longs in ``fingerprint``.  Not every close pair is
    itself a link, but each is joined by links alone, and every link is a close pair.
    """
    if not 1 <= max_bits <= 2:
        raise ValueError("fingerprints can be linked at one or two bits")
    # Split the positions into groups such that max_bits changed bytes leave the others whole.
    groups = [range(g * 2, g * 2 + 2) for g in range(4)]
    masks = [_signed(sum(0xFF << (8 * p) for g in kept for p in g)) for kept in combinations(groups, 4 - max_bits)]
    index = values.select("fingerprint", F.posexplode(F.array(
        *(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks))).alias("slot", "bytes"))
    sizes = (index.groupBy("slot", "bytes").agg(F.count(F.lit(1)).alias("size")).where("size > 1"))
    postings = index.join(sizes, ["slot", "bytes"]).checkpoint()

    a, b = F.col("a"), F.col("b")
    members = (postings.where(F.col("size") <= PAIR_LIMIT).groupBy("slot", "bytes")
               .agg(F.sort_array(F.collect_list("fingerprint")).alias("members")))
    pairs = (members.select("members", F.posexplode("members").alias("place", "a"))
             .select("a", F.explode(F.slice("members", F.col("place") + 2, F.size("members"))).alias("b")))
    different = a.bitwiseXOR(b)
    shared = sum((different.bitwiseAND(F.lit(_signed(0xFF << (8 * p)))) == 0).cast("int") for p in range(8))
    close = pairs.where((shared >= 8 - max_bits) & (F.bit_count(different) <= max_bits)).select(
        a.alias("src"), b.alias("dst"))

    crowded = postings.where(F.col("size") > PAIR_LIMIT).select("fingerprint").distinct()
    changes = [0] + [_signed(1 << bit) for bit in range(64)]
    near = crowded.select("fingerprint", F.explode(F.transform(
        F.array(*map(F.lit, changes)), lambda change: change.bitwiseXOR(F.col("fingerprint")))).alias("meeting"))
    if max_bits == 1:  # only a fingerprint itself is a meeting place
        own = crowded.select(F.col("fingerprint").alias("meeting"))
        near = near.join(own, "meeting", "left_semi")
    centres = near.groupBy("meeting").agg(F.min("fingerprint").alias("dst"), F.max("fingerprint").alias("last"))
    stars = (near.join(centres.where("dst < last"), "meeting").where(F.col("fingerprint") != F.col("dst"))
             .select(F.col("fingerprint").alias("src"), "dst"))
    return close.unionByName(stars).distinct()


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """Each document's group of near-duplicates.

    Returns one row for each row of ``docs``: ``key``, ``fingerprint`` (long),
    ``component_id``, the smallest ``key`` that a chain of near-duplicates
    reaches, and ``component``, a fingerprint that names the group where keys repeat.
    Texts without words share fingerprint 0 and are linked as any others.  A
    group whose keys are all null has a null ``component_id``.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    marked = fingerprints(docs.select(key, text), text, shingle, keep=[key]).checkpoint()
    values = marked.groupBy("fingerprint").agg(F.min(key).alias("smallest")).checkpoint()
    grouped = connected_components(spark, links(values, max_bits))
    joined = values.join(grouped.withColumnRenamed("vertex", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    names = joined.groupBy("component").agg(F.min("smallest").alias("component_id"))
    # Written out, so that Spark can split a fingerprint with very many documents in the join.
    named = joined.join(names, "component").select("fingerprint", "component_id", "component").checkpoint()
    return marked.join(named, "fingerprint").select(key, "fingerprint", "component_id", "component")


def keep_one(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = 3,
             max_bits: int = 2) -> DataFrame:
    """One row of ``docs`` from each group of near-duplicates: one with the smallest ``key``."""
    groups = near_duplicates(docs, text, key, shingle, max_bits)
    chosen = (groups.where(F.col(key).eqNullSafe(F.col("component_id"))).groupBy("component")
              .agg(F.min(F.struct(F.col(key).alias("kept_key"), F.col("fingerprint").alias("kept_print"))).alias("kept"))
              .select("kept.*"))
    marked = fingerprints(docs, text, shingle, into="__fingerprint")
    same = marked[key].eqNullSafe(chosen["kept_key"]) & (marked["__fingerprint"] == chosen["kept_print"])
    return marked.join(chosen, same, "left_semi").dropDuplicates([key, "__fingerprint"]).select(*docs.columns)
