"""Near-duplicate documents by circulant MinHash, confirmed on their full sets of word shingles.

Signatures follow "C-MinHash: Improving Minwise Hashing with Circulant
Permutation" (ICML 2022).  One permutation scatters the shingles of a text over
a ring, and a second one, turned by one place for each coordinate, gives all
coordinates as minima.  Groups of coordinates are the keys under which documents
meet; two sets with a Jaccard similarity of 0.85 miss each other with a
probability below one in a million, and more similar ones far less often.

Equal sets are one class from the start.  In a bucket of different sets, every member
is compared with one centre only: the member that meets most others, such as the
text that the others were copied from.  That tells how each member differs from
the centre, and two members can only be similar, without both being similar to the
centre, if they share enough of these differences.  So members meet again under the
differences that they share, first one centre for each and then, where groups are still
apart, each other.  No link between groups is missed, and the pairs inside a
large group of copies are never formed.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlake.llm.text import ASCII_SPACES, Block, SpanHashes, blocks, byte_set, gather_spans, map_texts, words
from rentlake.operators.graph import connected_components
from rentlake.session import new_work_dir, ship_package

#: Buckets of a document, and coordinates that form the key of each.
BANDS, COORDINATES = 24, 5
#: Shingles whose coordinates are computed at a time, to stay in the processor's cache.
_RUN = 1 << 15

_NOT_SPACE = ~byte_set(ASCII_SPACES)
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def block_sets(block: Block, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the different shingles of each text of a block, and the bounds of each text's."""
    starts, ends, first = words(block, _NOT_SPACE)
    counts = np.diff(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(block.size + 1, np.int64)
    values, bounds = gather_spans(_LOWER[block.data], starts, ends)
    line = np.full(len(values) + len(starts), 0x20, np.uint8)
    line[np.arange(len(values)) + np.repeat(np.arange(len(starts)), ends - starts)] = values
    at = bounds + np.arange(len(bounds))
    # Shingle i starts at word i; texts shorter than a shingle are one shingle.
    sizes = np.where(counts == 0, 0, np.maximum(counts - shingle + 1, 1))
    begin, cuts = gather_spans(np.arange(len(starts)), first[:-1], first[:-1] + sizes)
    end = begin + np.repeat(np.minimum(counts, shingle), sizes)
    hashes = SpanHashes(line)(at[begin], at[end] - 1)
    sets = [np.unique(hashes[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return np.concatenate(sets), np.cumsum([0, *map(len, sets)])


def _permute(values: np.ndarray, first: int, second: int) -> np.ndarray:
    """A permutation of the 32-bit numbers, in place."""
    for multiplier in (first, second):
        values ^= values >> np.uint32(16)
        values *= np.uint32(multiplier)
    values ^= values >> np.uint32(15)
    return values


def signatures(hashes: np.ndarray, bounds: np.ndarray, coordinates: int) -> np.ndarray:
    """Circulant MinHash of each set, a row of ``coordinates``; empty sets have ones throughout."""
    result = np.full((len(bounds) - 1, coordinates), 0xFFFFFFFF, np.uint32)
    ring = _permute((hashes >> np.uint64(32)).astype(np.uint32), 0x85EBCA6B, 0xC2B2AE35)
    filled = np.flatnonzero(np.diff(bounds))
    first = 0
    while first < len(filled):
        last = max(int(np.searchsorted(bounds[filled], bounds[filled[first]] + _RUN)), first + 1)
        some = filled[first:last]
        low, high = bounds[some[0]], bounds[some[-1] + 1]
        for turn in range(coordinates):
            turned = _permute(ring[low:high] + np.uint32(turn), 0x7FEB352D, 0x846CA68B)
            result[some, turn] = np.minimum.reduceat(turned, bounds[some] - low)
        first = last
    return result


def _sketches(docs: DataFrame, text: str, shingle: int, keep: list[str]) -> DataFrame:
    """The size, digest and bucket keys of each text's set."""
    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        sizes, digests, keys = [np.zeros(0, np.int64)], [], [np.zeros((0, BANDS), np.int64)]
        for block in blocks(batch.column(text)):
            hashes, bounds = block_sets(block, shingle)
            sizes.append(np.diff(bounds))
            digests += [hashlib.blake2b(hashes[a:b], digest_size=16).digest()
                        for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            marks = signatures(hashes, bounds, BANDS * COORDINATES).reshape(block.size, BANDS, COORDINATES)
            mixed = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), marks.shape[:2]).copy()
            for place in range(COORDINATES):
                mixed = (mixed ^ marks[:, :, place]) * np.uint64(0x9E3779B97F4A7C15)
                mixed ^= mixed >> np.uint64(29)
            keys.append(mixed.view(np.int64))
        both = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        found = np.concatenate(keys)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * BANDS, pa.int32()), pa.array(found.ravel()))
        return [pa.array(np.concatenate(sizes)), pa.array(both[:, 0]), pa.array(both[:, 1]), lists]

    return map_texts(docs, [T.StructField("n_shingles", T.LongType()), T.StructField("digest", T.LongType()),
                            T.StructField("digest_2", T.LongType()), T.StructField("buckets", T.ArrayType(T.LongType()))],
                     compute, keep)


def _full_sets(docs: DataFrame, text: str, shingle: int, keep: list[str]) -> DataFrame:
    """The digest and the full set of each text, as hashes."""
    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        digests, sizes, parts = [], [0], [np.zeros(0, np.uint64)]
        for block in blocks(batch.column(text)):
            hashes, bounds = block_sets(block, shingle)
            digests += [hashlib.blake2b(hashes[a:b], digest_size=16).digest()
                        for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            sizes += np.diff(bounds).tolist()
            parts.append(hashes)
        both = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        sets = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.array(np.concatenate(parts).view(np.int64)))
        return [pa.array(both[:, 0]), pa.array(both[:, 1]), sets]

    return map_texts(docs, [T.StructField("digest", T.LongType()), T.StructField("digest_2", T.LongType()),
                            T.StructField("shingles", T.ArrayType(T.LongType()))], compute, keep)


def _written(df: DataFrame, folder: str, name: str) -> DataFrame:
    """A table in the shared folder: read back, it may be split at hot keys and outlives its executors."""
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.parquet(f"{folder}/{name}")


def _side(sets: DataFrame, name: str) -> DataFrame:
    return sets.select(F.col("set_id").alias(name), F.col("shingles").alias(f"{name}_set"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(src, dst)`` whose sets are similar enough."""
    common = F.size(F.array_intersect("src_set", "dst_set"))
    return (pairs.join(_side(sets, "src"), "src").join(_side(sets, "dst"), "dst")
            .where(100 * common >= percent * (F.size("src_set") + F.size("dst_set") - common)).select("src", "dst"))


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """How each member ``src`` differs from its centre ``dst``: the shingles that only one of both has."""
    return (pairs.join(_side(sets, "src"), "src").join(_side(sets, "dst"), "dst")
            .select("src", "dst", "meets", F.size("src_set").alias("n"), F.size("dst_set").alias("centre_n"),
                    F.sort_array(F.array_except("src_set", "dst_set")).alias("added"),
                    F.sort_array(F.array_except("dst_set", "src_set")).alias("removed"))
            .withColumn("d", F.size("added") + F.size("removed"))
            .withColumn("is_close", (100 + percent) * F.col("d") <= (100 - percent) * (F.col("n") + F.col("centre_n"))))


def _shared_differences(compared: DataFrame, percent: int) -> DataFrame:
    """Members of a centre under each difference by which they may find similar ones.

    Two sets are similar if they differ in at most ``a = (100 - percent) / (100 + percent)``
    of their total size.  Where one of two members is not close to the centre, this
    takes a number of common differences, so the last few of a member's list can be
    left out: some other is common too.  Added shingles come first in
    the list.  If the first common one is a removed shingle, so are all, and that is only
    enough for a member that lost more shingles than it gained.
    """
    a = (100 - percent) / (100 + percent)
    d = F.col("d")
    common = F.greatest(F.lit(1), F.ceil(F.when(F.col("is_close"), d * (1 - a) / 2).otherwise(
        (d - a * (F.col("n") + F.col("centre_n"))) / (1 + a)) - 1e-9))
    crowded = compared.groupBy("dst").agg(F.count(F.lit(1)).alias("size"), F.min("is_close").alias("all_close")).where(
        "size > 1 AND NOT all_close").select("dst")
    listed = compared.join(crowded, "dst").select(
        F.col("src").alias("set_id"), "dst", "meets", "n", "d", "is_close", F.size("added").alias("gained"),
        F.posexplode(F.slice(F.concat("added", "removed"), F.lit(1), (d - common + 1).cast("int"))).alias("place", "shingle"))
    return listed.select(F.xxhash64("dst", "shingle").alias("bucket"), "dst", "set_id", "meets", "n", "d", "place", "is_close",
                         ((F.col("place") < F.col("gained")) | (d > 2 * F.col("gained"))).alias("is_enough"))


def _links(members: DataFrame, sets: DataFrame, percent: int, folder: str) -> DataFrame:
    """Links that join all similar sets of ``members (bucket, set_id, meets)``, directly or through others."""
    centres = _written(members.groupBy("bucket").agg(F.max(F.struct("meets", "set_id")).alias("best")).select(
        "bucket", F.col("best.set_id").alias("dst")), folder, "centres")
    pairs = members.withColumnRenamed("set_id", "src").join(centres, "bucket").where("src != dst").select(
        "src", "dst", "meets").distinct()
    compared = _written(_compared(pairs, sets, percent), folder, "compared")
    links = compared.where("is_close").select("src", "dst")

    def may_be_similar(x: str, y: str) -> F.Column:
        """Whether two members may have enough common differences from the shared one on."""
        def of(side: str, name: str) -> F.Column:
            return F.col(f"{side}.{name}")

        left = F.least(of(x, "d") - of(x, "place"), of(y, "d") - of(y, "place"))
        return (~(of(x, "is_close") & of(y, "is_close")) & (of(x, "set_id") != of(y, "set_id"))
                & ((100 + percent) * (of(x, "d") + of(y, "d") - 2 * left) <= (100 - percent) * (of(x, "n") + of(y, "n"))))

    differing = _written(_shared_differences(compared, percent), folder, "differing")
    meeting = _written(differing.groupBy("bucket").agg(
        F.max(F.struct("meets", "set_id", "n", "d", "place", "is_close")).alias("best"), F.count(F.lit(1)).alias("size"),
        F.min("is_close").alias("all_close"), F.max("is_enough").alias("any_enough"))
        .where("size > 1 AND NOT all_close AND any_enough").select("bucket", "size", "best.*"), folder, "meeting")
    stars = differing.alias("x").join(meeting.alias("y"), "bucket").where(may_be_similar("x", "y")).select(
        F.col("x.set_id").alias("src"), F.col("y.set_id").alias("dst")).distinct()
    links = links.unionByName(_written(_confirmed(stars, sets, percent), folder, "star-links"))

    groups = _written(connected_components(members.sparkSession, links), folder, "groups")
    grouped = _written(differing.join(meeting.where("size > 2").select("bucket"), "bucket")
                       .join(groups.withColumnRenamed("vertex", "set_id"), "set_id", "left")
                       .withColumn("component", F.coalesce("component", "set_id")), folder, "grouped")
    apart = grouped.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                          F.min("is_close").alias("all_close")).where("low < high AND NOT all_close")
    # Members of one centre differ from each other by what only one of them differs in from the centre.
    differences = compared.select(F.col("src").alias("set_id"), "dst", F.concat("added", "removed").alias("differences"))
    rest = _written(grouped.join(apart.select("bucket"), "bucket").join(differences, ["set_id", "dst"]), folder, "apart")
    total = F.col("x.d") + F.col("y.d") - 2 * F.size(F.array_intersect("x.differences", "y.differences"))
    last = rest.alias("x").join(rest.alias("y"), "bucket").where(
        (F.col("x.dst") == F.col("y.dst")) & (F.col("x.set_id") > F.col("y.set_id"))
        & (F.col("x.component") != F.col("y.component")) & may_be_similar("x", "y")
        & ((100 + percent) * total <= (100 - percent) * (F.col("x.n") + F.col("y.n")))
    ).select(F.col("x.set_id").alias("src"), F.col("y.set_id").alias("dst")).distinct()
    return links.unionByName(_written(last, folder, "last-links"))


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = 5,
                    percent: int = 85) -> DataFrame:
    """Each document's group of near-duplicates, by the Jaccard similarity of word shingles.

    Returns a row for each row of ``docs``: ``key``, ``n_shingles``, the size of its
    set, and ``component_id``, the smallest ``key`` that a chain of documents reaches
    whose sets are similar to ``percent`` or more.

    Words are runs of characters other than ASCII white space, with A to Z as small
    letters.  A text with fewer words than ``shingle`` has one shingle, all its words.
    Null texts and those without words have none and are linked with nothing.
    Texts of any length are read whole.  Rows that repeat a key are documents of their own; a
    group whose keys are all null has a null ``component_id``.  Other columns are ignored,
    whatever their names.  An empty table gives an empty one.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = new_work_dir(spark, "minhash")
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    rows = _written(_sketches(texts, "text", shingle, ["key"]).withColumn("row", F.monotonically_increasing_id()),
                    folder, "rows")

    digest = ["digest", "digest_2"]
    classes = _written(rows.where("n_shingles > 0").groupBy(*digest).agg(
        F.min("key").alias("smallest"), F.min("row").alias("set_id")), folder, "classes")
    # One row of each class stands for it in the buckets.
    index = _written(rows.select("row", F.explode("buckets").alias("bucket")).join(
        classes.select(F.col("set_id").alias("row")), "row", "left_semi").withColumnRenamed("row", "set_id"), folder, "index")
    shared = _written(index.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), folder, "shared")
    met = _written(index.join(shared, "bucket").groupBy("set_id").agg(
        F.sum("size").alias("meets"), F.collect_list("bucket").alias("buckets")), folder, "met")

    # Only texts that meet others are read again, for their full sets.
    wanted = _written(rows.select(F.col("row").alias("set_id"), F.col("key").alias("wanted_key"),
                                  *(F.col(d).alias(f"wanted_{d}") for d in digest)).join(met.select("set_id"), "set_id"),
                      folder, "wanted")
    # Both grow with the documents, so the join is planned for large ones at every size.
    again = texts.join(wanted.hint("merge"), F.col("key").eqNullSafe(F.col("wanted_key")))
    sets = _written(_full_sets(again, "text", shingle, ["set_id", *(f"wanted_{d}" for d in digest)]).where(
        " AND ".join(f"{d} = wanted_{d}" for d in digest)).select("set_id", "shingles"), folder, "sets")
    if sets.count() > wanted.count():  # rows that repeat both key and text
        sets = _written(sets.dropDuplicates(["set_id"]), folder, "different-sets")

    members = met.select(F.explode("buckets").alias("bucket"), "set_id", "meets")
    links = _links(members, sets, percent, folder)
    groups = connected_components(spark, links).withColumnRenamed("vertex", "set_id")
    grouped = classes.join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    names = grouped.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = _written(grouped.join(names, "component").select(*digest, "component_id"), folder, "named")
    return (rows.select("key", "n_shingles", *digest).join(named, digest, "left")
            .select(F.col("key").alias(key), "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("key")).alias("component_id")))
