"""Approximate nearest neighbours with a forest of random-projection trees.

Each tree halves a bounded sample of vectors again and again at random
hyperplanes.  Every row then falls into one leaf per tree.  A query walks all
trees through one priority queue, nearest side first, until the leaves it has
opened hold the wanted share of the sample.  Queries meet the rows of their leaves in
a join, where exact inner products rank them.  Leaves with many rows or many
queries are dealt out in blocks, so that no task holds a whole hot leaf.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlake.session import shared_dir, ship_package

#: Rows and queries of a leaf that meet in one call.
BLOCK_ROWS, BLOCK_QUERIES = 20_000, 2_000


@dataclass
class Forest:
    """Trees as arrays over inner nodes; a child below zero is leaf ``-1 - child``."""

    normals: np.ndarray
    offsets: np.ndarray
    children: np.ndarray
    roots: list[int]
    members: list[np.ndarray]
    sample: int

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        found = np.empty((len(vectors), len(self.roots)), np.int64)
        sides = (vectors @ self.normals.T > self.offsets).astype(np.int64)
        for tree, root in enumerate(self.roots):
            node = np.full(len(vectors), root)
            while (inner := np.flatnonzero(node >= 0)).size:
                node[inner] = self.children[node[inner], sides[inner, node[inner]]]
            found[:, tree] = -1 - node
        return found

    def search(self, query: np.ndarray, share: float, least: int) -> list[int]:
        """Leaves to open for a query, until they hold ``share`` of the sample and ``least`` vectors of it."""
        margins = self.normals @ query - self.offsets if len(self.normals) else self.offsets
        queue = [(-np.inf, root) for root in self.roots]
        heapq.heapify(queue)
        seen, opened = np.zeros(self.sample, bool), []
        while queue and np.count_nonzero(seen) < max(share * self.sample, least):
            distance, node = heapq.heappop(queue)
            if node < 0:
                opened.append(-1 - node)
                seen[self.members[-1 - node]] = True
                continue
            heapq.heappush(queue, (max(distance, margins[node]), int(self.children[node, 0])))
            heapq.heappush(queue, (max(distance, -margins[node]), int(self.children[node, 1])))
        return opened


def grow_forest(sample: np.ndarray, trees: int, leaf_size: int, seed: int = 0) -> Forest:
    """Split the sample at its median along directions between two groups of random vectors."""
    draw = np.random.default_rng(seed)
    normals, offsets, children, members = [], [], [], []

    def grow(rows: np.ndarray) -> int:
        if len(rows) > leaf_size:
            halves = np.array_split(draw.permutation(rows)[:32], 2)
            normal = sample[halves[0]].mean(axis=0) - sample[halves[1]].mean(axis=0)
            along = sample[rows] @ normal
            offset = np.median(along)
            right = along > offset
            if right.any():  # false where all vectors are equal
                node = len(normals)
                normals.append(normal / np.linalg.norm(normal))
                offsets.append(offset / np.linalg.norm(normal))
                children.append([0, 0])
                children[node] = [grow(rows[~right]), grow(rows[right])]
                return node
        members.append(rows)
        return -len(members)

    roots = [grow(np.arange(len(sample))) for _ in range(trees)]
    return Forest(np.array(normals, np.float64).reshape(-1, sample.shape[1]), np.array(offsets, np.float64),
                  np.array(children, np.int64).reshape(-1, 2), roots, members, len(sample))


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(values.flatten(), np.float64).reshape(len(values), -1)


def nearest(vectors: DataFrame, is_query: F.Column, k: int = 20, key: str = "vec_id", vector: str = "embedding",
            trees: int = 8, sample: int = 8192, leaf_size: int = 64, share: float = 0.75) -> DataFrame:
    """The ``k`` nearest other rows of each query row by inner product.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller id.  Ids name rows: a row that repeats an id counts once.
    Vectors that are null, zero, of another length than most, or hold null or
    non-finite components take no part.  ``share`` of the rows is compared with
    each query, so it sets recall against cost; the default finds over nine in
    ten of the nearest rows even where 64-dimensional vectors do not cluster.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    shared_dir(spark)
    number = F.col("v")
    rows = (vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v"),
                           is_query.alias("is_query"))
            .where(F.col("id").isNotNull() & number.isNotNull()
                   & F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                   & F.exists(number, lambda x: x != 0)))
    width = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    result = "query_id long, vec_id long, score double"
    if width is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("v") == width["n"])
    fitted = _matrix(rows.select("id", "v").orderBy(F.xxhash64("id"), "id").limit(sample).toArrow().column("v"))
    shared = spark.sparkContext.broadcast(grow_forest(fitted, trees, leaf_size))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = shared.value.leaves(_matrix(batch.column("v")))
            at = pa.array(np.repeat(np.arange(len(leaves)), trees))
            yield pa.RecordBatch.from_arrays([pa.array(leaves.ravel()), batch.column("id").take(at),
                                              batch.column("v").take(at)], names=["leaf", "id", "v"])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            opened = [shared.value.search(q, share, 25 * k) for q in _matrix(batch.column("v"))]
            at = pa.array(np.repeat(np.arange(len(opened)), [len(o) for o in opened]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([*opened, []]).astype(np.int64)),
                                              batch.column("id").take(at), batch.column("v").take(at)],
                                             names=["leaf", "id", "v"])

    schema = "leaf long, id long, v array<double>"
    placed = rows.select(F.col("id").cast("long"), "v").mapInArrow(place, schema)
    visits = rows.where("is_query").select(F.col("id").cast("long"), "v").mapInArrow(walk, schema)

    # The forest is bounded, and so are these counts of its leaves.
    def blocks_of(side: DataFrame, size: int) -> DataFrame:
        return side.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / size).alias("blocks"))

    grid = F.broadcast(blocks_of(placed, BLOCK_ROWS).withColumnRenamed("blocks", "row_blocks").join(
        blocks_of(visits, BLOCK_QUERIES).withColumnRenamed("blocks", "query_blocks"), "leaf"))
    own = {"row_blocks": "row_block", "query_blocks": "query_block"}

    def deal(side: DataFrame, mine: str, other: str) -> DataFrame:
        return (side.join(grid, "leaf").withColumn(own[mine], F.pmod(F.xxhash64("id"), F.col(mine)))
                .withColumn(own[other], F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
                .select("leaf", "row_block", "query_block", "id", "v"))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        if left.num_rows and right.num_rows:
            ids, first = np.unique(left.column("id").to_numpy(), return_index=True)
            data = _matrix(left.column("v"))[first]
            queries = _matrix(right.column("v"))
            close = queries @ data.T
            for query_id, query, near in zip(right.column("id").to_numpy(), queries, close, strict=True):
                near[ids == query_id] = -np.inf
                best = np.flatnonzero(near > -np.inf)
                if len(best) > k:  # rounding may reorder equal products, so near ties stay in
                    best = np.flatnonzero(near >= np.partition(near, -k)[-k] - 1e-9 * (1 + np.abs(near[best]).max()))
                exact = (data[best] * query).sum(axis=1)
                order = np.lexsort((ids[best], -exact))[:k]
                for part, values in zip(found, (np.full(len(order), query_id), ids[best][order], exact[order]),
                                        strict=True):
                    part.append(values)
        return pa.table([np.concatenate(part) for part in found], names=["query_id", "vec_id", "score"])

    keys = ["leaf", "row_block", "query_block"]
    found = (deal(placed, "row_blocks", "query_blocks").groupBy(*keys)
             .cogroup(deal(visits, "query_blocks", "row_blocks").groupBy(*keys)).applyInArrow(compare, result))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
