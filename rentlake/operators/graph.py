"""Graph operators on edge DataFrames: connected components and random-walk scores.

Components use the alternating large-star / small-star rounds of Kiveris
et al., "Connected Components in Map Reduce and Beyond" (SoCC 2014): every
round is a group-by and a join over the edge list, edges only ever point
from a vertex to a smaller one, and the edge count never grows.  Lineage is
cut with reliable checkpoints in the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlake.session import shared_dir


def _checkpoint(spark: SparkSession, df: DataFrame) -> DataFrame:
    shared_dir(spark)
    return df.checkpoint(eager=True)


def _normalise(edges: DataFrame) -> DataFrame:
    """Edges as (hi, lo) with hi > lo, without self loops or repeats."""
    return (edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()
                        & (F.col("src") != F.col("dst")))
            .select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
            .distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    mins = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return (both.where(F.col("v") > F.col("u")).join(mins, "u")
            .select(F.col("v").alias("hi"), F.col("m").alias("lo"))
            .where(F.col("hi") != F.col("lo")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    mins = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    joined = edges.join(mins, "hi")
    to_min = joined.select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    centre = mins.select(F.col("hi"), F.col("m").alias("lo"))
    return (to_min.unionByName(centre).where(F.col("hi") != F.col("lo")).distinct())


def connected_components(spark: SparkSession, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label every vertex of ``edges(src, dst)`` with the smallest vertex of its component.

    Direction is ignored.  Returns ``(vertex, component)`` for every vertex
    that appears in a non-loop edge.
    """
    current = _checkpoint(spark, _normalise(edges))
    for _ in range(max_rounds):
        nxt = _checkpoint(spark, _small_star(_large_star(current)))
        parents = nxt.groupBy("hi").agg(F.countDistinct("lo").alias("n"))
        multi = parents.where(F.col("n") > 1).limit(1).count()
        deep = (nxt.select(F.col("lo").alias("hi")).distinct()
                .join(nxt.select("hi").distinct(), "hi").limit(1).count())
        current = nxt
        if multi == 0 and deep == 0:
            break
    else:
        raise RuntimeError("connected components did not converge")
    children = current.select(F.col("hi").alias("vertex"), F.col("lo").alias("component"))
    roots = current.select(F.col("lo").alias("vertex")).distinct().withColumn("component", F.col("vertex"))
    return children.unionByName(roots)


def with_component_size(labels: DataFrame) -> DataFrame:
    """Add ``component_size``, the number of vertices sharing each component."""
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("vertex", "component", "component_size")


def damped_walk_scores(spark: SparkSession, edges: DataFrame, damping: float = 0.85,
                       tolerance: float = 1e-10, max_iterations: int = 1000,
                       check_every: int = 25) -> DataFrame:
    """Stationary scores of a damped random walk over weighted edges ``(src, dst, weight)``.

    ``s(v) = (1 - d)/n + d * (sum over u->v of s(u) w(u,v)/W(u) + dangling/n)``
    where ``W(u)`` is ``u``'s total outgoing weight and ``dangling`` the
    score of vertices without outgoing edges; scores sum to 1.  The vertex
    table is kept small by construction (one row per vertex); the global
    sums per iteration are single-row aggregates over it.
    """
    e = edges.where(F.col("weight") > 0)
    vertices = (e.select(F.col("src").alias("v")).unionByName(e.select(F.col("dst").alias("v")))
                .distinct())
    vertices = _checkpoint(spark, vertices)
    n = vertices.count()
    if n == 0:
        return vertices.select(F.col("v").alias("vertex"), F.lit(0.0).alias("score"))
    out_w = e.groupBy("src").agg(F.sum("weight").alias("__total"))
    links = _checkpoint(spark, e.join(out_w, "src").select(
        "src", "dst", (F.col("weight") / F.col("__total")).alias("p")))
    scores = vertices.select("v", F.lit(1.0 / n).alias("s"))
    everything = Window.partitionBy()
    for i in range(1, max_iterations + 1):
        # ``scores`` is referenced once per step, so the plan grows linearly
        # between checkpoints.
        flow = (scores.join(links, scores["v"] == links["src"])
                .groupBy("dst").agg(F.sum(F.col("s") * F.col("p")).alias("inflow")))
        spread = (vertices.join(flow, vertices["v"] == flow["dst"], "left")
                  .select("v", F.coalesce("inflow", F.lit(0.0)).alias("inflow")))
        # Score not passed along an edge (dangling vertices) is spread evenly.
        missing = F.lit(1.0) - F.sum("inflow").over(everything)
        new = spread.select("v", ((1.0 - damping) / n
                                  + damping * (F.col("inflow") + missing / n)).alias("s"))
        if i % check_every == 0:
            previous = _checkpoint(spark, scores)
            new = _checkpoint(spark, new)
            change = (new.join(previous.withColumnRenamed("s", "old"), "v")
                      .agg(F.max(F.abs(F.col("s") - F.col("old")))).first()[0])
            scores = new
            if change is not None and change < tolerance:
                break
        else:
            scores = new
    else:
        raise RuntimeError("random-walk scores did not converge")
    return scores.select(F.col("v").alias("vertex"), F.col("s").alias("score"))
