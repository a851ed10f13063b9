"""Vehicle flows between branches: trip matrix, networks and destination ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.operators.graph import connected_components, damped_walk_scores, with_component_size
from rentlake.plans import inputs


def branch_flow_matrix(current: DataFrame) -> DataFrame:
    """Returned rentals per (pick-up branch, return branch), flagged one-way when they differ."""
    return (current.where(F.col("cd_agencia").isNotNull() & F.col("cd_agencia_devolucao").isNotNull())
            .groupBy(F.col("cd_agencia").alias("origem"), F.col("cd_agencia_devolucao").alias("destino"))
            .agg(F.count(F.lit(1)).alias("trips"))
            .withColumn("one_way", F.col("origem") != F.col("destino")))


def branch_flow_components(spark: SparkSession, matrix: DataFrame) -> DataFrame:
    """Branches grouped into networks linked by one-way trips (direction ignored)."""
    edges = matrix.where("one_way").select(F.col("origem").alias("src"), F.col("destino").alias("dst"))
    labels = with_component_size(connected_components(spark, edges))
    return labels.select(F.col("vertex").alias("cd_agencia"), "component", "component_size")


def branch_flow_rank(spark: SparkSession, matrix: DataFrame, damping: float = 0.85) -> DataFrame:
    """Stationary score of a damped random walk over one-way trip counts."""
    edges = matrix.where("one_way").select(F.col("origem").alias("src"), F.col("destino").alias("dst"),
                                           F.col("trips").cast("double").alias("weight"))
    scores = damped_walk_scores(spark, edges, damping=damping)
    return scores.select(F.col("vertex").alias("cd_agencia"), "score")


def branch_return_imbalance(current: DataFrame) -> DataFrame:
    """Vehicles each branch gains or loses per week through one-way rentals.

    A one-way rental departs its pick-up branch in the week it starts and
    arrives at its return branch in the week it is returned.  One row per
    (branch, week starting Monday) with any movement: departures, arrivals
    and net = arrivals - departures.  Both movements are counted per branch
    and week before they are combined.
    """
    one_way = current.where(F.col("cd_agencia").isNotNull() & F.col("cd_agencia_devolucao").isNotNull()
                            & (F.col("cd_agencia") != F.col("cd_agencia_devolucao")))
    departures = (one_way.where(F.col("dt_locacao").isNotNull())
                  .groupBy(F.col("cd_agencia"), F.date_trunc("week", "dt_locacao").cast("date").alias("semana"))
                  .agg(F.count(F.lit(1)).alias("departures")))
    arrivals = (one_way.where(F.col("dt_entrega").isNotNull())
                .groupBy(F.col("cd_agencia_devolucao").alias("cd_agencia"),
                         F.date_trunc("week", "dt_entrega").cast("date").alias("semana"))
                .agg(F.count(F.lit(1)).alias("arrivals")))
    joined = departures.join(arrivals, ["cd_agencia", "semana"], "full_outer")
    return joined.select("cd_agencia", "semana",
                         F.coalesce("departures", F.lit(0)).alias("departures"),
                         F.coalesce("arrivals", F.lit(0)).alias("arrivals"),
                         (F.coalesce("arrivals", F.lit(0)) - F.coalesce("departures", F.lit(0))).alias("net"))


def run_branch_return_imbalance(spark: SparkSession, source_dir: str) -> DataFrame:
    return branch_return_imbalance(inputs.current_orders(spark, source_dir))


def run_branch_flow_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return branch_flow_matrix(inputs.current_orders(spark, source_dir))


def run_branch_flow_components(spark: SparkSession, source_dir: str) -> DataFrame:
    return branch_flow_components(spark, run_branch_flow_matrix(spark, source_dir))


def run_branch_flow_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return branch_flow_rank(spark, run_branch_flow_matrix(spark, source_dir))


#: DuckDB statement of returned rentals per (pick-up, return) branch pair.
BRANCH_FLOW_MATRIX_SQL = (
    "SELECT cd_agencia AS origem, cd_agencia_devolucao AS destino, count(*) AS trips, "
    f"cd_agencia <> cd_agencia_devolucao AS one_way FROM ({inputs.CURRENT_ORDERS_SQL}) "
    "WHERE cd_agencia IS NOT NULL AND cd_agencia_devolucao IS NOT NULL GROUP BY ALL")

#: DuckDB statement of weekly one-way departures and arrivals per branch.
BRANCH_RETURN_IMBALANCE_SQL = (
    "WITH o AS (SELECT * FROM (" + inputs.CURRENT_ORDERS_SQL + ") WHERE cd_agencia IS NOT NULL "
    "AND cd_agencia_devolucao IS NOT NULL AND cd_agencia <> cd_agencia_devolucao), "
    "d AS (SELECT cd_agencia, CAST(date_trunc('week', timezone('UTC', dt_locacao)) AS DATE) AS semana, count(*) AS departures "
    "FROM o WHERE dt_locacao IS NOT NULL GROUP BY ALL), "
    "a AS (SELECT cd_agencia_devolucao AS cd_agencia, CAST(date_trunc('week', timezone('UTC', dt_entrega)) AS DATE) AS semana, "
    "count(*) AS arrivals FROM o WHERE dt_entrega IS NOT NULL GROUP BY ALL) "
    "SELECT coalesce(d.cd_agencia, a.cd_agencia) AS cd_agencia, coalesce(d.semana, a.semana) AS semana, "
    "coalesce(d.departures, 0) AS departures, coalesce(a.arrivals, 0) AS arrivals, "
    "coalesce(a.arrivals, 0) - coalesce(d.departures, 0) AS net "
    "FROM d FULL OUTER JOIN a ON d.cd_agencia = a.cd_agencia AND d.semana = a.semana")


def components_sql(edges: str, vertex: str, component: str, size: str) -> str:
    """DuckDB statement labelling each vertex of ``edges(src, dst)`` by its component's minimum.

    Reachability is enumerated by a recursive union, which is exact but
    grows with the square of a component's size; it states the result
    for checking, not for production use.
    """
    return (f"WITH RECURSIVE e AS (SELECT src, dst FROM ({edges}) WHERE src <> dst "
            "UNION SELECT dst, src FROM (" + edges + ") WHERE src <> dst), "
            "walk(v, r) AS (SELECT DISTINCT src, src FROM e UNION SELECT e.dst, w.r FROM walk w "
            "JOIN e ON e.src = w.v), c AS (SELECT v, min(r) AS comp FROM walk GROUP BY v) "
            f"SELECT v AS {vertex}, comp AS {component}, count(*) OVER (PARTITION BY comp) AS {size} FROM c")


#: DuckDB statement of branch networks linked by one-way trips.
BRANCH_FLOW_COMPONENTS_SQL = components_sql(
    f"SELECT origem AS src, destino AS dst FROM ({BRANCH_FLOW_MATRIX_SQL}) WHERE one_way",
    "cd_agencia", "component", "component_size")
