"""Approximate reports with stated error bounds: distinct counts, quantiles, heavy hitters."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.plans import inputs


def approx_distinct_customers_by_branch_month(current: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per branch and month of start."""
    return (current.where(F.col("dt_locacao").isNotNull())
            .groupBy("cd_agencia", F.year("dt_locacao").alias("ano"), F.month("dt_locacao").alias("mes"))
            .agg(F.approx_count_distinct("cd_cliente", rsd=relative_sd).alias("customers_approx")))


def approx_duration_quantiles_by_branch(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of rental length per branch (rank error 1/accuracy)."""
    q = F.percentile_approx("qt_dias", [0.5, 0.9, 0.99], accuracy)
    return (current.where(F.col("qt_dias").isNotNull())
            .groupBy("cd_agencia")
            .agg(F.count(F.lit(1)).alias("rentals"), q.alias("__q"))
            .select("cd_agencia", "rentals", F.col("__q")[0].alias("p50_days"),
                    F.col("__q")[1].alias("p90_days"), F.col("__q")[2].alias("p99_days")))


def approx_frequent_customers(raw_orders: DataFrame, support: float = 0.01,
                              error: float = 0.0025) -> DataFrame:
    """Customers holding at least ``support`` of all order rows, with estimated row counts.

    One pass counts the rows and keeps a sketch of frequent items, whose
    estimates are off by far less than ``error`` times the row count.  Customers are
    reported from ``support - error`` up, so no customer at ``support`` is
    missed and none below ``support - 2 * error`` is reported.
    """
    most = math.ceil(1.0 / (support - 2 * error))
    tracked = math.ceil(10.0 / error)
    found = raw_orders.agg(F.count(F.lit(1)).alias("total"),
                           F.expr(f"approx_top_k(cd_cliente, {most}, {tracked})").alias("items"))
    return (found.select("total", F.inline("items"))
            .where(F.col("item").isNotNull() & (F.col("count") >= F.lit(support - error) * F.col("total")))
            .select(F.col("item").alias("cd_cliente"), F.col("count").alias("rows_approx")))


def run_approx_distinct_customers_by_branch_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_customers_by_branch_month(inputs.current_orders(spark, source_dir))


def run_approx_duration_quantiles_by_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_duration_quantiles_by_branch(inputs.current_orders(spark, source_dir))


def run_approx_frequent_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_frequent_customers(inputs.raw(spark, source_dir, "loc_pedido_locacao"))
