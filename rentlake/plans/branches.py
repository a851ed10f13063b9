"""Branch summaries: late returns per month and the one-row-per-branch KPI table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.functions.columns import SECONDS_PER_HOUR, money_ratio, seconds_between
from rentlake.plans import inputs
from rentlake.plans.orders import is_late


def late_return_rate_by_branch_month(current: DataFrame) -> DataFrame:
    """Share of returned rentals brought back late, per branch and month of start."""
    returned = current.where(F.col("dt_locacao").isNotNull() & F.col("dt_devolucao_prevista").isNotNull()
                             & F.col("dt_entrega").isNotNull())
    late = is_late()
    hours = seconds_between(F.col("dt_devolucao_prevista"), F.col("dt_entrega")) / F.lit(float(SECONDS_PER_HOUR))
    return (returned.groupBy("cd_agencia", F.year("dt_locacao").alias("ano"), F.month("dt_locacao").alias("mes"))
            .agg(F.count(F.lit(1)).alias("returned"),
                 F.count(F.when(late, 1)).alias("late"),
                 F.avg(F.when(late, hours)).alias("avg_hours_late"))
            .select("cd_agencia", "ano", "mes", "returned", "late",
                    (F.col("late") / F.col("returned")).alias("late_rate"), "avg_hours_late"))


def branch_kpi_summary(current: DataFrame, branches: DataFrame) -> DataFrame:
    """One row per cleansed branch row with rentals, revenue and lateness, one-way and open shares.

    Orders are aggregated per branch code first; the branch rows then take
    those totals by a left lookup, so orders at unknown branches drop out.
    """
    judged = F.col("dt_entrega").isNotNull() & F.col("dt_devolucao_prevista").isNotNull()
    returned_to = F.col("cd_agencia_devolucao").isNotNull()
    per_branch = (current.groupBy(F.col("cd_agencia").alias("__b"))
                  .agg(F.count(F.lit(1)).alias("rentals"),
                       F.sum("vl_total").alias("revenue"),
                       F.avg("qt_dias").alias("avg_days"),
                       F.count(F.when(judged, 1)).alias("__judged"),
                       F.count(F.when(judged & is_late(), 1)).alias("__late"),
                       F.count(F.when(returned_to, 1)).alias("__returned"),
                       F.count(F.when(returned_to & (F.col("cd_agencia_devolucao") != F.col("cd_agencia")), 1))
                       .alias("__elsewhere"),
                       F.count(F.when((F.col("status") == "Ativo") & F.col("dt_entrega").isNull(), 1))
                       .alias("open_rentals")))
    b = branches.select("cd_agencia", "nm_agencia")
    joined = b.join(per_branch, F.col("cd_agencia") == F.col("__b"), "left")
    return joined.select(
        "cd_agencia", F.col("nm_agencia").alias("nome_agencia"),
        F.coalesce("rentals", F.lit(0)).alias("rentals"), "revenue", "avg_days",
        money_ratio(F.col("__late"), F.col("__judged")).alias("late_share"),
        money_ratio(F.col("__elsewhere"), F.col("__returned")).alias("one_way_share"),
        F.coalesce("open_rentals", F.lit(0)).alias("open_rentals"))


def run_late_return_rate_by_branch_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_return_rate_by_branch_month(inputs.current_orders(spark, source_dir))


def run_branch_kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return branch_kpi_summary(inputs.current_orders(spark, source_dir),
                              inputs.cleansed(spark, source_dir, "loc_agencia"))


_CUR = inputs.CURRENT_ORDERS_SQL

#: DuckDB statement of late-return shares per branch and month.
LATE_RETURN_RATE_BY_BRANCH_MONTH_SQL = (
    "SELECT cd_agencia, year(timezone('UTC', dt_locacao)) AS ano, month(timezone('UTC', dt_locacao)) AS mes, count(*) AS returned, "
    "count(*) FILTER (WHERE dt_entrega > dt_devolucao_prevista) AS late, "
    "count(*) FILTER (WHERE dt_entrega > dt_devolucao_prevista) / count(*) AS late_rate, "
    "avg((floor(epoch(dt_entrega)) - floor(epoch(dt_devolucao_prevista))) / 3600.0) "
    "FILTER (WHERE dt_entrega > dt_devolucao_prevista) AS avg_hours_late "
    f"FROM ({_CUR}) WHERE dt_locacao IS NOT NULL AND dt_devolucao_prevista IS NOT NULL "
    "AND dt_entrega IS NOT NULL GROUP BY ALL")

#: DuckDB statement of the branch KPI table.
BRANCH_KPI_SUMMARY_SQL = (
    "SELECT b.cd_agencia, b.nm_agencia AS nome_agencia, coalesce(k.rentals, 0) AS rentals, k.revenue, "
    "k.avg_days, k.late_share, k.one_way_share, coalesce(k.open_rentals, 0) AS open_rentals "
    f"FROM ({inputs.CLEANSED_SQL['loc_agencia']}) b LEFT JOIN (SELECT cd_agencia, count(*) AS rentals, "
    "sum(vl_total) AS revenue, avg(qt_dias) AS avg_days, "
    "count(*) FILTER (WHERE dt_entrega > dt_devolucao_prevista) / nullif(count(*) FILTER "
    "(WHERE dt_entrega IS NOT NULL AND dt_devolucao_prevista IS NOT NULL), 0) AS late_share, "
    "count(*) FILTER (WHERE cd_agencia_devolucao <> cd_agencia) / nullif(count(cd_agencia_devolucao), 0) "
    "AS one_way_share, count(*) FILTER (WHERE status = 'Ativo' AND dt_entrega IS NULL) AS open_rentals "
    f"FROM ({_CUR}) GROUP BY cd_agencia) k ON b.cd_agencia = k.cd_agencia")
