"""Vehicles at their home branches: availability and use of the fleet, following every change of home."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlake.functions.columns import SECONDS_PER_DAY, epoch_seconds
from rentlake.plans import inputs
from rentlake.plans.fleet import SPAN_END, SPAN_START, order_plates


def home_periods(vehicles: DataFrame, transfers: DataFrame, span_start: dt.date = SPAN_START,
                 span_end: dt.date = SPAN_END) -> DataFrame:
    """Where every vehicle is at home, as ``(nr_placa, cd_agencia, first_day, end_day)``.

    The periods of a vehicle are disjoint and cover its days in the fleet within the span; ``end_day``
    is not part of one.  Of several entries for a day the last recorded holds, wherever it stands in the
    table, and before its first entry a vehicle has no home.  Transfers of unknown vehicles are left out.
    """
    start, end = F.lit(span_start), F.lit(span_end)
    fleet = (vehicles.groupBy("nr_placa").agg(F.min("data_aquisicao").alias("acquired"))
             .select("nr_placa", F.greatest(F.coalesce("acquired", start), start).alias("joined")).where(F.col("joined") < end))
    changes = (transfers.groupBy("nr_placa", F.col("data_transferencia").alias("day"))
               .agg(F.max(F.struct("nr_transferencia", "cd_agencia")).alias("last"))
               .select("nr_placa", "day", F.col("last.cd_agencia").alias("cd_agencia")))
    # A vehicle changes home now and then, so its entries fit into one window.
    following = F.lead("day").over(Window.partitionBy("nr_placa").orderBy("day"))
    without_home = vehicles.select("nr_placa").distinct().select(
        "nr_placa", F.lit("0001-01-01").cast("date").alias("day"), F.lit(None).cast("long").alias("cd_agencia"))
    periods = changes.unionByName(without_home).withColumn("next_day", following)
    return (periods.join(fleet, "nr_placa")
            .select("nr_placa", "cd_agencia", F.greatest("day", "joined").alias("first_day"),
                    F.least(F.coalesce("next_day", end), end).alias("end_day"))
            .where("first_day < end_day"))


def fleet_utilization_by_branch(vehicles: DataFrame, transfers: DataFrame, items: DataFrame, current: DataFrame,
                                span_start: dt.date = SPAN_START, span_end: dt.date = SPAN_END) -> DataFrame:
    """Available vehicle-days of every home branch and month, and the share of them on rent.

    Time on rent counts once for a vehicle, however many orders cover it, and goes to the branch and
    month in which it passes.  Vehicles without a home are a group of their own.
    """
    periods = home_periods(vehicles, transfers, span_start, span_end)
    months = F.explode(F.sequence(F.trunc("first_day", "month"), F.date_sub("end_day", 1), F.expr("INTERVAL 1 MONTH")))
    monthly = (periods.select("*", months.alias("month"))
               .select("nr_placa", "cd_agencia", "month", F.greatest("first_day", "month").alias("first_day"),
                       F.least("end_day", F.add_months("month", 1)).alias("end_day")))

    rented = (order_plates(current.select("nr_pedido", "dt_locacao", "dt_entrega"), items)
              .where(F.col("dt_entrega") > F.col("dt_locacao"))
              .select("nr_placa", epoch_seconds(F.col("dt_locacao")).alias("s"), epoch_seconds(F.col("dt_entrega")).alias("e")))
    earlier = Window.partitionBy("nr_placa").orderBy("s", "e").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (rented.withColumn("s", F.greatest("s", F.coalesce(F.max("e").over(earlier), F.col("s")))).where("s < e"))

    first = F.unix_date("first_day").cast("long") * SECONDS_PER_DAY
    end = F.unix_date("end_day").cast("long") * SECONDS_PER_DAY
    used = (pieces.join(monthly, "nr_placa").where((F.col("s") < end) & (F.col("e") > first))
            .select("cd_agencia", "month", F.lit(0).cast("long").alias("days"),
                    (F.least("e", end) - F.greatest("s", first)).alias("seconds")))
    available = monthly.select("cd_agencia", "month", F.datediff("end_day", "first_day").cast("long").alias("days"),
                               F.lit(0).cast("long").alias("seconds"))
    days, rented_days = F.col("available_days"), F.col("rented_days")
    return (available.unionByName(used).groupBy("cd_agencia", "month")
            .agg(F.sum("days").alias("available_days"), (F.sum("seconds") / float(SECONDS_PER_DAY)).alias("rented_days"))
            .select("cd_agencia", F.year("month").alias("ano"), F.month("month").alias("mes"), days, rented_days,
                    (rented_days / days).alias("utilization")))


def run_fleet_utilization_by_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    return fleet_utilization_by_branch(
        inputs.cleansed(spark, source_dir, "loc_veiculo"), inputs.cleansed(spark, source_dir, "loc_transferencia_veiculo"),
        inputs.distinct_items(spark, source_dir), inputs.current_orders(spark, source_dir))


#: DuckDB statement that looks up the home of every vehicle on every single day.
FLEET_UTILIZATION_BY_BRANCH_SQL = f"""
WITH fleet AS (SELECT nr_placa, greatest(coalesce(min(data_aquisicao), DATE '2019-01-01'), DATE '2019-01-01') AS joined
               FROM ({inputs.CLEANSED_SQL['loc_veiculo']}) GROUP BY nr_placa),
days AS (SELECT nr_placa, CAST(unnest(range(joined, DATE '2025-01-01', INTERVAL 1 DAY)) AS DATE) AS day FROM fleet),
changes AS (SELECT nr_placa, day, arg_max(coalesce(cd_agencia, -1), nr_transferencia) AS home
            FROM (SELECT trim(lower(nr_placa), ' ') AS nr_placa, CAST(data_transferencia AS DATE) AS day, cd_agencia,
                         nr_transferencia FROM loc_transferencia_veiculo) GROUP BY nr_placa, day),
homes AS (SELECT d.nr_placa, d.day, nullif(c.home, -1) AS cd_agencia
          FROM days d ASOF LEFT JOIN changes c ON d.nr_placa = c.nr_placa AND d.day >= c.day),
rented AS (SELECT DISTINCT nr_placa, nr_pedido, floor(epoch(dt_locacao)) AS s, floor(epoch(dt_entrega)) AS e
           FROM ({inputs.CURRENT_ORDERS_SQL}) JOIN ({inputs.CLEANSED_SQL['loc_item_locacao']}) USING (nr_pedido)
           WHERE dt_entrega > dt_locacao),
pieces AS (SELECT nr_placa, greatest(s, coalesce(reach, s)) AS s, e FROM (
             SELECT *, max(e) OVER (PARTITION BY nr_placa ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                       AS reach FROM rented) WHERE e > greatest(s, coalesce(reach, s))),
used AS (SELECT nr_placa, CAST(make_timestamp(CAST(day * 86400000000 AS BIGINT)) AS DATE) AS day,
                sum(least(e, (day + 1) * 86400) - greatest(s, day * 86400)) AS seconds
         FROM (SELECT *, unnest(range(CAST(floor(s / 86400) AS BIGINT), CAST(ceil(e / 86400) AS BIGINT))) AS day FROM pieces)
         GROUP BY ALL)
SELECT cd_agencia, CAST(year(day) AS INTEGER) AS ano, CAST(month(day) AS INTEGER) AS mes, count(*) AS available_days,
       coalesce(sum(seconds), 0) / 86400.0 AS rented_days, coalesce(sum(seconds), 0) / 86400.0 / count(*) AS utilization
FROM homes LEFT JOIN used USING (nr_placa, day) GROUP BY ALL"""
