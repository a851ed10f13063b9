"""Fleet reports: utilization, occupancy, double bookings, top vehicles, fleet mix."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlake.functions.columns import SECONDS_PER_DAY, epoch_seconds
from rentlake.operators.intervals import (coverage_counts, merged_ranges, overlapping_pairs,
                                          union_length)
from rentlake.plans import inputs
from rentlake.plans.revenue import branch_states

#: The span the source data covers: [SPAN_START, SPAN_END) in UTC.
SPAN_START = dt.date(2019, 1, 1)
SPAN_END = dt.date(2025, 1, 1)


def _epoch(day: dt.date) -> int:
    return int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp())


def order_plates(current: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct (plate, order) pairs of current orders, with the order's columns."""
    pairs = items.select("nr_pedido", "nr_placa").distinct()
    return pairs.join(current, "nr_pedido", "inner")


def fleet_utilization(vehicles: DataFrame, items: DataFrame, current: DataFrame,
                      span_start: dt.date = SPAN_START, span_end: dt.date = SPAN_END) -> DataFrame:
    """Per plate: rentals, days on rent inside the span (overlaps once), and utilization."""
    lo, hi = _epoch(span_start), _epoch(span_end)
    rented = (order_plates(current, items)
              .where(F.col("dt_locacao").isNotNull() & F.col("dt_entrega").isNotNull()
                     & (F.col("dt_entrega") > F.col("dt_locacao")))
              .select("nr_placa", "nr_pedido",
                      F.greatest(epoch_seconds(F.col("dt_locacao")), F.lit(lo)).alias("s"),
                      F.least(epoch_seconds(F.col("dt_entrega")), F.lit(hi)).alias("e")))
    counts = rented.groupBy("nr_placa").agg(F.count(F.lit(1)).alias("rentals"))
    lengths = union_length(rented, "nr_placa", "s", "e")
    fleet = vehicles.groupBy("nr_placa").agg(F.min("data_aquisicao").alias("__acquired"))
    available = F.datediff(F.lit(span_end),
                           F.greatest(F.coalesce(F.col("__acquired"), F.lit(span_start)),
                                      F.lit(span_start)))
    rented_days = F.coalesce(F.col("union_length"), F.lit(0)) / F.lit(float(SECONDS_PER_DAY))
    return (fleet.join(counts, "nr_placa", "left").join(lengths, "nr_placa", "left")
            .select("nr_placa",
                    F.coalesce(F.col("rentals"), F.lit(0)).alias("rentals"),
                    rented_days.alias("rented_days"),
                    F.when(available > 0, rented_days / available).alias("utilization")))


def _noon_index(c, base: int):
    """Index of the first noon at or after instant ``c``, counting from ``base``'s noon."""
    return F.ceil((epoch_seconds(c) - F.lit(base + SECONDS_PER_DAY // 2)) / F.lit(SECONDS_PER_DAY))


def daily_fleet_occupancy(spark: SparkSession, current: DataFrame, items: DataFrame,
                          span_start: dt.date = SPAN_START, span_end: dt.date = SPAN_END) -> DataFrame:
    """Orders and distinct vehicles out on rent at noon UTC of each day of the span.

    An order covers the noons from its start up to (excluding) its return;
    an open order without a return covers every later noon.  Each order is
    a range of day positions, counted with a difference array; vehicles
    first merge their orders' ranges so a plate counts once per day.
    """
    base = _epoch(span_start)
    days = (span_end - span_start).days
    out = current.where(F.col("dt_locacao").isNotNull()
                        & (F.col("dt_entrega").isNotNull() | (F.col("status") == "Ativo")))
    first = _noon_index(F.col("dt_locacao"), base)
    last = F.when(F.col("dt_entrega").isNull(), F.lit(days - 1)).otherwise(
        _noon_index(F.col("dt_entrega"), base) - 1)
    ranges = out.select("nr_pedido", first.alias("first"), last.alias("last"))
    orders_out = coverage_counts(spark, ranges, "first", "last", days)
    plate_ranges = (items.select("nr_pedido", "nr_placa").distinct()
                    .join(ranges, "nr_pedido", "inner")
                    .select("nr_placa",
                            F.greatest(F.col("first"), F.lit(0)).alias("first"),
                            F.least(F.col("last"), F.lit(days - 1)).alias("last")))
    vehicles_out = coverage_counts(spark, merged_ranges(plate_ranges, "nr_placa", "first", "last"),
                                   "first", "last", days)
    return (orders_out.join(vehicles_out.withColumnRenamed("covered", "vehicles_on_rent"), "position")
            .select(F.date_add(F.lit(span_start), F.col("position").cast("int")).alias("dia"),
                    F.col("covered").alias("orders_on_rent"), "vehicles_on_rent"))


def overlapping_vehicle_rentals(current: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of current orders renting one plate over overlapping intervals."""
    intervals = (order_plates(current, items)
                 .where(F.col("dt_locacao").isNotNull()
                        & (F.col("dt_entrega").isNull() | (F.col("dt_entrega") > F.col("dt_locacao"))))
                 .select("nr_placa", "nr_pedido", "dt_locacao", "dt_entrega"))
    return overlapping_pairs(intervals, "nr_placa", "nr_pedido", "dt_locacao", "dt_entrega")


def top_vehicles_per_branch(current: DataFrame, items: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` plates by rented days at each pick-up branch (ties by plate)."""
    pairs = (order_plates(current.where(F.col("cd_agencia").isNotNull())
                          .select("nr_pedido", "cd_agencia", "qt_dias"), items))
    per_plate = (pairs.groupBy("cd_agencia", "nr_placa")
                 .agg(F.count(F.lit(1)).alias("rentals"),
                      F.coalesce(F.sum("qt_dias"), F.lit(0.0)).alias("rented_days")))
    w = Window.partitionBy("cd_agencia").orderBy(F.col("rented_days").desc(), F.col("nr_placa").asc())
    return (per_plate.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= top)
            .select("cd_agencia", "rank", "nr_placa", "rentals", "rented_days"))


def branch_fleet_mix(vehicles: DataFrame) -> DataFrame:
    """Distinct plates per (home branch, fuel type, body type)."""
    return (vehicles.select("cd_agencia", "tp_combustivel", "tp_automovel", "nr_placa").distinct()
            .groupBy("cd_agencia", "tp_combustivel", "tp_automovel")
            .agg(F.count(F.lit(1)).alias("vehicles")))


def model_popularity_by_state(current: DataFrame, items: DataFrame, vehicles: DataFrame,
                              branches: DataFrame, cities: DataFrame, states: DataFrame,
                              top: int = 5) -> DataFrame:
    """The ``top`` most rented models per state of the pick-up branch.

    Item rows are first counted per (branch, plate); only those counts meet
    the vehicle and branch lookups.
    """
    o = current.select("nr_pedido", "cd_agencia")
    per_plate = (items.select("nr_pedido", "nr_placa").join(o, "nr_pedido", "inner")
                 .groupBy("cd_agencia", "nr_placa").agg(F.count(F.lit(1)).alias("n")))
    v = vehicles.select(F.col("nr_placa").alias("__plate"), F.col("nm_modelo").alias("modelo"))
    geo = branch_states(branches, cities, states)
    counted = (per_plate.join(v, F.col("nr_placa") == F.col("__plate"), "left")
               .join(geo, F.col("cd_agencia") == F.col("__branch"), "left")
               .groupBy("sigla_estado", "modelo").agg(F.sum("n").alias("rentals")))
    w = Window.partitionBy("sigla_estado").orderBy(F.col("rentals").desc(), F.col("modelo").asc_nulls_last())
    return (counted.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= top)
            .select("sigla_estado", "rank", "modelo", "rentals"))


def run_fleet_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    return fleet_utilization(inputs.cleansed(spark, source_dir, "loc_veiculo"),
                             inputs.distinct_items(spark, source_dir),
                             inputs.current_orders(spark, source_dir))


def run_daily_fleet_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_fleet_occupancy(spark, inputs.current_orders(spark, source_dir),
                                 inputs.distinct_items(spark, source_dir))


def run_overlapping_vehicle_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    return overlapping_vehicle_rentals(inputs.current_orders(spark, source_dir),
                                       inputs.distinct_items(spark, source_dir))


def run_top_vehicles_per_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_vehicles_per_branch(inputs.current_orders(spark, source_dir),
                                   inputs.distinct_items(spark, source_dir))


def run_branch_fleet_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return branch_fleet_mix(inputs.cleansed(spark, source_dir, "loc_veiculo"))


def run_model_popularity_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return model_popularity_by_state(inputs.current_orders(spark, source_dir),
                                     inputs.distinct_items(spark, source_dir),
                                     inputs.cleansed_vehicles(spark, source_dir),
                                     inputs.cleansed(spark, source_dir, "loc_agencia"),
                                     inputs.cleansed(spark, source_dir, "loc_cidade"),
                                     inputs.cleansed(spark, source_dir, "loc_estado"))


_CUR = inputs.CURRENT_ORDERS_SQL
_C = inputs.CLEANSED_SQL

#: DuckDB statement of the top three plates by rented days per branch.
TOP_VEHICLES_PER_BRANCH_SQL = (
    "SELECT cd_agencia, rank, nr_placa, rentals, rented_days FROM (SELECT *, CAST(row_number() OVER "
    "(PARTITION BY cd_agencia ORDER BY rented_days DESC, nr_placa) AS INTEGER) AS rank FROM ("
    "SELECT o.cd_agencia, p.nr_placa, count(*) AS rentals, coalesce(sum(o.qt_dias), 0.0) AS rented_days "
    f"FROM (SELECT DISTINCT nr_pedido, nr_placa FROM ({_C['loc_item_locacao']})) p JOIN ({_CUR}) o "
    "ON p.nr_pedido = o.nr_pedido WHERE o.cd_agencia IS NOT NULL GROUP BY ALL)) WHERE rank <= 3")

#: DuckDB statement of distinct plates per branch, fuel and body type.
BRANCH_FLEET_MIX_SQL = (f"SELECT cd_agencia, tp_combustivel, tp_automovel, count(DISTINCT nr_placa) AS vehicles "
                        f"FROM ({_C['loc_veiculo']}) GROUP BY ALL")

#: DuckDB statement of the five most rented models per state.
MODEL_POPULARITY_BY_STATE_SQL = (
    "SELECT sigla_estado, rank, modelo, rentals FROM (SELECT *, CAST(row_number() OVER (PARTITION BY "
    "sigla_estado ORDER BY rentals DESC, modelo ASC NULLS LAST) AS INTEGER) AS rank FROM ("
    "SELECT s.sigla_estado, v.nm_modelo AS modelo, count(*) AS rentals "
    f"FROM ({_C['loc_item_locacao']}) i JOIN ({_CUR}) o ON i.nr_pedido = o.nr_pedido "
    f"LEFT JOIN ({inputs.CLEANSED_VEHICLES_SQL}) v ON i.nr_placa = v.nr_placa "
    f"LEFT JOIN ({_C['loc_agencia']}) b ON o.cd_agencia = b.cd_agencia "
    f"LEFT JOIN ({_C['loc_cidade']}) c ON b.cd_cidade = c.cd_cidade "
    f"LEFT JOIN ({_C['loc_estado']}) s ON c.cd_estado = s.cd_estado GROUP BY ALL)) WHERE rank <= 5")

#: DuckDB statement of orders and plates out on rent at noon of each day (by brute force).
DAILY_FLEET_OCCUPANCY_SQL = (
    "WITH d AS (SELECT CAST(t AS DATE) AS dia, timezone('UTC', t + INTERVAL 12 HOUR) AS noon FROM "
    "range(TIMESTAMP '2019-01-01 00:00:00', TIMESTAMP '2025-01-01 00:00:00', INTERVAL 1 DAY) r(t)), "
    f"o AS (SELECT nr_pedido, dt_locacao, dt_entrega, status FROM ({_CUR}) WHERE dt_locacao IS NOT NULL), "
    f"p AS (SELECT DISTINCT nr_pedido, nr_placa FROM ({_C['loc_item_locacao']})), "
    "out AS (SELECT d.dia, o.nr_pedido FROM d JOIN o ON o.dt_locacao <= d.noon AND "
    "(o.dt_entrega > d.noon OR (o.dt_entrega IS NULL AND o.status = 'Ativo'))) "
    "SELECT d.dia, (SELECT count(*) FROM out WHERE out.dia = d.dia) AS orders_on_rent, "
    "(SELECT count(DISTINCT p.nr_placa) FROM out JOIN p USING (nr_pedido) WHERE out.dia = d.dia) "
    "AS vehicles_on_rent FROM d")

#: DuckDB statement of double bookings (by brute force over pairs of one plate).
OVERLAPPING_VEHICLE_RENTALS_SQL = (
    f"WITH p AS (SELECT DISTINCT nr_pedido, nr_placa FROM ({_C['loc_item_locacao']})), "
    f"i AS (SELECT p.nr_placa, o.nr_pedido, o.dt_locacao AS s, o.dt_entrega AS e FROM p JOIN ({_CUR}) o "
    "USING (nr_pedido) WHERE o.dt_locacao IS NOT NULL AND (o.dt_entrega IS NULL OR o.dt_entrega > o.dt_locacao)) "
    "SELECT a.nr_placa, a.nr_pedido AS nr_pedido_a, b.nr_pedido AS nr_pedido_b, greatest(a.s, b.s) AS overlap_start, "
    "CASE WHEN a.e IS NULL THEN b.e WHEN b.e IS NULL THEN a.e ELSE least(a.e, b.e) END AS overlap_end "
    "FROM i a JOIN i b ON a.nr_placa = b.nr_placa AND a.nr_pedido < b.nr_pedido "
    "AND (b.e IS NULL OR a.s < b.e) AND (a.e IS NULL OR b.s < a.e)")

#: DuckDB statement of per-plate utilization (union of rental intervals by running maximum).
FLEET_UTILIZATION_SQL = (
    f"WITH p AS (SELECT DISTINCT nr_pedido, nr_placa FROM ({_C['loc_item_locacao']})), "
    "i AS (SELECT p.nr_placa, o.nr_pedido, greatest(floor(epoch(o.dt_locacao)), 1546300800) AS s, "
    "least(floor(epoch(o.dt_entrega)), 1735689600) AS e "
    f"FROM p JOIN ({_CUR}) o USING (nr_pedido) WHERE o.dt_locacao IS NOT NULL AND o.dt_entrega IS NOT NULL "
    "AND o.dt_entrega > o.dt_locacao), "
    "u AS (SELECT nr_placa, sum(greatest(0, e - greatest(s, coalesce(reach, s)))) AS covered FROM ("
    "SELECT *, max(e) OVER (PARTITION BY nr_placa ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) "
    "AS reach FROM i WHERE e > s) GROUP BY nr_placa), "
    "r AS (SELECT nr_placa, count(*) AS rentals FROM i GROUP BY nr_placa), "
    f"v AS (SELECT nr_placa, min(data_aquisicao) AS acquired FROM ({_C['loc_veiculo']}) GROUP BY nr_placa) "
    "SELECT v.nr_placa, coalesce(r.rentals, 0) AS rentals, coalesce(u.covered, 0) / 86400.0 AS rented_days, "
    "CASE WHEN date_diff('day', greatest(coalesce(v.acquired, DATE '2019-01-01'), DATE '2019-01-01'), "
    "DATE '2025-01-01') > 0 THEN (coalesce(u.covered, 0) / 86400.0) / date_diff('day', "
    "greatest(coalesce(v.acquired, DATE '2019-01-01'), DATE '2019-01-01'), DATE '2025-01-01') END AS utilization "
    "FROM v LEFT JOIN r USING (nr_placa) LEFT JOIN u USING (nr_placa)")


def fleet_position(vehicles: DataFrame, items: DataFrame, current: DataFrame,
                   as_of: dt.datetime = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Where every vehicle is at ``as_of``: rented, parked where its last rental ended, or unused at its home branch.

    A vehicle's last rental is the one that started last by then; rentals
    returned before they began, and those not returned but no longer open, do not count.
    """
    at = F.lit(as_of)
    happened = (F.col("dt_locacao") <= at) & ((F.col("dt_entrega") > F.col("dt_locacao"))
                                              | (F.col("dt_entrega").isNull() & (F.col("status") == "Ativo")))
    last = (order_plates(current.where(happened), items).groupBy("nr_placa")
            .agg(F.max(F.struct("dt_locacao", "nr_pedido", "dt_entrega", "cd_agencia_devolucao")).alias("last")))
    homes = vehicles.groupBy("nr_placa").agg(F.min("cd_agencia").alias("home"))
    unused = F.col("last").isNull()
    rented = F.col("last.dt_entrega").isNull() | (F.col("last.dt_entrega") > at)

    def by_situation(if_unused: F.Column, if_rented: F.Column, if_parked: F.Column) -> F.Column:
        return F.when(unused, if_unused).when(rented, if_rented).otherwise(if_parked)

    return homes.join(last, "nr_placa", "left").select(
        "nr_placa", by_situation(F.lit("unused"), F.lit("rented"), F.lit("parked")).alias("situation"),
        by_situation(F.col("home"), F.lit(None), F.col("last.cd_agencia_devolucao")).alias("cd_agencia"),
        F.col("last.nr_pedido").alias("nr_pedido"),
        by_situation(F.lit(None), F.col("last.dt_locacao"), F.col("last.dt_entrega")).alias("since"))


def run_fleet_position(spark: SparkSession, source_dir: str) -> DataFrame:
    return fleet_position(inputs.cleansed(spark, source_dir, "loc_veiculo"), inputs.distinct_items(spark, source_dir),
                          inputs.current_orders(spark, source_dir))


#: DuckDB statement of the fleet's position at the start of 2025.
FLEET_POSITION_SQL = f"""
WITH o AS (SELECT i.nr_placa, c.* FROM ({inputs.CURRENT_ORDERS_SQL}) c
           JOIN (SELECT DISTINCT nr_pedido, nr_placa FROM ({inputs.CLEANSED_SQL['loc_item_locacao']})) i USING (nr_pedido)
           WHERE dt_locacao <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
             AND (dt_entrega > dt_locacao OR (dt_entrega IS NULL AND status = 'Ativo'))
           QUALIFY row_number() OVER (PARTITION BY i.nr_placa ORDER BY dt_locacao DESC, nr_pedido DESC) = 1),
v AS (SELECT nr_placa, min(cd_agencia) AS home FROM ({inputs.CLEANSED_SQL['loc_veiculo']}) GROUP BY nr_placa),
s AS (SELECT v.*, o.* EXCLUDE (nr_placa, cd_agencia, status),
             CASE WHEN o.nr_pedido IS NULL THEN 'unused'
                  WHEN dt_entrega IS NULL OR dt_entrega > TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN 'rented'
                  ELSE 'parked' END AS situation FROM v LEFT JOIN o USING (nr_placa))
SELECT nr_placa, situation, CASE situation WHEN 'unused' THEN home WHEN 'parked' THEN cd_agencia_devolucao END AS cd_agencia,
       nr_pedido, CASE situation WHEN 'rented' THEN dt_locacao WHEN 'parked' THEN dt_entrega END AS since FROM s"""
