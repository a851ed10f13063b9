"""Revenue reports over the current orders and the rental items.

Every report aggregates before it windows or joins: windows run over one
row per (branch, day) or (branch, year), never over raw orders, and lookups
join aggregated rows.  Hot branches or customers are therefore combined
map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlake.functions.columns import money_ratio
from rentlake.plans import inputs


def _with_start_fields(orders: DataFrame) -> DataFrame:
    return (orders.where(F.col("dt_locacao").isNotNull())
            .withColumns({"ano": F.year("dt_locacao"), "mes": F.month("dt_locacao")}))


def monthly_revenue_by_branch(current: DataFrame) -> DataFrame:
    """Rentals, revenue, rented days and average ticket per branch and month of start."""
    return (_with_start_fields(current)
            .groupBy("cd_agencia", "ano", "mes")
            .agg(F.count(F.lit(1)).alias("rentals"),
                 F.sum("vl_total").alias("revenue"),
                 F.sum("qt_dias").alias("rental_days"),
                 F.count("vl_total").alias("__amounts"))
            .withColumn("avg_ticket", money_ratio(F.col("revenue"), F.col("__amounts")))
            .drop("__amounts"))


def branch_states(branches: DataFrame, cities: DataFrame, states: DataFrame) -> DataFrame:
    """Branch code to state abbreviation through the branch's city (null on any miss)."""
    b = branches.alias("b")
    c = cities.alias("c")
    s = states.alias("s")
    return (b.join(c, F.col("b.cd_cidade") == F.col("c.cd_cidade"), "left")
            .join(s, F.col("c.cd_estado") == F.col("s.cd_estado"), "left")
            .select(F.col("b.cd_agencia").alias("__branch"), F.col("s.sigla_estado")))


def revenue_by_state_month(current: DataFrame, branches: DataFrame, cities: DataFrame,
                           states: DataFrame) -> DataFrame:
    """Revenue per state of the pick-up branch and month, with the share of the month.

    Orders are first aggregated per (branch, month); only those rows meet
    the fixed-size branch lookup.
    """
    per_branch = (_with_start_fields(current)
                  .groupBy("cd_agencia", "ano", "mes")
                  .agg(F.count(F.lit(1)).alias("rentals"), F.sum("vl_total").alias("revenue")))
    geo = branch_states(branches, cities, states)
    per_state = (per_branch.join(geo, F.col("cd_agencia") == F.col("__branch"), "left")
                 .groupBy("sigla_estado", "ano", "mes")
                 .agg(F.sum("rentals").alias("rentals"), F.sum("revenue").alias("revenue")))
    month_total = F.sum("revenue").over(Window.partitionBy("ano", "mes"))
    return (per_state.withColumn("share_of_month", money_ratio(F.col("revenue"), month_total))
            .withColumn("revenue", F.col("revenue").cast("decimal(22,2)")))


def item_revenue(items: DataFrame) -> DataFrame:
    """Items with ``revenue`` = daily rate times days charged (null if either is null)."""
    return items.withColumn("revenue", F.col("vl_diaria") * F.col("qt_diarias"))


def revenue_rollup_maker_model(items: DataFrame, vehicles: DataFrame, makers: DataFrame) -> DataFrame:
    """Item revenue by (manufacturer, model), with manufacturer subtotals and a grand total."""
    i = item_revenue(items).alias("i")
    v = vehicles.select("nr_placa", "nm_modelo", "cd_fabricante").alias("v")
    f = makers.select("cd_fabricante", "nm_fabricante").alias("f")
    joined = (i.join(v, F.col("i.nr_placa") == F.col("v.nr_placa"), "left")
              .join(f, F.col("v.cd_fabricante") == F.col("f.cd_fabricante"), "left")
              .select(F.col("f.nm_fabricante").alias("fabricante"),
                      F.col("v.nm_modelo").alias("modelo"), F.col("i.revenue")))
    rolled = (joined.rollup("fabricante", "modelo")
              .agg(F.count(F.lit(1)).alias("items"), F.sum("revenue").alias("revenue"),
                   F.grouping_id().alias("__gid")))
    level = (F.when(F.col("__gid") == 0, F.lit("model"))
             .when(F.col("__gid") == 1, F.lit("maker")).otherwise(F.lit("all")))
    return rolled.select(level.alias("level"), "fabricante", "modelo", "items",
                         F.col("revenue").cast("decimal(38,2)").alias("revenue"))


#: Fuel types reported as their own columns: (cleansed value, column name).
FUEL_COLUMNS = [("flex", "flex"), ("gasolina", "gasolina"), ("etanol", "etanol"),
                ("diesel", "diesel"), ("elétrico", "eletrico"), ("híbrido", "hibrido")]


def fuel_type_revenue_pivot(items: DataFrame, current: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Item revenue per year of rental start, one column per fuel type plus ``outros``."""
    i = item_revenue(items).alias("i")
    o = current.where(F.col("dt_locacao").isNotNull()).select("nr_pedido", "dt_locacao").alias("o")
    v = vehicles.select("nr_placa", "tp_combustivel").alias("v")
    fuel = F.col("v.tp_combustivel")
    column = F.lit("outros")
    for value, name in reversed(FUEL_COLUMNS):
        column = F.when(fuel == F.lit(value), F.lit(name)).otherwise(column)
    joined = (i.join(o, F.col("i.nr_pedido") == F.col("o.nr_pedido"), "inner")
              .join(v, F.col("i.nr_placa") == F.col("v.nr_placa"), "left")
              .select(F.year("o.dt_locacao").alias("ano"), column.alias("fuel"), F.col("i.revenue")))
    names = [n for _, n in FUEL_COLUMNS] + ["outros"]
    pivoted = joined.groupBy("ano").pivot("fuel", names).agg(F.sum("revenue"))
    return pivoted.select("ano", *[F.col(n).cast("decimal(38,2)").alias(n) for n in names])


def customer_types(customers: DataFrame, types: DataFrame) -> DataFrame:
    """Per customer code: the smallest type code and that code's smallest type name."""
    per_customer = customers.groupBy("cd_cliente").agg(F.min("cd_tp_cliente").alias("__type"))
    names = types.groupBy("cd_tp_cliente").agg(F.min("nm_tp_cliente").alias("tipo_cliente"))
    return (per_customer.join(names, F.col("__type") == F.col("cd_tp_cliente"), "left")
            .select(F.col("cd_cliente").alias("__customer"), "tipo_cliente"))


def customer_type_revenue_share(current: DataFrame, customers: DataFrame, types: DataFrame) -> DataFrame:
    """Revenue per year and customer type name, with each type's share of the year.

    Orders are aggregated per (year, customer) before the customer lookup,
    which joins one row per customer code.
    """
    per_customer = (current.where(F.col("dt_locacao").isNotNull())
                    .groupBy(F.year("dt_locacao").alias("ano"), "cd_cliente")
                    .agg(F.count(F.lit(1)).alias("rentals"), F.sum("vl_total").alias("revenue")))
    typed = per_customer.join(customer_types(customers, types),
                              F.col("cd_cliente") == F.col("__customer"), "left")
    per_type = (typed.groupBy("ano", "tipo_cliente")
                .agg(F.sum("rentals").alias("rentals"), F.sum("revenue").alias("revenue")))
    year_total = F.sum("revenue").over(Window.partitionBy("ano"))
    return (per_type.withColumn("share", money_ratio(F.col("revenue"), year_total))
            .withColumn("revenue", F.col("revenue").cast("decimal(22,2)")))


def revenue_yoy_by_branch(current: DataFrame) -> DataFrame:
    """Yearly revenue per branch with the previous year's revenue and the growth rate."""
    yearly = (current.where(F.col("dt_locacao").isNotNull())
              .groupBy("cd_agencia", F.year("dt_locacao").alias("ano"))
              .agg(F.sum("vl_total").alias("revenue")))
    prev = yearly.select(F.col("cd_agencia").alias("__b"), (F.col("ano") + 1).alias("__y"),
                         F.col("revenue").alias("prev_revenue"))
    joined = yearly.join(prev, F.col("cd_agencia").eqNullSafe(F.col("__b"))
                         & (F.col("ano") == F.col("__y")), "left")
    growth = F.try_subtract(money_ratio(F.col("revenue"), F.col("prev_revenue")), F.lit(1.0))
    return joined.select("cd_agencia", "ano", "revenue", "prev_revenue", growth.alias("growth"))


def _daily(current: DataFrame) -> DataFrame:
    return (current.where(F.col("dt_locacao").isNotNull() & F.col("cd_agencia").isNotNull())
            .withColumn("dia", F.to_date("dt_locacao")))


def branch_daily_running_revenue(current: DataFrame) -> DataFrame:
    """Daily revenue per branch with its running total since the branch's first day."""
    daily = _daily(current).groupBy("cd_agencia", "dia").agg(F.sum("vl_total").alias("revenue"))
    w = (Window.partitionBy("cd_agencia").orderBy("dia")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("running_revenue", F.sum("revenue").over(w).cast("decimal(22,2)"))


def rolling_7day_rentals_by_branch(current: DataFrame) -> DataFrame:
    """Rentals per branch and day, and over the seven calendar days ending that day."""
    daily = (_daily(current).groupBy("cd_agencia", "dia")
             .agg(F.count(F.lit(1)).alias("rentals"))
             .withColumn("__day", F.unix_date("dia")))
    w = Window.partitionBy("cd_agencia").orderBy("__day").rangeBetween(-6, 0)
    return daily.withColumn("rentals_7d", F.sum("rentals").over(w)).drop("__day")


def top_customers_by_revenue(current: DataFrame, customers: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` customers with the highest revenue, ranked, with their smallest name.

    The ranking keeps only ``limit`` rows per partition before its single
    final sort, so no task sees more than a few hundred rows.
    """
    per_customer = (current.where(F.col("cd_cliente").isNotNull())
                    .groupBy("cd_cliente")
                    .agg(F.count(F.lit(1)).alias("rentals"), F.sum("vl_total").alias("revenue"))
                    .where(F.col("revenue").isNotNull()))
    top = per_customer.orderBy(F.col("revenue").desc(), F.col("cd_cliente").asc()).limit(limit)
    names = (customers.groupBy(F.col("cd_cliente").alias("__c"))
             .agg(F.min("nm_cliente").alias("nm_cliente")))
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("revenue").desc(), F.col("cd_cliente").asc())).cast("int"))
    return (ranked.join(names, F.col("cd_cliente") == F.col("__c"), "left")
            .select("rank", "cd_cliente", "nm_cliente", "rentals", "revenue"))


def employee_revenue_rank(current: DataFrame) -> DataFrame:
    """Employees of each branch ranked (dense) by the revenue of the orders they opened."""
    per_employee = (current.where(F.col("cd_funcionario").isNotNull() & F.col("cd_agencia").isNotNull())
                    .groupBy("cd_agencia", "cd_funcionario")
                    .agg(F.count(F.lit(1)).alias("rentals"), F.sum("vl_total").alias("revenue")))
    w = Window.partitionBy("cd_agencia").orderBy(F.col("revenue").desc_nulls_last())
    return per_employee.withColumn("rank_in_branch", F.dense_rank().over(w).cast("int"))


def run_monthly_revenue_by_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_revenue_by_branch(inputs.current_orders(spark, source_dir))


def run_revenue_by_state_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_by_state_month(inputs.current_orders(spark, source_dir),
                                  inputs.cleansed(spark, source_dir, "loc_agencia"),
                                  inputs.cleansed(spark, source_dir, "loc_cidade"),
                                  inputs.cleansed(spark, source_dir, "loc_estado"))


def run_revenue_rollup_maker_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_rollup_maker_model(inputs.distinct_items(spark, source_dir),
                                      inputs.cleansed_vehicles(spark, source_dir),
                                      inputs.cleansed(spark, source_dir, "loc_fabricante"))


def run_fuel_type_revenue_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    return fuel_type_revenue_pivot(inputs.distinct_items(spark, source_dir),
                                   inputs.current_orders(spark, source_dir),
                                   inputs.cleansed_vehicles(spark, source_dir))


def run_customer_type_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_type_revenue_share(inputs.current_orders(spark, source_dir),
                                       inputs.cleansed(spark, source_dir, "loc_cliente"),
                                       inputs.cleansed(spark, source_dir, "loc_tp_cliente"))


def run_revenue_yoy_by_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_yoy_by_branch(inputs.current_orders(spark, source_dir))


def run_branch_daily_running_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return branch_daily_running_revenue(inputs.current_orders(spark, source_dir))


def run_rolling_7day_rentals_by_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    return rolling_7day_rentals_by_branch(inputs.current_orders(spark, source_dir))


def run_top_customers_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_customers_by_revenue(inputs.current_orders(spark, source_dir),
                                    inputs.cleansed(spark, source_dir, "loc_cliente"))


def run_employee_revenue_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return employee_revenue_rank(inputs.current_orders(spark, source_dir))


_CUR = inputs.CURRENT_ORDERS_SQL
_C = inputs.CLEANSED_SQL

#: DuckDB statement of monthly revenue per branch.
MONTHLY_REVENUE_BY_BRANCH_SQL = (
    "SELECT cd_agencia, year(timezone('UTC', dt_locacao)) AS ano, month(timezone('UTC', dt_locacao)) AS mes, count(*) AS rentals, "
    "sum(vl_total) AS revenue, sum(qt_dias) AS rental_days, "
    "CAST(sum(vl_total) AS DOUBLE) / nullif(count(vl_total), 0) AS avg_ticket "
    f"FROM ({_CUR}) WHERE dt_locacao IS NOT NULL GROUP BY ALL")

_BRANCH_STATE = (f"SELECT b.cd_agencia, s.sigla_estado FROM ({_C['loc_agencia']}) b "
                 f"LEFT JOIN ({_C['loc_cidade']}) c ON b.cd_cidade = c.cd_cidade "
                 f"LEFT JOIN ({_C['loc_estado']}) s ON c.cd_estado = s.cd_estado")

#: DuckDB statement of revenue per state and month with the month share.
REVENUE_BY_STATE_MONTH_SQL = (
    "SELECT sigla_estado, ano, mes, rentals, revenue, "
    "CAST(revenue AS DOUBLE) / nullif(CAST(sum(revenue) OVER (PARTITION BY ano, mes) AS DOUBLE), 0) "
    "AS share_of_month FROM (SELECT g.sigla_estado, year(timezone('UTC', o.dt_locacao)) AS ano, month(timezone('UTC', o.dt_locacao)) AS mes, "
    "count(*) AS rentals, sum(o.vl_total) AS revenue "
    f"FROM ({_CUR}) o LEFT JOIN ({_BRANCH_STATE}) g ON o.cd_agencia = g.cd_agencia "
    "WHERE o.dt_locacao IS NOT NULL GROUP BY ALL)")

_ITEM_VEHICLE = (f"SELECT i.*, i.vl_diaria * i.qt_diarias AS revenue, v.nm_modelo, v.cd_fabricante, "
                 f"v.tp_combustivel FROM ({_C['loc_item_locacao']}) i "
                 f"LEFT JOIN ({inputs.CLEANSED_VEHICLES_SQL}) v ON i.nr_placa = v.nr_placa")

#: DuckDB statement of item revenue rolled up by manufacturer and model.
REVENUE_ROLLUP_MAKER_MODEL_SQL = (
    "SELECT CASE grouping(fabricante, modelo) WHEN 0 THEN 'model' WHEN 1 THEN 'maker' ELSE 'all' END "
    "AS level, fabricante, modelo, count(*) AS items, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue "
    f"FROM (SELECT f.nm_fabricante AS fabricante, x.nm_modelo AS modelo, x.revenue FROM ({_ITEM_VEHICLE}) x "
    f"LEFT JOIN ({_C['loc_fabricante']}) f ON x.cd_fabricante = f.cd_fabricante) "
    "GROUP BY ROLLUP (fabricante, modelo)")

_FUELS = ", ".join(
    f"CAST(sum(revenue) FILTER (WHERE fuel = '{name}') AS DECIMAL(38,2)) AS {name}"
    for name in ["flex", "gasolina", "etanol", "diesel", "eletrico", "hibrido", "outros"])

#: DuckDB statement of yearly item revenue pivoted by fuel type.
FUEL_TYPE_REVENUE_PIVOT_SQL = (
    f"SELECT ano, {_FUELS} FROM (SELECT year(timezone('UTC', o.dt_locacao)) AS ano, x.revenue, "
    "CASE x.tp_combustivel WHEN 'flex' THEN 'flex' WHEN 'gasolina' THEN 'gasolina' "
    "WHEN 'etanol' THEN 'etanol' WHEN 'diesel' THEN 'diesel' WHEN 'elétrico' THEN 'eletrico' "
    "WHEN 'híbrido' THEN 'hibrido' ELSE 'outros' END AS fuel "
    f"FROM ({_ITEM_VEHICLE}) x JOIN ({_CUR}) o ON x.nr_pedido = o.nr_pedido "
    "WHERE o.dt_locacao IS NOT NULL) GROUP BY ano")

#: DuckDB statement of revenue per year and customer type name with the year share.
CUSTOMER_TYPE_REVENUE_SHARE_SQL = (
    "SELECT ano, tipo_cliente, rentals, revenue, CAST(revenue AS DOUBLE) / "
    "nullif(CAST(sum(revenue) OVER (PARTITION BY ano) AS DOUBLE), 0) AS share FROM ("
    "SELECT year(timezone('UTC', o.dt_locacao)) AS ano, k.tipo_cliente, count(*) AS rentals, sum(o.vl_total) AS revenue "
    f"FROM ({_CUR}) o LEFT JOIN (SELECT c.cd_cliente, min(t.nm_tp_cliente) AS tipo_cliente FROM "
    f"(SELECT cd_cliente, min(cd_tp_cliente) AS cd_tp_cliente FROM ({_C['loc_cliente']}) GROUP BY cd_cliente) c "
    f"LEFT JOIN ({_C['loc_tp_cliente']}) t ON c.cd_tp_cliente = t.cd_tp_cliente GROUP BY c.cd_cliente) k "
    "ON o.cd_cliente = k.cd_cliente WHERE o.dt_locacao IS NOT NULL GROUP BY ALL)")

#: DuckDB statement of yearly revenue per branch with the previous year and growth.
REVENUE_YOY_BY_BRANCH_SQL = (
    "WITH y AS (SELECT cd_agencia, year(timezone('UTC', dt_locacao)) AS ano, sum(vl_total) AS revenue "
    f"FROM ({_CUR}) WHERE dt_locacao IS NOT NULL GROUP BY ALL) "
    "SELECT a.cd_agencia, a.ano, a.revenue, p.revenue AS prev_revenue, "
    "CAST(a.revenue AS DOUBLE) / nullif(CAST(p.revenue AS DOUBLE), 0) - 1 AS growth FROM y a "
    "LEFT JOIN y p ON a.cd_agencia IS NOT DISTINCT FROM p.cd_agencia AND p.ano = a.ano - 1")

#: DuckDB statement of daily revenue per branch with its running total.
BRANCH_DAILY_RUNNING_REVENUE_SQL = (
    "SELECT cd_agencia, dia, revenue, CAST(sum(revenue) OVER (PARTITION BY cd_agencia ORDER BY dia) "
    "AS DECIMAL(22,2)) AS running_revenue FROM (SELECT cd_agencia, CAST(timezone('UTC', dt_locacao) AS DATE) AS dia, "
    f"sum(vl_total) AS revenue FROM ({_CUR}) WHERE dt_locacao IS NOT NULL AND cd_agencia IS NOT NULL "
    "GROUP BY ALL)")

#: DuckDB statement of daily rentals per branch with the seven-day total.
ROLLING_7DAY_RENTALS_BY_BRANCH_SQL = (
    "SELECT cd_agencia, dia, rentals, sum(rentals) OVER (PARTITION BY cd_agencia ORDER BY dia "
    "RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS rentals_7d FROM (SELECT cd_agencia, "
    f"CAST(timezone('UTC', dt_locacao) AS DATE) AS dia, count(*) AS rentals FROM ({_CUR}) WHERE dt_locacao IS NOT NULL "
    "AND cd_agencia IS NOT NULL GROUP BY ALL)")

#: DuckDB statement of the hundred customers with the highest revenue.
TOP_CUSTOMERS_BY_REVENUE_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY r.revenue DESC, r.cd_cliente) AS INTEGER) AS rank, "
    "r.cd_cliente, n.nm_cliente, r.rentals, r.revenue FROM (SELECT cd_cliente, count(*) AS rentals, "
    f"sum(vl_total) AS revenue FROM ({_CUR}) WHERE cd_cliente IS NOT NULL GROUP BY cd_cliente) r "
    f"LEFT JOIN (SELECT cd_cliente, min(nm_cliente) AS nm_cliente FROM ({_C['loc_cliente']}) GROUP BY cd_cliente) n "
    "ON r.cd_cliente = n.cd_cliente WHERE r.revenue IS NOT NULL ORDER BY rank LIMIT 100")

#: DuckDB statement of employees ranked by revenue within their branch.
EMPLOYEE_REVENUE_RANK_SQL = (
    "SELECT *, CAST(dense_rank() OVER (PARTITION BY cd_agencia ORDER BY revenue DESC NULLS LAST) AS INTEGER) "
    "AS rank_in_branch FROM (SELECT cd_agencia, cd_funcionario, count(*) AS rentals, sum(vl_total) AS revenue "
    f"FROM ({_CUR}) WHERE cd_funcionario IS NOT NULL AND cd_agencia IS NOT NULL "
    "GROUP BY cd_agencia, cd_funcionario)")


def earned_revenue_by_month(current: DataFrame) -> DataFrame:
    """Revenue per branch in the UTC months in which it is earned, not in those in which rentals start.

    A rental earns its total evenly from its start to its return, or to its planned return while
    it is out.  Amounts are cumulative totals rounded to cents, less those of
    the month before, so they add up exactly to the order's total.  A rental without a later end
    earns everything in the month of its start.
    """
    start, end = F.unix_micros("dt_locacao"), F.unix_micros(F.coalesce("dt_entrega", "dt_devolucao_prevista"))
    rentals = (current.where(F.col("dt_locacao").isNotNull() & F.col("vl_total").isNotNull())
               .select("cd_agencia", "vl_total", start.alias("start"),
                       F.greatest(F.coalesce(end, start), start + 1).alias("end")))
    months = F.sequence(F.trunc(F.timestamp_micros("start"), "month"),
                        F.trunc(F.timestamp_micros(F.col("end") - 1), "month"), F.expr("interval 1 month"))

    def earned(month: F.Column) -> F.Column:
        """What is earned before a month begins, in cents: whole numbers, halves rounded away from zero."""
        passed = F.least(F.greatest(F.unix_micros(month.cast("timestamp")), F.col("start")), F.col("end")) - F.col("start")
        whole = F.abs(F.col("vl_total") * 100).cast("decimal(14,0)")
        length = F.col("end") - F.col("start")
        cents = F.call_function("div", whole * 2 * passed.cast("decimal(18,0)") + length, length * 2)
        return F.signum("vl_total").cast("long") * cents

    return (rentals.withColumn("month", F.explode(months))
            .select("cd_agencia", F.year("month").alias("ano"), F.month("month").alias("mes"),
                    (earned(F.add_months("month", 1)) - earned(F.col("month"))).alias("cents"))
            .groupBy("cd_agencia", "ano", "mes")
            .agg(F.count(F.lit(1)).alias("rentals"),
                 (F.sum("cents").cast("decimal(20,0)") * F.lit("0.01").cast("decimal(2,2)"))
                 .cast("decimal(22,2)").alias("earned_revenue")))


def run_earned_revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return earned_revenue_by_month(inputs.current_orders(spark, source_dir))


#: DuckDB statement of the revenue per branch and month in which it is earned.
EARNED_REVENUE_BY_MONTH_SQL = f"""
WITH r AS (SELECT cd_agencia, vl_total, timezone('UTC', dt_locacao) AS s,
                  timezone('UTC', coalesce(dt_entrega, dt_devolucao_prevista)) AS given
           FROM ({inputs.CURRENT_ORDERS_SQL}) WHERE dt_locacao IS NOT NULL AND vl_total IS NOT NULL),
e AS (SELECT cd_agencia, vl_total, s, CASE WHEN given > s THEN given ELSE s + INTERVAL 1 microsecond END AS e FROM r),
m AS (SELECT *, unnest(generate_series(date_trunc('month', s), e - INTERVAL 1 microsecond, INTERVAL 1 month)) AS m FROM e),
p AS (SELECT *, epoch_us(e) - epoch_us(s) AS n, greatest(epoch_us(m) - epoch_us(s), 0) AS a,
             least(epoch_us(m + INTERVAL 1 month), epoch_us(e)) - epoch_us(s) AS b,
             CAST(abs(vl_total) * 100 AS HUGEINT) AS c FROM m)
SELECT cd_agencia, CAST(year(m) AS INTEGER) AS ano, CAST(month(m) AS INTEGER) AS mes, count(*) AS rentals,
       CAST(sum(sign(vl_total) * ((2 * c * b + n) // (2 * n) - (2 * c * a + n) // (2 * n))) AS DECIMAL(20,0)) * 0.01
       AS earned_revenue
FROM p GROUP BY ALL"""
