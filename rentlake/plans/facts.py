"""Facts of the rental, revenue and vehicle-performance star schemas.

The published marts link an order to a vehicle by comparing the order
number with the licence plate read as a whole number (``ORDER_NUMBER``
key), which existing reports depend on; only plates that are integer text
can match, and other plates never match and raise no error.  The ``*_by_item`` facts use the vehicles that
were actually rented, through the rental items.

Money is summed as decimal; means are the double of that sum over the count
of non-null amounts, so they are exact and match SQL engines that average
in double.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.functions.columns import money_ratio, whole_number
from rentlake.plans import dimensions, inputs

#: Default vehicle link: order number equals the plate read as a whole number.
ORDER_NUMBER = "nr_pedido"


def _vehicle_condition(orders_alias: str, vehicle_plate: Column, vehicle_key: str) -> Column:
    if vehicle_key == ORDER_NUMBER:
        return F.col(f"{orders_alias}.nr_pedido") == whole_number(vehicle_plate)
    return F.col(f"{orders_alias}.{vehicle_key}") == vehicle_plate


def fact_rental(orders: DataFrame, customers: DataFrame, vehicles: DataFrame,
                branches: DataFrame, locations: DataFrame,
                vehicle_key: str = ORDER_NUMBER) -> DataFrame:
    """One row per order with a known customer, vehicle and branch; location optional.

    Inputs are the cleansed orders and the dimensions ``dim_customer_licence``,
    ``dim_vehicle``, ``dim_branch`` and ``dim_location``.  The vehicle join
    goes first because it is the most selective.
    """
    o = orders.alias("o")
    v = vehicles.alias("v")
    c = customers.alias("c")
    b = branches.alias("b")
    loc = locations.alias("l")
    joined = (o.join(v, _vehicle_condition("o", F.col("v.id_veiculo"), vehicle_key), "inner")
              .join(c, F.col("o.cd_cliente") == F.col("c.id_cliente"), "inner")
              .join(b, F.col("o.cd_agencia") == F.col("b.id_agencia"), "inner")
              .join(loc, F.col("b.id_cidade") == F.col("l.id_cidade"), "left"))
    return joined.select(
        F.col("o.nr_pedido").alias("id_locacao"),
        F.col("o.dt_locacao").alias("data_locacao"),
        F.col("o.dt_entrega").alias("data_entrega"),
        F.col("o.qt_dias").alias("quantidade_dias"),
        F.col("o.vl_total").alias("valor_total"),
        F.col("o.status").alias("status_locacao"),
        F.col("c.id_cliente"), F.col("v.id_veiculo"), F.col("b.id_agencia"),
        F.col("l.id_cidade"), F.col("l.nome_cidade"), F.col("l.nome_estado"),
        F.col("l.sigla_estado"))


def revenue_measures(joined: DataFrame, customer: str, vehicle: str) -> DataFrame:
    """Order value and rental days per (customer, vehicle) of joined order rows."""
    return (joined.groupBy(F.col(customer).alias("id_cliente"), F.col(vehicle).alias("id_veiculo"))
            .agg(F.sum("vl_total").alias("receita_total"),
                 F.sum("qt_dias").alias("dias_totais")))


def fact_revenue(orders: DataFrame, customers: DataFrame, vehicles: DataFrame,
                 vehicle_key: str = ORDER_NUMBER) -> DataFrame:
    """Total order value and rental days per known customer and vehicle.

    Inputs: cleansed orders, ``dim_customer_typed`` and ``dim_vehicle``.
    """
    o = orders.select("nr_pedido", "cd_cliente", "vl_total", "qt_dias",
                      *([] if vehicle_key == ORDER_NUMBER else [vehicle_key])).alias("o")
    v = vehicles.select("id_veiculo").alias("v")
    c = customers.select("id_cliente").alias("c")
    joined = (o.join(v, _vehicle_condition("o", F.col("v.id_veiculo"), vehicle_key), "inner")
              .join(c, F.col("o.cd_cliente") == F.col("c.id_cliente"), "inner"))
    return revenue_measures(joined, "c.id_cliente", "v.id_veiculo")


def fact_revenue_by_item(orders: DataFrame, items: DataFrame, customers: DataFrame,
                         vehicles: DataFrame) -> DataFrame:
    """As :func:`fact_revenue`, linking each order to the vehicles of its items.

    An order with several items counts once per item, each with the whole
    order's value and days.
    """
    o = orders.select("nr_pedido", "cd_cliente", "vl_total", "qt_dias").alias("o")
    i = items.select("nr_pedido", "nr_placa").alias("i")
    v = vehicles.select("id_veiculo").alias("v")
    c = customers.select("id_cliente").alias("c")
    # Customers come before vehicles: the exchange by plate after that join lets
    # Spark split the partition of a customer with very many orders.
    joined = (o.join(i, F.col("o.nr_pedido") == F.col("i.nr_pedido"), "inner")
              .join(c, F.col("o.cd_cliente") == F.col("c.id_cliente"), "inner")
              .join(v, F.col("i.nr_placa") == F.col("v.id_veiculo"), "inner"))
    return revenue_measures(joined, "c.id_cliente", "v.id_veiculo")


def performance_measures(joined: DataFrame, branches_geo: DataFrame) -> DataFrame:
    """Rentals, days, revenue and mean revenue per (plate, pick-up branch).

    Aggregates first, then attaches the branch's location, so the lookup
    joins one row per group rather than one per order.
    """
    grouped = (joined.groupBy(F.col("v.nr_placa").alias("__plate"),
                              F.col("o.cd_agencia").alias("__branch"))
               .agg(F.count(F.lit(1)).alias("quantidade_locacoes"),
                    F.sum("o.qt_dias").alias("total_dias_locados"),
                    F.sum("o.vl_total").alias("total_receita"),
                    F.count("o.vl_total").alias("__amounts"))
               .withColumn("media_receita_por_locacao",
                           money_ratio(F.col("total_receita"), F.col("__amounts"))))
    g = grouped.alias("g")
    b = branches_geo.alias("b")
    return (g.join(b, F.col("g.__branch") == F.col("b.id_agencia"), "left")
            .select(F.col("g.__plate").alias("id_veiculo"), F.col("b.id_agencia"),
                    F.col("g.quantidade_locacoes"), F.col("g.total_dias_locados"),
                    F.col("g.total_receita"), F.col("g.media_receita_por_locacao"),
                    F.col("b.id_cidade"), F.col("b.nome_cidade"), F.col("b.id_estado"),
                    F.col("b.nome_estado"), F.col("b.sigla_estado")))


def fact_vehicle_performance(orders: DataFrame, vehicles: DataFrame, branches_geo: DataFrame,
                             vehicle_key: str = ORDER_NUMBER) -> DataFrame:
    """Rentals, rented days, revenue and mean revenue per vehicle and pick-up branch.

    Inputs: cleansed orders, cleansed vehicles and ``dim_branch_geo``.  Orders
    at unknown branches are kept with null branch attributes.
    """
    o = orders.select("nr_pedido", "cd_agencia", "vl_total", "qt_dias",
                      *([] if vehicle_key == ORDER_NUMBER else [vehicle_key])).alias("o")
    v = vehicles.select("nr_placa").alias("v")
    joined = o.join(v, _vehicle_condition("o", F.col("v.nr_placa"), vehicle_key), "inner")
    return performance_measures(joined, branches_geo)


def fact_vehicle_performance_by_item(orders: DataFrame, items: DataFrame, vehicles: DataFrame,
                                     branches_geo: DataFrame) -> DataFrame:
    """As :func:`fact_vehicle_performance`, linking orders to the vehicles of their items."""
    o = orders.select("nr_pedido", "cd_agencia", "vl_total", "qt_dias").alias("o")
    i = items.select("nr_pedido", "nr_placa").alias("i")
    v = vehicles.select("nr_placa").alias("v")
    joined = (o.join(i, F.col("o.nr_pedido") == F.col("i.nr_pedido"), "inner")
              .join(v, F.col("i.nr_placa") == F.col("v.nr_placa"), "inner"))
    return performance_measures(joined, branches_geo)


def run_fact_rental(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact_rental(inputs.cleansed_orders(spark, source_dir),
                       dimensions.run_dim_customer_licence(spark, source_dir),
                       dimensions.run_dim_vehicle(spark, source_dir),
                       dimensions.run_dim_branch(spark, source_dir),
                       dimensions.run_dim_location(spark, source_dir))


def run_fact_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact_revenue(inputs.cleansed_orders(spark, source_dir),
                        dimensions.run_dim_customer_typed(spark, source_dir),
                        dimensions.run_dim_vehicle(spark, source_dir))


def run_fact_revenue_by_item(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact_revenue_by_item(inputs.cleansed_orders(spark, source_dir),
                                inputs.distinct_items(spark, source_dir),
                                dimensions.run_dim_customer_typed(spark, source_dir),
                                dimensions.run_dim_vehicle(spark, source_dir))


def run_fact_vehicle_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact_vehicle_performance(inputs.cleansed_orders(spark, source_dir),
                                    inputs.cleansed_vehicles(spark, source_dir),
                                    dimensions.run_dim_branch_geo(spark, source_dir))


def run_fact_vehicle_performance_by_item(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact_vehicle_performance_by_item(inputs.cleansed_orders(spark, source_dir),
                                            inputs.distinct_items(spark, source_dir),
                                            inputs.cleansed_vehicles(spark, source_dir),
                                            dimensions.run_dim_branch_geo(spark, source_dir))


_C = inputs.CLEANSED_SQL
_PLATE_NUMBER = "TRY_CAST(v.id_veiculo AS BIGINT)"

#: DuckDB statement of the rental fact (default vehicle link).
FACT_RENTAL_SQL = (
    f"SELECT o.nr_pedido AS id_locacao, o.dt_locacao AS data_locacao, o.dt_entrega AS data_entrega, "
    f"o.qt_dias AS quantidade_dias, o.vl_total AS valor_total, o.status AS status_locacao, "
    f"c.id_cliente, v.id_veiculo, b.id_agencia, l.id_cidade, l.nome_cidade, l.nome_estado, l.sigla_estado "
    f"FROM ({inputs.CLEANSED_ORDERS_SQL}) o "
    f"JOIN ({dimensions.DIM_CUSTOMER_LICENCE_SQL}) c ON o.cd_cliente = c.id_cliente "
    f"JOIN ({dimensions.DIM_VEHICLE_SQL}) v ON o.nr_pedido = {_PLATE_NUMBER} "
    f"JOIN ({dimensions.DIM_BRANCH_SQL}) b ON o.cd_agencia = b.id_agencia "
    f"LEFT JOIN ({dimensions.DIM_LOCATION_SQL}) l ON b.id_cidade = l.id_cidade")

#: DuckDB statement of the revenue fact (default vehicle link).
FACT_REVENUE_SQL = (
    f"SELECT c.id_cliente, v.id_veiculo, sum(o.vl_total) AS receita_total, sum(o.qt_dias) AS dias_totais "
    f"FROM ({inputs.CLEANSED_ORDERS_SQL}) o "
    f"JOIN ({dimensions.DIM_CUSTOMER_TYPED_SQL}) c ON o.cd_cliente = c.id_cliente "
    f"JOIN ({dimensions.DIM_VEHICLE_SQL}) v ON o.nr_pedido = {_PLATE_NUMBER} "
    f"GROUP BY c.id_cliente, v.id_veiculo")

#: DuckDB statement of the revenue fact linked through rental items.
FACT_REVENUE_BY_ITEM_SQL = (
    f"SELECT c.id_cliente, v.id_veiculo, sum(o.vl_total) AS receita_total, sum(o.qt_dias) AS dias_totais "
    f"FROM ({inputs.CLEANSED_ORDERS_SQL}) o "
    f"JOIN ({_C['loc_item_locacao']}) i ON o.nr_pedido = i.nr_pedido "
    f"JOIN ({dimensions.DIM_VEHICLE_SQL}) v ON i.nr_placa = v.id_veiculo "
    f"JOIN ({dimensions.DIM_CUSTOMER_TYPED_SQL}) c ON o.cd_cliente = c.id_cliente "
    f"GROUP BY c.id_cliente, v.id_veiculo")

_PERFORMANCE = (
    "SELECT g.plate AS id_veiculo, b.id_agencia, g.quantidade_locacoes, g.total_dias_locados, "
    "g.total_receita, CAST(g.total_receita AS DOUBLE) / nullif(g.amounts, 0) AS media_receita_por_locacao, "
    "b.id_cidade, b.nome_cidade, b.id_estado, b.nome_estado, b.sigla_estado FROM ("
    "SELECT v.nr_placa AS plate, o.cd_agencia AS branch, count(*) AS quantidade_locacoes, "
    "sum(o.qt_dias) AS total_dias_locados, sum(o.vl_total) AS total_receita, count(o.vl_total) AS amounts "
    "FROM ({orders}) o {link} GROUP BY v.nr_placa, o.cd_agencia) g "
    "LEFT JOIN ({branches}) b ON g.branch = b.id_agencia")

#: DuckDB statement of the vehicle-performance fact (default vehicle link).
FACT_VEHICLE_PERFORMANCE_SQL = _PERFORMANCE.format(
    orders=inputs.CLEANSED_ORDERS_SQL, branches=dimensions.DIM_BRANCH_GEO_SQL,
    link=f"JOIN ({inputs.CLEANSED_VEHICLES_SQL}) v ON o.nr_pedido = TRY_CAST(v.nr_placa AS BIGINT)")

#: DuckDB statement of the vehicle-performance fact linked through rental items.
FACT_VEHICLE_PERFORMANCE_BY_ITEM_SQL = _PERFORMANCE.format(
    orders=inputs.CLEANSED_ORDERS_SQL, branches=dimensions.DIM_BRANCH_GEO_SQL,
    link=(f"JOIN ({_C['loc_item_locacao']}) i ON o.nr_pedido = i.nr_pedido "
          f"JOIN ({inputs.CLEANSED_VEHICLES_SQL}) v ON i.nr_placa = v.nr_placa"))
