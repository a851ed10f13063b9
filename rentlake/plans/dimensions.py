"""Dimensions of the rental, revenue and vehicle-performance star schemas.

Dimensions are keyed by the source's natural codes; there are no surrogate
keys and no history.  Only the time dimension removes repeats: the others
keep one row per cleansed input row, so a repeated code multiplies the fact
rows it joins, exactly like the source's lookups.  Lookups of fixed size
(states, cities, branches, models, manufacturers, customer types) are small
enough for Spark to broadcast on its own; customers and vehicles grow with
the data and are left to the planner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.plans import inputs


def dim_time(orders: DataFrame) -> DataFrame:
    """Each distinct rental start instant with its UTC year and month."""
    return (orders.select(F.col("dt_locacao").alias("data"))
            .distinct()
            .select("data", F.year("data").alias("ano"), F.month("data").alias("mes")))


def dim_customer_typed(customers: DataFrame, types: DataFrame) -> DataFrame:
    """Customer code and name with the type's name, by a left lookup on the type code."""
    c = customers.alias("c")
    t = types.alias("t")
    return (c.join(t, F.col("c.cd_tp_cliente") == F.col("t.cd_tp_cliente"), "left")
            .select(F.col("c.cd_cliente").alias("id_cliente"),
                    F.col("c.nm_cliente").alias("nome_cliente"),
                    F.col("t.nm_tp_cliente").alias("tipo_cliente")))


def dim_customer_licence(customers: DataFrame) -> DataFrame:
    """Customer code, name, type code and driving licence."""
    return customers.select(F.col("cd_cliente").alias("id_cliente"),
                            F.col("nm_cliente").alias("nome_cliente"),
                            F.col("cd_tp_cliente").alias("tipo_cliente"),
                            F.col("nr_habilitacao").alias("numero_habilitacao"))


def dim_vehicle(vehicles: DataFrame) -> DataFrame:
    """Plate, model code, body type and fuel type of each vehicle row."""
    return vehicles.select(F.col("nr_placa").alias("id_veiculo"),
                           F.col("cd_modelo").alias("id_modelo"),
                           F.col("tp_automovel").alias("tipo_automovel"),
                           F.col("tp_combustivel").alias("tipo_combustivel"))


def dim_vehicle_maker(vehicles: DataFrame, models: DataFrame, makers: DataFrame) -> DataFrame:
    """Plate with model name and manufacturer, through two chained left lookups.

    ``vehicles`` may already carry model columns; the lookups use the model
    and manufacturer tables' own columns, so a miss nulls that level and the
    next one (``fabricante_cd`` is the manufacturer table's code).
    """
    v = vehicles.alias("v")
    m = models.alias("m")
    f = makers.alias("f")
    return (v.join(m, F.col("v.cd_modelo") == F.col("m.cd_modelo"), "left")
            .join(f, F.col("m.cd_fabricante") == F.col("f.cd_fabricante"), "left")
            .select(F.col("v.nr_placa").alias("id_veiculo"),
                    F.col("m.nm_modelo").alias("modelo"),
                    F.col("f.cd_fabricante").alias("fabricante_cd"),
                    F.col("f.nm_fabricante").alias("fabricante_nome"),
                    F.col("v.tp_automovel").alias("tipo_automovel"),
                    F.col("v.tp_combustivel").alias("tipo_combustivel")))


def _city_state(cities: DataFrame, states: DataFrame, state_code_from_city: bool) -> DataFrame:
    c = cities.alias("c")
    s = states.alias("s")
    state_code = F.col("c.cd_estado") if state_code_from_city else F.col("s.cd_estado")
    return (c.join(s, F.col("c.cd_estado") == F.col("s.cd_estado"), "left")
            .select(F.col("c.cd_cidade").alias("id_cidade"),
                    F.col("c.nm_cidade").alias("nome_cidade"),
                    state_code.alias("id_estado"),
                    F.col("s.nm_estado").alias("nome_estado"),
                    F.col("s.sigla_estado").alias("sigla_estado")))


def dim_location(cities: DataFrame, states: DataFrame) -> DataFrame:
    """Each city with its state; the city's own state code survives a miss."""
    return _city_state(cities, states, state_code_from_city=True)


def dim_location_matched(cities: DataFrame, states: DataFrame) -> DataFrame:
    """Each city with its state; the state code is null when no state matches."""
    return _city_state(cities, states, state_code_from_city=False)


def dim_branch(branches: DataFrame) -> DataFrame:
    """Branch code, name and city code."""
    return branches.select(F.col("cd_agencia").alias("id_agencia"),
                           F.col("nm_agencia").alias("nome_agencia"),
                           F.col("cd_cidade").alias("id_cidade"))


def dim_branch_geo(branches: DataFrame, locations: DataFrame) -> DataFrame:
    """Each branch with city and state attributes taken from the location side."""
    b = branches.alias("b")
    loc = locations.alias("l")
    return (b.join(loc, F.col("b.cd_cidade") == F.col("l.id_cidade"), "left")
            .select(F.col("b.cd_agencia").alias("id_agencia"),
                    F.col("b.nm_agencia").alias("nome_agencia"),
                    F.col("l.id_cidade"), F.col("l.nome_cidade"), F.col("l.id_estado"),
                    F.col("l.nome_estado"), F.col("l.sigla_estado")))


def run_dim_time(spark: SparkSession, source_dir: str) -> DataFrame:
    # Cleansing leaves start times as they are, so only that column is read.
    return dim_time(inputs.raw(spark, source_dir, "loc_pedido_locacao").select("dt_locacao"))


def run_dim_customer_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_customer_typed(inputs.cleansed(spark, source_dir, "loc_cliente"),
                              inputs.cleansed(spark, source_dir, "loc_tp_cliente"))


def run_dim_customer_licence(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_customer_licence(inputs.cleansed(spark, source_dir, "loc_cliente"))


def run_dim_vehicle(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_vehicle(inputs.cleansed_vehicles(spark, source_dir))


def run_dim_vehicle_maker(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_vehicle_maker(inputs.cleansed_vehicles(spark, source_dir),
                             inputs.cleansed(spark, source_dir, "loc_modelo"),
                             inputs.cleansed(spark, source_dir, "loc_fabricante"))


def run_dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_location(inputs.cleansed(spark, source_dir, "loc_cidade"),
                        inputs.cleansed(spark, source_dir, "loc_estado"))


def run_dim_location_matched(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_location_matched(inputs.cleansed(spark, source_dir, "loc_cidade"),
                                inputs.cleansed(spark, source_dir, "loc_estado"))


def run_dim_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_branch(inputs.cleansed(spark, source_dir, "loc_agencia"))


def run_dim_branch_geo(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_branch_geo(inputs.cleansed(spark, source_dir, "loc_agencia"),
                          run_dim_location_matched(spark, source_dir))


_C = inputs.CLEANSED_SQL

#: DuckDB statement of the time dimension.
DIM_TIME_SQL = (f"SELECT data, year(timezone('UTC', data)) AS ano, month(timezone('UTC', data)) AS mes FROM "
                f"(SELECT DISTINCT dt_locacao AS data FROM ({inputs.CLEANSED_ORDERS_SQL}))")

#: DuckDB statement of the revenue mart's customer dimension.
DIM_CUSTOMER_TYPED_SQL = (
    f"SELECT c.cd_cliente AS id_cliente, c.nm_cliente AS nome_cliente, t.nm_tp_cliente AS tipo_cliente "
    f"FROM ({_C['loc_cliente']}) c LEFT JOIN ({_C['loc_tp_cliente']}) t ON c.cd_tp_cliente = t.cd_tp_cliente")

#: DuckDB statement of the rental mart's customer dimension.
DIM_CUSTOMER_LICENCE_SQL = (
    f"SELECT cd_cliente AS id_cliente, nm_cliente AS nome_cliente, cd_tp_cliente AS tipo_cliente, "
    f"nr_habilitacao AS numero_habilitacao FROM ({_C['loc_cliente']})")

#: DuckDB statement of the shared vehicle dimension.
DIM_VEHICLE_SQL = (
    f"SELECT nr_placa AS id_veiculo, cd_modelo AS id_modelo, tp_automovel AS tipo_automovel, "
    f"tp_combustivel AS tipo_combustivel FROM ({inputs.CLEANSED_VEHICLES_SQL})")

#: DuckDB statement of the performance mart's vehicle dimension.
DIM_VEHICLE_MAKER_SQL = (
    f"SELECT v.nr_placa AS id_veiculo, m.nm_modelo AS modelo, f.cd_fabricante AS fabricante_cd, "
    f"f.nm_fabricante AS fabricante_nome, v.tp_automovel AS tipo_automovel, "
    f"v.tp_combustivel AS tipo_combustivel FROM ({inputs.CLEANSED_VEHICLES_SQL}) v "
    f"LEFT JOIN ({_C['loc_modelo']}) m ON v.cd_modelo = m.cd_modelo "
    f"LEFT JOIN ({_C['loc_fabricante']}) f ON m.cd_fabricante = f.cd_fabricante")

_LOCATION = ("SELECT c.cd_cidade AS id_cidade, c.nm_cidade AS nome_cidade, {state} AS id_estado, "
             "s.nm_estado AS nome_estado, s.sigla_estado FROM ({cities}) c LEFT JOIN ({states}) s "
             "ON c.cd_estado = s.cd_estado")

#: DuckDB statement of the rental mart's location dimension.
DIM_LOCATION_SQL = _LOCATION.format(state="c.cd_estado", cities=_C["loc_cidade"], states=_C["loc_estado"])

#: DuckDB statement of the performance mart's location dimension.
DIM_LOCATION_MATCHED_SQL = _LOCATION.format(state="s.cd_estado", cities=_C["loc_cidade"],
                                            states=_C["loc_estado"])

#: DuckDB statement of the rental mart's branch dimension.
DIM_BRANCH_SQL = (f"SELECT cd_agencia AS id_agencia, nm_agencia AS nome_agencia, cd_cidade AS id_cidade "
                  f"FROM ({_C['loc_agencia']})")

#: DuckDB statement of the performance mart's branch dimension.
DIM_BRANCH_GEO_SQL = (
    f"SELECT b.cd_agencia AS id_agencia, b.nm_agencia AS nome_agencia, l.id_cidade, l.nome_cidade, "
    f"l.id_estado, l.nome_estado, l.sigla_estado FROM ({_C['loc_agencia']}) b "
    f"LEFT JOIN ({DIM_LOCATION_MATCHED_SQL}) l ON b.cd_cidade = l.id_cidade")
