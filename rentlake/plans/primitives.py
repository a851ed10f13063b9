"""Queries covering the building blocks the lake jobs are made of.

Each is plain Spark over the given tables: scans and overwrites, renames,
key-dropping joins, repeat removal, per-table row counts and the column
rules of the cleansing step, one at a time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.functions.columns import decode_status, duration_days, normalize_text
from rentlake.operators.cleanse import (clean_table, is_date_named, is_status, is_string,
                                        map_matching_columns, to_date_rule)
from rentlake.plans import inputs
from rentlake.session import new_work_dir
from rentlake.sources.lake import ORGANIZATION, overwrite_table, table_path
from rentlake.sources.schemas import DECLARED_COLUMNS, SOURCE_TABLES


def run_parquet_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw orders, read whole by path."""
    return inputs.raw(spark, source_dir, "loc_pedido_locacao")


def run_parquet_overwrite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed customers written twice to one lake path; the second write replaces the first."""
    path = table_path(new_work_dir(spark, "lake"), ORGANIZATION, "loc_cliente")
    overwrite_table(inputs.raw(spark, source_dir, "loc_cliente"), path)
    overwrite_table(inputs.cleansed(spark, source_dir, "loc_cliente"), path)
    return spark.read.parquet(path)


def run_rename_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicle and model columns renamed before a join; names resolve case-insensitively."""
    vehicles = inputs.cleansed(spark, source_dir, "loc_veiculo").withColumnsRenamed(
        {"cd_Modelo": "veiculo_cd_modelo", "absent_column": "ignored"})
    models = inputs.cleansed(spark, source_dir, "loc_modelo").withColumnsRenamed(
        {"cd_modelo": "modelo_cd_modelo", "nm_modelo": "modelo_nome"})
    return (vehicles.join(models, vehicles["veiculo_cd_modelo"] == models["modelo_cd_modelo"], "left")
            .select("nr_placa", "veiculo_cd_modelo", "modelo_cd_modelo", "modelo_nome"))


def run_drop_join_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicles left-joined to models on their shared key, keeping one copy of it."""
    vehicles = inputs.cleansed(spark, source_dir, "loc_veiculo")
    models = inputs.cleansed(spark, source_dir, "loc_modelo").withColumnRenamed("cd_fabricante", "modelo_cd_fabricante")
    return vehicles.join(models, ["cd_modelo"], "left")


def run_map_matching_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw customers with every string column normalised in one projection."""
    return map_matching_columns(inputs.raw(spark, source_dir, "loc_cliente"), is_string,
                                lambda c, f: normalize_text(c))


def run_dedup_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw customers with rows equal in every column kept once."""
    return inputs.raw(spark, source_dir, "loc_cliente").dropDuplicates()


def run_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per cleansed source table: ``(table_name, row_count)``."""
    parts = [clean_table(inputs.raw(spark, source_dir, t)).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t).alias("table_name"), "row_count") for t in SOURCE_TABLES]
    return reduce(DataFrame.unionByName, parts)


def run_normalize_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw branches with names lower-cased and stripped of outer spaces."""
    return map_matching_columns(inputs.raw(spark, source_dir, "loc_agencia"), is_string,
                                lambda c, f: normalize_text(c))


def run_parse_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw customers with every date-named column turned into a date."""
    return map_matching_columns(inputs.raw(spark, source_dir, "loc_cliente"), is_date_named, to_date_rule)


def run_decode_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw orders with the status code decoded."""
    return map_matching_columns(inputs.raw(spark, source_dir, "loc_pedido_locacao"), is_status,
                                lambda c, f: decode_status(c))


def run_duration_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw order's rental length in days, from start to return."""
    raw = inputs.raw(spark, source_dir, "loc_pedido_locacao")
    return raw.select("nr_pedido", "dt_locacao", "dt_entrega",
                      duration_days(F.col("dt_locacao"), F.col("dt_entrega")).alias("qt_dias"))


#: DuckDB statement of the rows of each cleansed source table.
ROW_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM ({inputs.CLEANSED_SQL[t]})) AS row_count"
    for t in SOURCE_TABLES)


def _normalised_sql(table: str, rule) -> str:
    cols = []
    for name, dtype in DECLARED_COLUMNS[table]:
        cols.append(f"{rule(name, dtype)} AS {name}")
    return f"SELECT {', '.join(cols)} FROM {table}"


#: DuckDB statement of the raw orders.
PARQUET_SCAN_SQL = "SELECT * FROM loc_pedido_locacao"

#: DuckDB statement of the table left at the overwritten path: the cleansed customers.
PARQUET_OVERWRITE_SQL = inputs.CLEANSED_SQL["loc_cliente"]

#: DuckDB statement of raw customers without exact repeats.
DEDUP_ROWS_SQL = "SELECT DISTINCT * FROM loc_cliente"

#: DuckDB statement of raw customers with every text column normalised.
MAP_MATCHING_COLUMNS_SQL = _normalised_sql(
    "loc_cliente", lambda n, t: f"trim(lower({n}), ' ')" if t == "string" else n)

#: DuckDB statement of raw branches with every text column normalised.
NORMALIZE_STRINGS_SQL = _normalised_sql(
    "loc_agencia", lambda n, t: f"trim(lower({n}), ' ')" if t == "string" else n)

#: DuckDB statement of raw orders with the status decoded.
DECODE_STATUS_SQL = _normalised_sql(
    "loc_pedido_locacao",
    lambda n, t: (f"CASE lower(trim({n}, ' ')) WHEN 'a' THEN 'Ativo' WHEN 'i' THEN 'Inativo' "
                  f"ELSE 'Desconhecido' END") if n == "status" else n)

#: DuckDB statement of each raw order's rental length in days.
DURATION_DAYS_SQL = ("SELECT nr_pedido, dt_locacao, dt_entrega, "
                     "(floor(epoch(dt_entrega)) - floor(epoch(dt_locacao))) / 86400.0 AS qt_dias "
                     "FROM loc_pedido_locacao")

#: DuckDB statement of raw customers with the date rule applied to date-named columns.
PARSE_DATES_SQL = _normalised_sql(
    "loc_cliente",
    lambda n, t: ((f"CASE WHEN regexp_full_match({n}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                   f"THEN CAST(try_strptime({n}, '%Y-%m-%d') AS DATE) END") if t == "string"
                  else f"CAST({n} AS DATE)") if "data" in n.lower() else n)

#: DuckDB statement of the renamed vehicle and model columns after their join.
RENAME_COLUMNS_SQL = (
    f"SELECT v.nr_placa, v.cd_modelo AS veiculo_cd_modelo, m.cd_modelo AS modelo_cd_modelo, "
    f"m.nm_modelo AS modelo_nome FROM ({inputs.CLEANSED_SQL['loc_veiculo']}) v "
    f"LEFT JOIN ({inputs.CLEANSED_SQL['loc_modelo']}) m ON v.cd_modelo = m.cd_modelo")

#: DuckDB statement of vehicles joined to models on their shared key, one copy kept.
DROP_JOIN_KEY_SQL = (
    f"SELECT v.cd_modelo, v.nr_placa, v.tp_automovel, v.tp_combustivel, v.nr_ano_fabricacao, v.cd_agencia, "
    f"v.km_atual, v.status, v.data_aquisicao, m.nm_modelo, m.cd_fabricante AS modelo_cd_fabricante "
    f"FROM ({inputs.CLEANSED_SQL['loc_veiculo']}) v "
    f"LEFT JOIN ({inputs.CLEANSED_SQL['loc_modelo']}) m ON v.cd_modelo = m.cd_modelo")
