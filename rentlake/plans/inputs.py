"""Inputs of the query plans, derived from a raw export folder.

``source_dir`` holds one ``<table>.parquet`` per source table, as the
ingestion layer lands them.  Cleansed and current views are derived lazily,
so every query reads only the columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentlake.operators.cleanse import (clean_orders, clean_table, clean_vehicles,
                                        cleanse_columns, with_rental_length)
from rentlake.operators.versions import latest_versions
from rentlake.session import use_utc
from rentlake.sources.lake import read_exported_table
from rentlake.sources.schemas import DECLARED_COLUMNS as _DECLARED


def raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """A raw source table of the export."""
    use_utc(spark)
    return read_exported_table(spark, source_dir, table)


def cleansed(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """A source table after the generic cleansing rules."""
    return clean_table(raw(spark, source_dir, table))


def cleansed_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct order version, cleansed, with rental length columns."""
    return clean_orders(raw(spark, source_dir, "loc_pedido_locacao"))


def cleansed_vehicles(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleansed fleet with model attributes attached."""
    return clean_vehicles(raw(spark, source_dir, "loc_veiculo"),
                          raw(spark, source_dir, "loc_modelo"))


def current_orders_from_raw(raw_orders: DataFrame) -> DataFrame:
    """The current version of each order, cleansed, with rental length columns.

    The latest version is unique per order, so the repeat removal of the
    generic rules has nothing to do and is skipped.
    """
    return with_rental_length(cleanse_columns(latest_versions(raw_orders)))


def current_orders(spark: SparkSession, source_dir: str, remarks: bool = False) -> DataFrame:
    """One cleansed row per order: its current version.

    The long remarks column comes only on demand.  It is the last column that
    breaks ties between versions, so the others do not depend on it.
    """
    orders = raw(spark, source_dir, "loc_pedido_locacao")
    return current_orders_from_raw(orders if remarks else orders.drop("ds_observacao"))


def distinct_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rental items after the generic cleansing rules (exact repeats removed)."""
    return cleansed(spark, source_dir, "loc_item_locacao")


# ---------------------------------------------------------------------------
# The same inputs stated in DuckDB SQL over the raw tables (one view per
# source table, named like it).  They state what the cleansing rules return,
# for checking the Spark plans against an independent engine.

_ISO_DATE_SQL = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _cleansed_columns_sql(table: str) -> str:
    cols = []
    for name, dtype in _DECLARED[table]:
        expr = name
        if dtype == "string":
            expr = f"trim(lower({expr}), ' ')"
        if "data" in name.lower() and dtype in ("string", "date", "timestamp"):
            if dtype == "string":
                expr = (f"CASE WHEN regexp_full_match({expr}, '{_ISO_DATE_SQL}') "
                        f"THEN CAST(try_strptime({expr}, '%Y-%m-%d') AS DATE) END")
            else:
                expr = (f"CAST({expr} AS DATE)" if dtype == "date"
                        else f"CAST(timezone('UTC', {expr}) AS DATE)")
        if name.lower() == "status":
            expr = f"CASE {expr} WHEN 'a' THEN 'Ativo' WHEN 'i' THEN 'Inativo' ELSE 'Desconhecido' END"
        cols.append(f"{expr} AS {name}")
    return ", ".join(cols)


def _cleansed_sql(table: str) -> str:
    return f"SELECT {_cleansed_columns_sql(table)} FROM (SELECT DISTINCT * FROM {table})"


_LENGTH_SQL = ("(floor(epoch(dt_entrega)) - floor(epoch(dt_locacao))) / 86400.0")

#: Each source table after the generic cleansing rules.
CLEANSED_SQL = {t: _cleansed_sql(t) for t in _DECLARED}

#: Every distinct order version, cleansed, with rental length and its product with the total.
CLEANSED_ORDERS_SQL = (f"SELECT *, {_LENGTH_SQL} AS qt_dias, "
                       f"{_LENGTH_SQL} * CAST(vl_total AS DOUBLE) AS valor_total_calculado "
                       f"FROM ({CLEANSED_SQL['loc_pedido_locacao']})")

_ORDER_VERSION_SQL = ", ".join(
    f"{c} DESC NULLS LAST" for c, _ in _DECLARED["loc_pedido_locacao"]
    if c not in ("nr_pedido", "dt_atualizacao"))

#: The current (latest) raw version of each order.
LATEST_ORDERS_SQL = (
    "SELECT * EXCLUDE (__rank) FROM (SELECT *, row_number() OVER (PARTITION BY nr_pedido "
    f"ORDER BY dt_atualizacao DESC, {_ORDER_VERSION_SQL}) AS __rank FROM loc_pedido_locacao) "
    "WHERE __rank = 1")

#: Current orders: the latest version of each order, cleansed, with rental length columns.
CURRENT_ORDERS_SQL = (
    f"SELECT *, {_LENGTH_SQL} AS qt_dias, {_LENGTH_SQL} * CAST(vl_total AS DOUBLE) AS valor_total_calculado "
    f"FROM (SELECT {_cleansed_columns_sql('loc_pedido_locacao')} FROM ({LATEST_ORDERS_SQL}))")

#: Cleansed vehicles with their cleansed models' name and manufacturer.
CLEANSED_VEHICLES_SQL = (
    f"SELECT v.*, m.nm_modelo, m.cd_fabricante FROM ({CLEANSED_SQL['loc_veiculo']}) v "
    f"LEFT JOIN ({CLEANSED_SQL['loc_modelo']}) m ON v.cd_modelo = m.cd_modelo")
