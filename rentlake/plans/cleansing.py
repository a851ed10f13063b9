"""The cleansed tables of the organization layer, as queries over a raw export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentlake.plans import inputs

#: DuckDB statement of the generic rules applied to the customer table.
CLEAN_CUSTOMERS_SQL = inputs.CLEANSED_SQL["loc_cliente"]

#: DuckDB statement of the cleansed orders with rental length columns.
CLEAN_ORDERS_SQL = inputs.CLEANSED_ORDERS_SQL

#: DuckDB statement of the cleansed fleet with model attributes.
CLEAN_VEHICLES_SQL = inputs.CLEANSED_VEHICLES_SQL


def run_clean_table(spark: SparkSession, source_dir: str, table: str = "loc_cliente") -> DataFrame:
    """Any raw table after the generic rules; by default the customers."""
    return inputs.cleansed(spark, source_dir, table)


def run_clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct order version, cleansed, with rental days and days times the total."""
    return inputs.cleansed_orders(spark, source_dir)


def run_clean_vehicles(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleansed fleet with each vehicle's model name and manufacturer code attached."""
    return inputs.cleansed_vehicles(spark, source_dir)
