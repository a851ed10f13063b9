"""The four example extracts of the query layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.plans import inputs


def customers_per_type(cleansed: DataFrame, column: str = "cd_tp_cliente") -> DataFrame:
    """Rows per value of ``column`` (null is a group): ``column``, ``total_clientes``."""
    return cleansed.groupBy(column).agg(F.count(F.lit(1)).alias("total_clientes"))


def customer_rental_items(customers: DataFrame, items: DataFrame,
                          item_key: str = "nr_pedido") -> DataFrame:
    """Customers paired with the items whose ``item_key`` equals the customer code.

    The default links a customer code to an item's order number, as the
    published example extract always has; it matches only where the numbers
    happen to coincide.  Pass another item column to link differently.
    """
    c = customers.alias("c")
    i = items.alias("i")
    return (c.join(i, F.col("c.cd_cliente") == F.col(f"i.{item_key}"), "inner")
            .select(F.col("c.cd_cliente"), F.col("c.nm_cliente"), F.col("c.cd_tp_cliente"),
                    F.col("i.vl_diaria"), F.col("i.nr_pedido")))


def active_orders(orders: DataFrame) -> DataFrame:
    """Cleansed orders whose decoded status is ``Ativo``."""
    return orders.where(F.col("status") == F.lit("Ativo"))


def order_totals(orders: DataFrame) -> DataFrame:
    """Orders with ``total_calculado`` = rental days times the order total."""
    return orders.withColumn("total_calculado",
                             F.col("qt_dias") * F.col("vl_total").cast("double"))


def run_customers_per_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers_per_type(inputs.cleansed(spark, source_dir, "loc_cliente"))


def run_customer_rental_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_rental_items(inputs.cleansed(spark, source_dir, "loc_cliente"),
                                 inputs.cleansed(spark, source_dir, "loc_item_locacao"))


def run_active_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return active_orders(inputs.cleansed_orders(spark, source_dir))


def run_order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_totals(inputs.cleansed_orders(spark, source_dir))


_C = inputs.CLEANSED_SQL

#: DuckDB statement of cleansed customer rows per type code.
CUSTOMERS_PER_TYPE_SQL = (f"SELECT cd_tp_cliente, count(*) AS total_clientes "
                          f"FROM ({_C['loc_cliente']}) GROUP BY cd_tp_cliente")

#: DuckDB statement of customers paired with items whose order number equals the customer code.
CUSTOMER_RENTAL_ITEMS_SQL = (
    f"SELECT c.cd_cliente, c.nm_cliente, c.cd_tp_cliente, i.vl_diaria, i.nr_pedido "
    f"FROM ({_C['loc_cliente']}) c JOIN ({_C['loc_item_locacao']}) i ON c.cd_cliente = i.nr_pedido")

#: DuckDB statement of the cleansed orders with status Ativo.
ACTIVE_ORDERS_SQL = f"SELECT * FROM ({inputs.CLEANSED_ORDERS_SQL}) WHERE status = 'Ativo'"

#: DuckDB statement of all cleansed orders with days times total.
ORDER_TOTALS_SQL = (f"SELECT *, qt_dias * CAST(vl_total AS DOUBLE) AS total_calculado "
                    f"FROM ({inputs.CLEANSED_ORDERS_SQL})")
