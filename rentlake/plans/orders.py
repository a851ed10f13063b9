"""Order versions, the current-orders table, lateness and order checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlake.functions.columns import SECONDS_PER_DAY, SECONDS_PER_HOUR, seconds_between
from rentlake.operators.versions import latest_versions, version_history
from rentlake.plans import inputs
from rentlake.session import new_work_dir
from rentlake.sources.lake import ORGANIZATION, overwrite_table, table_path

CURRENT_ORDERS_TABLE = "loc_pedido_locacao_atual"


def orders_latest_version(raw_orders: DataFrame) -> DataFrame:
    """One raw row per order number: its most recently updated version."""
    return latest_versions(raw_orders, "nr_pedido", "dt_atualizacao")


def order_status_history(raw_orders: DataFrame) -> DataFrame:
    """Each distinct version of an order with the interval during which it was current."""
    h = version_history(raw_orders, "nr_pedido", "dt_atualizacao")
    return h.select("nr_pedido", "version",
                    F.upper(F.trim(F.col("status"))).alias("status"),
                    "dt_entrega", "vl_total", "valid_from", "valid_to", "is_current")


def publish_current_orders(spark: SparkSession, raw_orders: DataFrame, lake_root: str) -> DataFrame:
    """Write the cleansed current orders to ``organization/loc_pedido_locacao_atual``.

    Returns the written table, read back.
    """
    path = table_path(lake_root, ORGANIZATION, CURRENT_ORDERS_TABLE)
    overwrite_table(inputs.current_orders_from_raw(raw_orders), path)
    return spark.read.parquet(path)


def is_late():
    """Returned after the planned time (both instants known)."""
    return (F.col("dt_entrega").isNotNull() & F.col("dt_devolucao_prevista").isNotNull()
            & (F.col("dt_entrega") > F.col("dt_devolucao_prevista")))


def late_returns(current: DataFrame) -> DataFrame:
    """Current orders returned after the planned return time, with the delay in hours."""
    return (current.where(is_late())
            .select("nr_pedido", "cd_cliente", "cd_agencia", "dt_devolucao_prevista", "dt_entrega",
                    (seconds_between(F.col("dt_devolucao_prevista"), F.col("dt_entrega"))
                     / F.lit(float(SECONDS_PER_HOUR))).alias("hours_late")))


#: Default instant at which open rentals are judged overdue.
DEFAULT_AS_OF = "2025-01-01 00:00:00"


def open_overdue_rentals(current: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rentals still open after their planned return as of ``as_of`` (UTC), with days overdue."""
    at = F.to_timestamp(F.lit(as_of))
    return (current.where((F.col("status") == "Ativo") & F.col("dt_entrega").isNull()
                          & F.col("dt_devolucao_prevista").isNotNull()
                          & (F.col("dt_devolucao_prevista") < at))
            .select("nr_pedido", "cd_cliente", "cd_agencia", "dt_devolucao_prevista",
                    (seconds_between(F.col("dt_devolucao_prevista"), at)
                     / F.lit(float(SECONDS_PER_DAY))).alias("days_overdue")))


#: Rental length buckets: (label, lower bound included, upper bound excluded).
DURATION_BUCKETS = [("negative", None, 0.0), ("0-1", 0.0, 1.0), ("1-2", 1.0, 2.0),
                    ("2-3", 2.0, 3.0), ("3-7", 3.0, 7.0), ("7-14", 7.0, 14.0),
                    ("14-30", 14.0, 30.0), ("30+", 30.0, None)]


def rental_duration_histogram(spark: SparkSession, current: DataFrame) -> DataFrame:
    """Current orders per rental-length bucket, with every bucket present, and shares."""
    d = F.col("qt_dias")
    bucket = F.when(d.isNull(), F.lit("unknown"))
    for label, low, high in DURATION_BUCKETS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (d >= F.lit(low))
        if high is not None:
            cond = cond & (d < F.lit(high))
        bucket = bucket.when(cond, F.lit(label))
    counts = current.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("orders"))
    labels = [b[0] for b in DURATION_BUCKETS] + ["unknown"]
    all_buckets = spark.createDataFrame([(b, i) for i, b in enumerate(labels)],
                                        "bucket string, position int")
    full = (all_buckets.join(counts, "bucket", "left")
            .select("bucket", "position", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders")))
    # Nine rows: a window over all of them is a single tiny task.
    return (full.withColumn("share", F.try_divide(F.col("orders").cast("double"),
                                                  F.sum("orders").over(Window.partitionBy())))
            .orderBy("position").drop("position"))


def order_item_reconciliation(latest: DataFrame, items: DataFrame) -> DataFrame:
    """Current orders whose total disagrees with the sum of daily rate times days of their items.

    ``latest`` is the raw current version per order; ``items`` the raw items
    with exact repeats removed.  Items are pre-aggregated per order before the
    join, so the join is one-to-one.
    """
    per_order = (items.groupBy("nr_pedido")
                 .agg(F.sum(F.col("vl_diaria") * F.col("qt_diarias")).alias("items_total"),
                      F.count(F.lit(1)).alias("item_count")))
    o = latest.select("nr_pedido", "vl_total").alias("o")
    i = per_order.alias("i")
    joined = o.join(i, F.col("o.nr_pedido") == F.col("i.nr_pedido"), "left")
    items_total = F.col("i.items_total").cast("decimal(38,2)")
    diff = (F.col("o.vl_total") - items_total).cast("decimal(38,2)")
    return (joined.where(F.col("o.vl_total").isNull() | items_total.isNull()
                         | (F.col("o.vl_total") != items_total))
            .select(F.col("o.nr_pedido"), F.col("o.vl_total"), items_total.alias("items_total"),
                    F.coalesce(F.col("i.item_count"), F.lit(0)).alias("item_count"),
                    diff.alias("difference")))


#: Reasons a cleansed order is quarantined, in reporting order.
QUARANTINE_REASONS = ["null_start", "return_before_start", "negative_total",
                      "unknown_customer", "unknown_branch"]


def order_rule_checks(orders: DataFrame, customers: DataFrame, branches: DataFrame) -> DataFrame:
    """Cleansed orders with ``reasons``: the broken rules joined by ',' (null when valid).

    Customer and branch existence is a left semi-style lookup on distinct
    codes, so repeated customer rows never multiply orders.
    """
    known_customers = customers.select(F.col("cd_cliente").alias("__c")).distinct()
    known_branches = branches.select(F.col("cd_agencia").alias("__b")).distinct()
    flagged = (orders
               .join(known_customers, F.col("cd_cliente") == F.col("__c"), "left")
               .join(known_branches, F.col("cd_agencia") == F.col("__b"), "left"))
    checks = [
        F.when(F.col("dt_locacao").isNull(), F.lit("null_start")),
        F.when(F.col("qt_dias") < 0, F.lit("return_before_start")),
        F.when(F.col("vl_total") < 0, F.lit("negative_total")),
        F.when(F.col("__c").isNull(), F.lit("unknown_customer")),
        F.when(F.col("__b").isNull(), F.lit("unknown_branch")),
    ]
    reasons = F.concat_ws(",", *checks)
    return (flagged.withColumn("reasons", F.when(reasons != "", reasons))
            .drop("__c", "__b"))


def quarantine_invalid_orders(spark: SparkSession, orders: DataFrame, customers: DataFrame,
                              branches: DataFrame, lake_root: str) -> DataFrame:
    """Write valid and quarantined orders; return the quarantined keys with reasons.

    The checked rows are written once to a staging table, then split, so the
    two outputs partition that one set of rows exactly.
    """
    staged_path = f"{lake_root.rstrip('/')}/_staging/orders_checked"
    overwrite_table(order_rule_checks(orders, customers, branches), staged_path)
    checked = spark.read.parquet(staged_path)
    overwrite_table(checked.where(F.col("reasons").isNull()).drop("reasons"),
                    table_path(lake_root, ORGANIZATION, "loc_pedido_locacao_valid"))
    overwrite_table(checked.where(F.col("reasons").isNotNull()),
                    table_path(lake_root, ORGANIZATION, "loc_pedido_locacao_quarantine"))
    quarantine = spark.read.parquet(table_path(lake_root, ORGANIZATION,
                                               "loc_pedido_locacao_quarantine"))
    return quarantine.select("nr_pedido", "dt_atualizacao", "reasons")


def run_orders_latest_version(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders_latest_version(inputs.raw(spark, source_dir, "loc_pedido_locacao"))


def run_order_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_status_history(inputs.raw(spark, source_dir, "loc_pedido_locacao"))


def run_current_orders_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the current-orders table (latest version per order, cleansed) and read it back."""
    return publish_current_orders(spark, inputs.raw(spark, source_dir, "loc_pedido_locacao"),
                                  new_work_dir(spark, "lake"))


def run_late_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_returns(inputs.current_orders(spark, source_dir))


def run_open_overdue_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    return open_overdue_rentals(inputs.current_orders(spark, source_dir))


def run_rental_duration_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return rental_duration_histogram(spark, inputs.current_orders(spark, source_dir))


def run_order_item_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_item_reconciliation(
        orders_latest_version(inputs.raw(spark, source_dir, "loc_pedido_locacao")),
        inputs.raw(spark, source_dir, "loc_item_locacao").dropDuplicates())


def run_quarantine_invalid_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return quarantine_invalid_orders(spark, inputs.cleansed_orders(spark, source_dir),
                                     inputs.cleansed(spark, source_dir, "loc_cliente"),
                                     inputs.cleansed(spark, source_dir, "loc_agencia"),
                                     new_work_dir(spark, "lake"))


_CUR = inputs.CURRENT_ORDERS_SQL

#: DuckDB statement of the latest raw version per order.
ORDERS_LATEST_VERSION_SQL = inputs.LATEST_ORDERS_SQL

#: DuckDB statement of the published current-orders table.
CURRENT_ORDERS_SNAPSHOT_SQL = _CUR

_HISTORY_ORDER = ", ".join(
    f"{c} ASC NULLS FIRST" for c in ["dt_atualizacao", "cd_cliente", "cd_funcionario", "cd_agencia",
                                     "cd_agencia_devolucao", "dt_locacao", "dt_devolucao_prevista",
                                     "dt_entrega", "vl_total", "status", "ds_observacao"])

#: DuckDB statement of each order's version history.
ORDER_STATUS_HISTORY_SQL = (
    "SELECT nr_pedido, CAST(row_number() OVER w AS INTEGER) AS version, upper(trim(status, ' ')) AS status, "
    "dt_entrega, vl_total, dt_atualizacao AS valid_from, lead(dt_atualizacao) OVER w AS valid_to, "
    "lead(1) OVER w IS NULL AS is_current FROM (SELECT DISTINCT * FROM loc_pedido_locacao) "
    f"WINDOW w AS (PARTITION BY nr_pedido ORDER BY {_HISTORY_ORDER})")

#: DuckDB statement of the late current orders.
LATE_RETURNS_SQL = (
    "SELECT nr_pedido, cd_cliente, cd_agencia, dt_devolucao_prevista, dt_entrega, "
    "(floor(epoch(dt_entrega)) - floor(epoch(dt_devolucao_prevista))) / 3600.0 AS hours_late "
    f"FROM ({_CUR}) WHERE dt_entrega > dt_devolucao_prevista")

#: DuckDB statement of open overdue rentals as of 2025-01-01 UTC.
OPEN_OVERDUE_RENTALS_SQL = (
    "SELECT nr_pedido, cd_cliente, cd_agencia, dt_devolucao_prevista, "
    "(epoch(TIMESTAMPTZ '2025-01-01 00:00:00+00') - floor(epoch(dt_devolucao_prevista))) / 86400.0 "
    f"AS days_overdue FROM ({_CUR}) WHERE status = 'Ativo' AND dt_entrega IS NULL "
    "AND dt_devolucao_prevista < TIMESTAMPTZ '2025-01-01 00:00:00+00'")

#: DuckDB statement of current orders per rental-length bucket.
RENTAL_DURATION_HISTOGRAM_SQL = (
    "WITH b AS (SELECT CASE WHEN qt_dias IS NULL THEN 'unknown' WHEN qt_dias < 0 THEN 'negative' "
    "WHEN qt_dias < 1 THEN '0-1' WHEN qt_dias < 2 THEN '1-2' WHEN qt_dias < 3 THEN '2-3' "
    "WHEN qt_dias < 7 THEN '3-7' WHEN qt_dias < 14 THEN '7-14' WHEN qt_dias < 30 THEN '14-30' "
    f"ELSE '30+' END AS bucket FROM ({_CUR})), "
    "names(bucket) AS (VALUES ('negative'), ('0-1'), ('1-2'), ('2-3'), ('3-7'), ('7-14'), ('14-30'), "
    "('30+'), ('unknown')) "
    "SELECT n.bucket, count(b.bucket) AS orders, count(b.bucket) / (SELECT count(*) FROM b) AS share "
    "FROM names n LEFT JOIN b ON n.bucket = b.bucket GROUP BY n.bucket")

#: DuckDB statement of current orders whose total disagrees with their items.
ORDER_ITEM_RECONCILIATION_SQL = (
    "SELECT o.nr_pedido, o.vl_total, CAST(i.items_total AS DECIMAL(38,2)) AS items_total, "
    "coalesce(i.item_count, 0) AS item_count, CAST(o.vl_total - i.items_total AS DECIMAL(38,2)) AS difference "
    f"FROM ({inputs.LATEST_ORDERS_SQL}) o LEFT JOIN (SELECT nr_pedido, sum(vl_diaria * qt_diarias) AS items_total, "
    "count(*) AS item_count FROM (SELECT DISTINCT * FROM loc_item_locacao) GROUP BY nr_pedido) i "
    "ON o.nr_pedido = i.nr_pedido "
    "WHERE o.vl_total IS NULL OR i.items_total IS NULL OR o.vl_total <> i.items_total")

#: DuckDB statement of the quarantined cleansed orders with their reasons.
QUARANTINE_INVALID_ORDERS_SQL = (
    "SELECT nr_pedido, dt_atualizacao, reasons FROM (SELECT o.nr_pedido, o.dt_atualizacao, "
    "concat_ws(',', CASE WHEN o.dt_locacao IS NULL THEN 'null_start' END, "
    "CASE WHEN o.qt_dias < 0 THEN 'return_before_start' END, "
    "CASE WHEN o.vl_total < 0 THEN 'negative_total' END, "
    "CASE WHEN c.cd_cliente IS NULL THEN 'unknown_customer' END, "
    "CASE WHEN b.cd_agencia IS NULL THEN 'unknown_branch' END) AS reasons "
    f"FROM ({inputs.CLEANSED_ORDERS_SQL}) o "
    f"LEFT JOIN (SELECT DISTINCT cd_cliente FROM ({inputs.CLEANSED_SQL['loc_cliente']})) c "
    "ON o.cd_cliente = c.cd_cliente "
    f"LEFT JOIN (SELECT DISTINCT cd_agencia FROM ({inputs.CLEANSED_SQL['loc_agencia']})) b "
    "ON o.cd_agencia = b.cd_agencia) WHERE reasons <> ''")
