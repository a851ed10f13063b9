"""The lake's layer jobs.

* :func:`ingest_layer` copies source tables unchanged to ``ingestion/``;
* :func:`organize_layer` cleanses them into ``organization/``;
* :func:`query_layer` writes the four example extracts to ``query/``;
* :func:`publish_mart` writes one star schema, dimensions first and the
  fact last, under ``query/<mart>/``;
* :func:`lake_inventory` lists every table of every layer with its rows;
* :func:`export_orders_by_month` writes orders partitioned by year/month.

Each table is isolated: a failing table is reported and the others still
run, unless ``strict`` asks for the error to be raised.  Row counts are
observed during the write, so no table is computed twice.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.jobs import incremental
from rentlake.jobs.report import FAILED, OK, Outcome, describe_error, report_frame
from rentlake.operators.cleanse import attach_models, clean_orders, clean_table
from rentlake.plans import dimensions, extracts, facts
from rentlake.session import use_utc
from rentlake.sources.lake import (INGESTION, LAYERS, ORGANIZATION, QUERY, jdbc_scan, list_dirs,
                                   overwrite_table, read_lake_table, table_path)
from rentlake.sources.schemas import SOURCE_TABLES

#: Reads one source table by name.
TableReader = Callable[[str], DataFrame]


def parquet_export_reader(spark: SparkSession, folder: str) -> TableReader:
    """Source tables from a Parquet export (``<folder>/<table>.parquet``)."""
    return lambda table: spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


#: Names of connection options and URL parameters whose values never appear in reports.
_SECRET_NAMES = re.compile("user|passw|pwd|secret|token|credential|key", re.IGNORECASE)


def connection_secrets(url: str, properties: Mapping[str, str]) -> tuple[str, ...]:
    """Secret values of a JDBC connection: those of its properties, and those written into its URL."""
    named = [*properties.items(), *re.findall(r"([^?&;,()/:]+)=([^&;,()]*)", url)]
    login = re.search(r"//([^/@:]*)(?::([^/@]*))?@", url)
    found = [value for name, value in named if _SECRET_NAMES.search(name)] + list(login.groups() if login else ())
    found += [unquote(value) for value in found if value]
    # Flags such as "true" are no secrets, and masking them would garble messages.
    return tuple(dict.fromkeys(v for v in found if v and v.lower() not in ("true", "false")))


class JdbcReader:
    """Source tables over JDBC; ``partitioning`` names split options per large table.

    ``secrets`` holds the secret values of the connection; jobs mask them in whatever they report.
    """

    def __init__(self, spark: SparkSession, url: str, properties: Mapping[str, str],
                 partitioning: Mapping[str, Mapping[str, object]] | None = None):
        self._spark, self._url, self._properties = spark, url, properties
        self._partitioning = partitioning or {}
        self.secrets = connection_secrets(url, properties)

    def __call__(self, table: str) -> DataFrame:
        opts = self._partitioning.get(table, {})
        return jdbc_scan(self._spark, self._url, table, self._properties,
                         partition_column=opts.get("column"),
                         lower_bound=opts.get("lower"), upper_bound=opts.get("upper"),
                         num_partitions=opts.get("partitions"))


def jdbc_reader(spark: SparkSession, url: str, properties: Mapping[str, str],
                partitioning: Mapping[str, Mapping[str, object]] | None = None) -> TableReader:
    """A :class:`JdbcReader`."""
    return JdbcReader(spark, url, properties, partitioning)


def _run(outcomes: list[Outcome], name: str, build: Callable[[], DataFrame], path: str,
         strict: bool, secrets: tuple[str, ...] = ()) -> bool:
    try:
        rows = overwrite_table(build(), path)
    except Exception as exc:
        if strict:
            raise
        outcomes.append(Outcome(name, FAILED, None, describe_error(exc, secrets)))
        return False
    outcomes.append(Outcome(name, OK, rows))
    return True


def ingest_layer(spark: SparkSession, read_source: TableReader, lake_root: str,
                 tables: list[str] | None = None, strict: bool = False,
                 secrets: tuple[str, ...] = ()) -> DataFrame:
    """Copy each listed source table whole and unchanged to ``ingestion/<table>``.

    Errors are reported without ``secrets`` and without those that the reader itself carries.
    """
    secrets = (*secrets, *getattr(read_source, "secrets", ()))
    outcomes: list[Outcome] = []
    for table in tables or SOURCE_TABLES:
        _run(outcomes, table, lambda t=table: read_source(t),
             table_path(lake_root, INGESTION, table), strict, secrets)
    return report_frame(spark, outcomes)


def cleansed_for_layer(spark: SparkSession, lake_root: str, table: str) -> DataFrame:
    """The organization-layer content of ``table``, computed from the ingestion layer."""
    use_utc(spark)
    raw = read_lake_table(spark, lake_root, INGESTION, table)
    if table == "loc_pedido_locacao":
        return clean_orders(raw)
    if table == "loc_veiculo":
        models = clean_table(read_lake_table(spark, lake_root, INGESTION, "loc_modelo"))
        return attach_models(clean_table(raw), models)
    return clean_table(raw)


def organize_layer(spark: SparkSession, lake_root: str, tables: list[str] | None = None,
                   strict: bool = False) -> DataFrame:
    """Cleanse each listed raw table into ``organization/<table>``; report per table."""
    outcomes: list[Outcome] = []
    for table in tables or SOURCE_TABLES:
        _run(outcomes, table, lambda t=table: cleansed_for_layer(spark, lake_root, t),
             table_path(lake_root, ORGANIZATION, table), strict)
    return report_frame(spark, outcomes)


def query_extracts(spark: SparkSession, lake_root: str,
                   tables: list[str]) -> list[tuple[str, list[str], Callable[[], DataFrame]]]:
    """The extracts to write for the listed cleansed tables, as (output name, tables it reads, builder)."""
    def org(t: str) -> DataFrame:
        return read_lake_table(spark, lake_root, ORGANIZATION, t)

    todo: list[tuple[str, list[str], Callable[[], DataFrame]]] = []
    for table in tables:
        try:
            has_type = "cd_tp_cliente" in [c.lower() for c in org(table).columns]
        except AnalysisException:  # not there: its extracts are still due
            has_type = table in ("loc_cliente", "loc_tp_cliente")
        if has_type:
            todo.append((f"{table}_aggregated", [table], lambda t=table: extracts.customers_per_type(org(t))))
        if table == "loc_cliente":
            todo.append(("loc_cliente_joined", [table, "loc_item_locacao"], lambda: extracts.customer_rental_items(
                org("loc_cliente"), org("loc_item_locacao"))))
        if table == "loc_pedido_locacao":
            todo.append(("loc_pedido_locacao_filtered", [table],
                         lambda: extracts.active_orders(org("loc_pedido_locacao"))))
            todo.append(("loc_pedido_locacao_calculated", [table],
                         lambda: extracts.order_totals(org("loc_pedido_locacao"))))
    return todo


def query_layer(spark: SparkSession, lake_root: str, tables: list[str] | None = None,
                strict: bool = False) -> DataFrame:
    """Write the example extracts of the listed cleansed tables to ``query/``."""
    listed = tables or SOURCE_TABLES
    outcomes: list[Outcome] = []
    present = set(list_dirs(spark, f"{lake_root.rstrip('/')}/{ORGANIZATION}"))
    for table in listed:
        if table not in present:
            if strict:
                raise FileNotFoundError(table_path(lake_root, ORGANIZATION, table))
            outcomes.append(Outcome(table, FAILED, None, f"missing cleansed table {table}"))
    for name, _, build in query_extracts(spark, lake_root, [t for t in listed if t in present]):
        _run(outcomes, name, build, table_path(lake_root, QUERY, name), strict)
    return report_frame(spark, outcomes)


RENTAL, REVENUE, PERFORMANCE = "rental", "revenue", "performance"

#: Output tables of each mart in write order; the fact is always last.
MART_TABLES = {
    RENTAL: ["dim_localizacao", "dim_cliente", "dim_veiculo", "dim_agencia", "fato_locacao"],
    REVENUE: ["dim_tempo", "dim_cliente", "dim_veiculo", "fato_receita"],
    PERFORMANCE: ["dim_localizacao", "dim_veiculo", "dim_agencia", "fato_desempenho_veiculo"],
}

#: What each table of a mart reads: cleansed tables, and tables of the same mart.
MART_INPUTS = {
    RENTAL: {"dim_localizacao": ["loc_cidade", "loc_estado"], "dim_cliente": ["loc_cliente"],
             "dim_veiculo": ["loc_veiculo"], "dim_agencia": ["loc_agencia"],
             "fato_locacao": ["loc_pedido_locacao", "dim_cliente", "dim_veiculo", "dim_agencia", "dim_localizacao"]},
    REVENUE: {"dim_tempo": ["loc_pedido_locacao"], "dim_cliente": ["loc_cliente", "loc_tp_cliente"],
              "dim_veiculo": ["loc_veiculo"], "fato_receita": ["loc_pedido_locacao", "dim_cliente", "dim_veiculo"]},
    PERFORMANCE: {"dim_localizacao": ["loc_cidade", "loc_estado"],
                  "dim_veiculo": ["loc_veiculo", "loc_modelo", "loc_fabricante"],
                  "dim_agencia": ["loc_agencia", "dim_localizacao"],
                  "fato_desempenho_veiculo": ["loc_pedido_locacao", "loc_veiculo", "dim_agencia"]},
}


def mart_sources(mart: str) -> list[str]:
    """The source tables behind a mart; vehicles are cleansed together with their models."""
    read = {name for names in MART_INPUTS[mart].values() for name in names} | {"loc_modelo"}
    return [t for t in SOURCE_TABLES if t in read]


def mart_builders(spark: SparkSession, lake_root: str, mart: str) -> list[tuple[str, Callable[[], DataFrame]]]:
    """(table, builder) pairs of one mart, in write order.

    The fact is built from the dimensions as written, read back from the
    mart's folder, so each dimension is computed once.
    """
    def org(t: str) -> DataFrame:
        return read_lake_table(spark, lake_root, ORGANIZATION, t)

    def mine(t: str) -> DataFrame:
        return read_lake_table(spark, lake_root, QUERY, f"{mart}/{t}")

    if mart == RENTAL:
        return [
            ("dim_localizacao", lambda: dimensions.dim_location(org("loc_cidade"), org("loc_estado"))),
            ("dim_cliente", lambda: dimensions.dim_customer_licence(org("loc_cliente"))),
            ("dim_veiculo", lambda: dimensions.dim_vehicle(org("loc_veiculo"))),
            ("dim_agencia", lambda: dimensions.dim_branch(org("loc_agencia"))),
            ("fato_locacao", lambda: facts.fact_rental(org("loc_pedido_locacao"), mine("dim_cliente"),
                                                       mine("dim_veiculo"), mine("dim_agencia"),
                                                       mine("dim_localizacao"))),
        ]
    if mart == REVENUE:
        return [
            ("dim_tempo", lambda: dimensions.dim_time(org("loc_pedido_locacao"))),
            ("dim_cliente", lambda: dimensions.dim_customer_typed(org("loc_cliente"), org("loc_tp_cliente"))),
            ("dim_veiculo", lambda: dimensions.dim_vehicle(org("loc_veiculo"))),
            ("fato_receita", lambda: facts.fact_revenue(org("loc_pedido_locacao"), mine("dim_cliente"),
                                                        mine("dim_veiculo"))),
        ]
    if mart == PERFORMANCE:
        return [
            ("dim_localizacao", lambda: dimensions.dim_location_matched(org("loc_cidade"), org("loc_estado"))),
            ("dim_veiculo", lambda: dimensions.dim_vehicle_maker(org("loc_veiculo"), org("loc_modelo"),
                                                                 org("loc_fabricante"))),
            ("dim_agencia", lambda: dimensions.dim_branch_geo(org("loc_agencia"), mine("dim_localizacao"))),
            ("fato_desempenho_veiculo", lambda: facts.fact_vehicle_performance(
                org("loc_pedido_locacao"), org("loc_veiculo"), mine("dim_agencia"))),
        ]
    raise ValueError(f"unknown mart {mart!r}")


def publish_mart(spark: SparkSession, lake_root: str, mart: str, strict: bool = True) -> DataFrame:
    """Write one mart's dimensions, then its fact; return the report.

    The first failure stops the mart: the fact is not written and earlier
    writes of the run stay.  Only ``query/<mart>/`` is written.
    """
    use_utc(spark)
    outcomes: list[Outcome] = []
    for table, build in mart_builders(spark, lake_root, mart):
        if not _run(outcomes, table, build, table_path(lake_root, QUERY, f"{mart}/{table}"), strict):
            break
    return report_frame(spark, outcomes)


def read_mart_fact(spark: SparkSession, lake_root: str, mart: str) -> DataFrame:
    """The fact table of a published mart."""
    return read_lake_table(spark, lake_root, QUERY, f"{mart}/{MART_TABLES[mart][-1]}")


def tables_below(spark: SparkSession, folder: str, name: str = "") -> list[str]:
    """Paths of the tables in a layer's folder; a folder of folders is a group, unless they are partitions."""
    found = []
    for sub in list_dirs(spark, f"{folder}/{name}"):
        path = f"{name}/{sub}".lstrip("/")
        inside = list_dirs(spark, f"{folder}/{path}")
        is_table = not inside or any("=" in s for s in inside) or incremental.is_merged(spark, f"{folder}/{path}")
        found += [path] if is_table else tables_below(spark, folder, path)
    return found


def lake_inventory(spark: SparkSession, lake_root: str) -> DataFrame:
    """Every table of every layer with its row count: ``(layer, table_name, row_count)``.

    Mart tables are listed as ``<mart>/<table>``.  Partitioned tables count as one, and
    tables merged from batches have the rows of their last commit.
    """
    out = spark.createDataFrame([], "layer string, table_name string, row_count bigint")
    for layer in LAYERS:
        base = f"{lake_root.rstrip('/')}/{layer}"
        for table in tables_below(spark, base):
            path = f"{base}/{table}"
            df = incremental.read_merged(spark, path) if incremental.is_merged(spark, path) else read_lake_table(spark, lake_root, layer, table)
            out = out.unionByName(df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "row_count"))
    return out


def export_orders_by_month(spark: SparkSession, orders: DataFrame, lake_root: str) -> DataFrame:
    """Write cleansed orders partitioned by UTC year and month of the rental start.

    Only the partitions present in ``orders`` are replaced; rows without a
    start go to the partition with null year and month.  Returns the folder
    read back.
    """
    use_utc(spark)
    path = table_path(lake_root, QUERY, "orders_by_month")
    out = orders.withColumns({"ano": F.year("dt_locacao"), "mes": F.month("dt_locacao")})
    # Rebalancing gathers a month's rows in few tasks and splits months that are too large for one.
    overwrite_table(out.hint("rebalance", F.col("ano"), F.col("mes")), path, partition_by=["ano", "mes"])
    return spark.read.parquet(path).select(*orders.columns, F.col("ano").cast("int"),
                                           F.col("mes").cast("int"))


def run_ingest_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the Parquet export in ``source_dir`` into a fresh lake; return the report."""
    from rentlake.session import new_work_dir
    return ingest_layer(spark, parquet_export_reader(spark, source_dir), new_work_dir(spark, "lake"))


def _ingested_lake(spark: SparkSession, source_dir: str, tables: list[str] | None = None) -> str:
    from rentlake.session import new_work_dir
    root = new_work_dir(spark, "lake")
    ingest_layer(spark, parquet_export_reader(spark, source_dir), root, tables, strict=True)
    return root


def _organized_lake(spark: SparkSession, source_dir: str, tables: list[str] | None = None) -> str:
    root = _ingested_lake(spark, source_dir, tables)
    organize_layer(spark, root, tables, strict=True)
    return root


def run_organize_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the export into a fresh lake, cleanse every table; return the cleansing report."""
    return organize_layer(spark, _ingested_lake(spark, source_dir))


def run_query_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a fresh cleansed lake and write the example extracts; return their report."""
    return query_layer(spark, _organized_lake(spark, source_dir))


def _publish(spark: SparkSession, source_dir: str, mart: str) -> DataFrame:
    root = _organized_lake(spark, source_dir, mart_sources(mart))
    publish_mart(spark, root, mart, strict=True)
    return read_mart_fact(spark, root, mart)


def run_publish_rental_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the rental star schema into a fresh lake; return its fact rows."""
    return _publish(spark, source_dir, RENTAL)


def run_publish_revenue_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the revenue star schema into a fresh lake; return its fact rows."""
    return _publish(spark, source_dir, REVENUE)


def run_publish_performance_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the vehicle-performance star schema into a fresh lake; return its fact rows."""
    return _publish(spark, source_dir, PERFORMANCE)


def run_lake_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a lake with all three layers and list every table with its rows."""
    root = _organized_lake(spark, source_dir)
    query_layer(spark, root, strict=True)
    return lake_inventory(spark, root)


def run_export_orders_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the cleansed orders partitioned by year and month of start; read them back."""
    from rentlake.plans import inputs
    from rentlake.session import new_work_dir
    return export_orders_by_month(spark, inputs.cleansed_orders(spark, source_dir),
                                  new_work_dir(spark, "lake"))


def run_publish_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the three marts into one lake; one report row per table written."""
    root = _organized_lake(spark, source_dir)
    reports = [publish_mart(spark, root, mart, strict=False).select(F.lit(mart).alias("mart"), "*")
               for mart in (RENTAL, REVENUE, PERFORMANCE)]
    return reports[0].unionByName(reports[1]).unionByName(reports[2])


def _export_sql() -> str:
    from rentlake.plans.inputs import CLEANSED_ORDERS_SQL
    return (f"SELECT *, CAST(year(timezone('UTC', dt_locacao)) AS INTEGER) AS ano, CAST(month(timezone('UTC', dt_locacao)) AS INTEGER) AS mes "
            f"FROM ({CLEANSED_ORDERS_SQL})")


#: DuckDB statement of the partitioned order export as read back.
EXPORT_ORDERS_BY_MONTH_SQL = _export_sql()


def report_sql(parts: list[tuple[str, str]]) -> str:
    """DuckDB statement of a job report: each (table, statement) written ok with its rows."""
    return " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, 'ok' AS status, (SELECT count(*) FROM ({body})) AS row_count, "
        f"CAST(NULL AS VARCHAR) AS error" for name, body in parts)


def _layer_sqls() -> tuple[str, str, str]:
    from rentlake.plans import extracts, inputs
    ingest = report_sql([(t, f"SELECT * FROM {t}") for t in SOURCE_TABLES])
    organize = report_sql([(t, inputs.CLEANSED_ORDERS_SQL if t == "loc_pedido_locacao"
                             else inputs.CLEANSED_VEHICLES_SQL if t == "loc_veiculo"
                             else inputs.CLEANSED_SQL[t]) for t in SOURCE_TABLES])
    query = report_sql([
        ("loc_cliente_aggregated", extracts.CUSTOMERS_PER_TYPE_SQL),
        ("loc_cliente_joined", extracts.CUSTOMER_RENTAL_ITEMS_SQL),
        ("loc_tp_cliente_aggregated", f"SELECT cd_tp_cliente FROM ({inputs.CLEANSED_SQL['loc_tp_cliente']}) "
                                      f"GROUP BY cd_tp_cliente"),
        ("loc_pedido_locacao_filtered", extracts.ACTIVE_ORDERS_SQL),
        ("loc_pedido_locacao_calculated", extracts.ORDER_TOTALS_SQL),
    ])
    return ingest, organize, query


#: DuckDB statements of the ingest, organize and query-layer reports over an export.
INGEST_LAYER_SQL, ORGANIZE_LAYER_SQL, QUERY_LAYER_SQL = _layer_sqls()


def mart_table_sql() -> dict[str, list[tuple[str, str]]]:
    """DuckDB statements of each mart's tables, in write order."""
    from rentlake.plans import dimensions, facts
    return {
        RENTAL: [("dim_localizacao", dimensions.DIM_LOCATION_SQL),
                 ("dim_cliente", dimensions.DIM_CUSTOMER_LICENCE_SQL),
                 ("dim_veiculo", dimensions.DIM_VEHICLE_SQL),
                 ("dim_agencia", dimensions.DIM_BRANCH_SQL),
                 ("fato_locacao", facts.FACT_RENTAL_SQL)],
        REVENUE: [("dim_tempo", dimensions.DIM_TIME_SQL),
                  ("dim_cliente", dimensions.DIM_CUSTOMER_TYPED_SQL),
                  ("dim_veiculo", dimensions.DIM_VEHICLE_SQL),
                  ("fato_receita", facts.FACT_REVENUE_SQL)],
        PERFORMANCE: [("dim_localizacao", dimensions.DIM_LOCATION_MATCHED_SQL),
                      ("dim_veiculo", dimensions.DIM_VEHICLE_MAKER_SQL),
                      ("dim_agencia", dimensions.DIM_BRANCH_GEO_SQL),
                      ("fato_desempenho_veiculo", facts.FACT_VEHICLE_PERFORMANCE_SQL)],
    }


def _marts_sql() -> str:
    parts = []
    for mart, tables in mart_table_sql().items():
        parts.append(f"SELECT '{mart}' AS mart, * FROM ({report_sql(tables)})")
    return " UNION ALL ".join(parts)


#: DuckDB statement of the three marts' publishing report.
PUBLISH_MARTS_SQL = _marts_sql()


def _inventory_sql() -> str:
    from rentlake.plans import extracts, inputs
    parts = [("ingestion", t, f"SELECT * FROM {t}") for t in SOURCE_TABLES]
    parts += [("organization", t, inputs.CLEANSED_ORDERS_SQL if t == "loc_pedido_locacao"
               else inputs.CLEANSED_VEHICLES_SQL if t == "loc_veiculo" else inputs.CLEANSED_SQL[t])
              for t in SOURCE_TABLES]
    parts += [("query", "loc_cliente_aggregated", extracts.CUSTOMERS_PER_TYPE_SQL),
              ("query", "loc_cliente_joined", extracts.CUSTOMER_RENTAL_ITEMS_SQL),
              ("query", "loc_tp_cliente_aggregated",
               f"SELECT cd_tp_cliente FROM ({inputs.CLEANSED_SQL['loc_tp_cliente']}) GROUP BY cd_tp_cliente"),
              ("query", "loc_pedido_locacao_filtered", extracts.ACTIVE_ORDERS_SQL),
              ("query", "loc_pedido_locacao_calculated", extracts.ORDER_TOTALS_SQL)]
    return " UNION ALL ".join(f"SELECT '{layer}' AS layer, '{name}' AS table_name, "
                              f"(SELECT count(*) FROM ({body})) AS row_count" for layer, name, body in parts)


#: DuckDB statement of the inventory of a lake with all three layers built.
LAKE_INVENTORY_SQL = _inventory_sql()
