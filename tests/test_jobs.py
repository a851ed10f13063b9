"""Layer jobs: reports, overwrite semantics, failure isolation, mart order and resumed refresh."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import diff_rows
from rentlake.jobs import incremental, layers, refresh
from rentlake.operators.cleanse import clean_orders
from rentlake.plans import facts, inputs
from rentlake.sources.lake import overwrite_table


def _bag(df):
    return [tuple(r) for r in df.collect()]


def test_ingest_copies_tables_and_reports_failures(spark, sf0001, workdir):
    reader = layers.parquet_export_reader(spark, sf0001)
    report = layers.ingest_layer(spark, reader, workdir, ["loc_estado", "no_such_table", "loc_pedido_locacao"])
    rows = {r.table_name: r for r in report.collect()}
    assert rows["loc_estado"].status == "ok" and rows["loc_estado"].row_count == 27
    assert rows["no_such_table"].status == "failed" and rows["no_such_table"].row_count is None
    raw = inputs.raw(spark, sf0001, "loc_pedido_locacao")
    landed = spark.read.parquet(f"{workdir}/ingestion/loc_pedido_locacao")
    assert landed.schema == raw.schema
    assert diff_rows(_bag(landed), _bag(raw)) == []
    again = layers.ingest_layer(spark, reader, workdir, ["loc_estado", "no_such_table", "loc_pedido_locacao"])
    assert [(r.table_name, r.status, r.row_count) for r in again.collect()] == \
        [(r.table_name, r.status, r.row_count) for r in report.collect()]


def test_errors_never_show_secrets(spark, workdir):
    # A made-up password, to check that it is masked in the report.
    secret = "hunter2-not-a-real-password"

    def reader(table):
        raise RuntimeError(f"login failed for password={secret}")

    report = layers.ingest_layer(spark, reader, workdir, ["loc_estado"], secrets=(secret,))
    assert secret not in report.first().error


def test_overwrite_replaces_earlier_rows(spark, workdir):
    path = f"{workdir}/t"
    overwrite_table(spark.range(10), path)
    assert overwrite_table(spark.range(3), path) == 3
    assert spark.read.parquet(path).count() == 3


@pytest.fixture(scope="module")
def lake(spark, sf0001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("lake"))
    layers.ingest_layer(spark, layers.parquet_export_reader(spark, sf0001), root, strict=True)
    return root


def test_organize_writes_cleansed_tables(spark, sf0001, lake):
    report = {r.table_name: r for r in layers.organize_layer(spark, lake, ["loc_pedido_locacao", "loc_veiculo",
                                                                           "missing_table"]).collect()}
    assert report["missing_table"].status == "failed"
    written = spark.read.parquet(f"{lake}/organization/loc_pedido_locacao")
    expected = clean_orders(inputs.raw(spark, sf0001, "loc_pedido_locacao"))
    assert report["loc_pedido_locacao"].row_count == expected.count()
    assert diff_rows(_bag(written), _bag(expected)) == []
    with pytest.raises(Exception):
        layers.organize_layer(spark, lake, ["missing_table"], strict=True)


def test_query_layer_and_marts(spark, sf0001, lake):
    layers.organize_layer(spark, lake, strict=True)
    report = {r.table_name: r for r in layers.query_layer(spark, lake).collect()}
    assert {"loc_cliente_aggregated", "loc_tp_cliente_aggregated", "loc_cliente_joined",
            "loc_pedido_locacao_filtered", "loc_pedido_locacao_calculated"} <= set(report)
    assert all(r.status == "ok" for r in report.values() if r.table_name.endswith(("_aggregated", "_joined")))
    for mart in (layers.PERFORMANCE, layers.REVENUE, layers.RENTAL):
        layers.publish_mart(spark, lake, mart)
    first = {m: _bag(layers.read_mart_fact(spark, lake, m)) for m in layers.MART_TABLES}
    for mart in (layers.RENTAL, layers.REVENUE, layers.PERFORMANCE):
        layers.publish_mart(spark, lake, mart)
    for mart in layers.MART_TABLES:
        assert diff_rows(_bag(layers.read_mart_fact(spark, lake, mart)), first[mart]) == []
    assert diff_rows(first[layers.REVENUE], _bag(facts.run_fact_revenue(spark, sf0001))) == []
    assert diff_rows(first[layers.RENTAL], _bag(facts.run_fact_rental(spark, sf0001))) == []
    assert diff_rows(first[layers.PERFORMANCE], _bag(facts.run_fact_vehicle_performance(spark, sf0001))) == []
    inventory = {(r.layer, r.table_name): r.row_count for r in layers.lake_inventory(spark, lake).collect()}
    assert inventory[("query", "revenue/fato_receita")] == len(first[layers.REVENUE])


def test_inventory_lists_empty_tables(spark, workdir):
    spark.createDataFrame([], "a int").write.parquet(f"{workdir}/organization/empty_table")
    rows = layers.lake_inventory(spark, workdir).collect()
    assert [(r.layer, r.table_name, r.row_count) for r in rows] == [("organization", "empty_table", 0)]


def test_inventory_counts_partitioned_and_merged_tables_once(spark, sf0001, workdir):
    raw = inputs.raw(spark, sf0001, "loc_pedido_locacao")
    layers.export_orders_by_month(spark, clean_orders(raw), workdir)
    incremental.ingest_order_changes(spark, raw, workdir)
    merged = f"{workdir}/organization/{incremental.MERGED_TABLE}"
    incremental.merge_order_batch(spark, raw, merged)
    incremental.merge_order_batch(spark, raw, merged)
    rows = {(r.layer, r.table_name): r.row_count for r in layers.lake_inventory(spark, workdir).collect()}
    assert rows == {("ingestion", incremental.CHANGES_TABLE): raw.count(),
                    ("organization", incremental.MERGED_TABLE): raw.select("nr_pedido").distinct().count(),
                    ("query", "orders_by_month"): raw.distinct().count()}


class Stop(BaseException):
    """Stands for the process being stopped in the middle of a run."""


def test_refresh_resumes_after_a_stop(spark, sf0001, tmp_path):
    reader = layers.parquet_export_reader(spark, sf0001)
    calls = {"n": 0}

    def stopping_reader(table):
        calls["n"] += 1
        if calls["n"] == 5:
            raise Stop()
        return reader(table)

    stopped = str(tmp_path / "stopped")
    with pytest.raises(Stop):
        refresh.lake_refresh(spark, stopping_reader, stopped, run_id="r1")
    resumed = refresh.lake_refresh(spark, reader, stopped, run_id="r1").collect()
    clean = str(tmp_path / "clean")
    straight = refresh.lake_refresh(spark, reader, clean, run_id="r1").collect()
    assert [(r.stage, r.table_name, r.status, r.row_count) for r in resumed] == \
        [(r.stage, r.table_name, r.status, r.row_count) for r in straight]
    assert all(r.status == "ok" for r in straight)
    for sub in ("query/rental/fato_locacao", "query/performance/fato_desempenho_veiculo",
                "organization/loc_veiculo"):
        assert diff_rows(_bag(spark.read.parquet(f"{stopped}/{sub}")),
                         _bag(spark.read.parquet(f"{clean}/{sub}"))) == []


def test_refresh_skips_outputs_of_failed_inputs(spark, sf0001, tmp_path):
    reader = layers.parquet_export_reader(spark, sf0001)

    def reader_without_states(table):
        if table == "loc_estado":
            raise FileNotFoundError("loc_estado")
        return reader(table)

    rows = refresh.lake_refresh(spark, reader_without_states, str(tmp_path), run_id="r").collect()
    status = {(r.stage, r.table_name): r.status for r in rows}
    assert status[("ingestion", "loc_estado")] == "failed"
    assert status[("organization", "loc_estado")] == "skipped"
    assert status[("rental", "fato_locacao")] == "skipped"
    assert status[("revenue", "fato_receita")] == "ok"


def test_refresh_without_orders_writes_what_does_not_need_them(spark, sf0001, tmp_path):
    reader = layers.parquet_export_reader(spark, sf0001)

    def reader_without_orders(table):
        if table == "loc_pedido_locacao":
            raise FileNotFoundError(table)
        return reader(table)

    rows = refresh.lake_refresh(spark, reader_without_orders, str(tmp_path), run_id="r").collect()
    skipped = {(r.stage, r.table_name) for r in rows if r.status == "skipped"}
    assert skipped == {("organization", "loc_pedido_locacao"), ("query", "loc_pedido_locacao_filtered"),
                       ("query", "loc_pedido_locacao_calculated"), ("rental", "fato_locacao"), ("revenue", "dim_tempo"),
                       ("revenue", "fato_receita"), ("performance", "fato_desempenho_veiculo")}
    assert {r.status for r in rows if (r.stage, r.table_name) not in skipped} == {"ok", "failed"}


def test_export_replaces_only_written_months(spark, sf0001, workdir):
    orders = inputs.cleansed_orders(spark, sf0001)
    full = layers.export_orders_by_month(spark, orders, workdir)
    assert diff_rows(_bag(full.drop("ano", "mes")), _bag(orders)) == []
    one_month = orders.where((F.year("dt_locacao") == 2021) & (F.month("dt_locacao") == 3)).limit(1)
    after = layers.export_orders_by_month(spark, one_month, workdir)
    changed = after.where((F.col("ano") == 2021) & (F.col("mes") == 3))
    assert changed.count() == 1
    others = after.where(~((F.col("ano") == 2021) & (F.col("mes") == 3)) | F.col("ano").isNull())
    before = full.where(~((F.col("ano") == 2021) & (F.col("mes") == 3)) | F.col("ano").isNull())
    assert diff_rows(_bag(others), _bag(before)) == []
    assert os.path.isdir(f"{workdir}/query/orders_by_month/ano=__HIVE_DEFAULT_PARTITION__")
