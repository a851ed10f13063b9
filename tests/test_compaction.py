"""Merging small files: every reader sees each table whole, before, during and after."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rentlake.jobs import compaction, incremental, layers
from rentlake.sources import filesets
from rentlake.sources.lake import read_lake_table


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture()
def lake(spark, workdir):
    """A made-up lake: a table of small files with repeated rows, loads of changes, and a partitioned export."""
    rows = [(i % 7, None if i % 5 == 0 else f"row {i % 11}", dt.datetime(2024, 1 + i % 4, 2)) for i in range(60)]
    table = spark.createDataFrame(rows, "cd_cliente long, nm_cliente string, dt_atualizacao timestamp")
    table.repartition(9).write.parquet(f"{workdir}/ingestion/loc_cliente")
    incremental.ingest_by_month(spark, table, workdir)
    orders = table.withColumn("dt_locacao", F.when(F.col("cd_cliente") != 3, F.col("dt_atualizacao")))
    orders.withColumns({"ano": F.year("dt_locacao"), "mes": F.month("dt_locacao")}).repartition(5).write.partitionBy(
        "ano", "mes").parquet(f"{workdir}/query/orders_by_month")
    return workdir


TABLES = [("ingestion", "loc_cliente"), ("ingestion", incremental.CHANGES_TABLE), ("query", "orders_by_month")]


def test_tables_keep_their_rows_in_fewer_files(spark, lake):
    before = [read_lake_table(spark, lake, *t) for t in TABLES]
    expected = [(df.schema, _rows(df)) for df in before]
    report = {r.table_path: r for r in compaction.compact_lake(spark, lake).collect()}
    assert {p: (r.row_count, r.files_after) for p, r in report.items()} == {
        "ingestion/loc_cliente": (60, 1), f"ingestion/{incremental.CHANGES_TABLE}": (60, 1),
        "query/orders_by_month": (60, 5)}  # four months, and rows without a start
    assert all(r.files_before > r.files_after for r in report.values())
    for (layer, table), (schema, rows) in zip(TABLES, expected, strict=True):
        after = read_lake_table(spark, lake, layer, table)
        assert after.schema == schema and _rows(after) == rows
        assert _rows(spark.read.parquet(f"{lake}/{layer}/{table}")) == rows  # readers that know of no merged files
    again = compaction.compact_lake(spark, lake).collect()
    assert all(r.files_before == r.files_after == report[r.table_path].files_after for r in again)
    assert len(filesets.current_files(spark, f"{lake}/ingestion/loc_cliente")[1]) == 1


def test_a_stopped_run_leaves_tables_whole(spark, lake, monkeypatch):
    expected = [_rows(read_lake_table(spark, lake, *t)) for t in TABLES]
    commit, left = filesets.commit, [1]

    def stop_at_the_second(*args):
        if not left.pop():
            raise KeyboardInterrupt
        left.append(0)
        commit(*args)

    monkeypatch.setattr(filesets, "commit", stop_at_the_second)
    with pytest.raises(KeyboardInterrupt):
        compaction.compact_lake(spark, lake)
    assert [_rows(read_lake_table(spark, lake, *t)) for t in TABLES] == expected
    monkeypatch.undo()
    compaction.compact_lake(spark, lake)
    assert [_rows(read_lake_table(spark, lake, *t)) for t in TABLES] == expected


def test_later_loads_and_replaced_partitions_count(spark, lake):
    compaction.compact_lake(spark, lake)
    mark = incremental.read_mark(spark, lake)
    new = spark.createDataFrame([(1, "new", dt.datetime(2024, 6, 1)), (1, "old", dt.datetime(2024, 1, 2))],
                                "cd_cliente long, nm_cliente string, dt_atualizacao timestamp")
    assert incremental.ingest_order_changes(spark, new, lake) == 1  # only what is newer than the mark
    assert incremental.read_mark(spark, lake) > mark
    assert read_lake_table(spark, lake, "ingestion", incremental.CHANGES_TABLE).count() == 61
    month = spark.createDataFrame([(9, 2024, 1)], "cd_cliente long, ano int, mes int")
    month.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ano", "mes").parquet(
        f"{lake}/query/orders_by_month")
    january = read_lake_table(spark, lake, "query", "orders_by_month").where("mes = 1")
    assert [r.cd_cliente for r in january.collect()] == [9]
    report = {r.table_path: r for r in compaction.compact_lake(spark, lake).collect()}
    assert report[f"ingestion/{incremental.CHANGES_TABLE}"].files_after == 1
    assert report[f"ingestion/{incremental.CHANGES_TABLE}"].row_count == 61


def test_large_tables_keep_several_files(spark, workdir):
    spark.range(40_000).select(F.sha2(F.col("id").cast("string"), 256).alias("text")).repartition(20).write.parquet(
        f"{workdir}/ingestion/texts")
    whole = sum(filesets.data_files(spark, f"{workdir}/ingestion/texts").values())
    first = compaction.compact_table(spark, f"{workdir}/ingestion/texts", target_bytes=whole // 3)
    assert first[0] == 40_000 and first[1] == 20 and 3 <= first[2] <= 4
    assert compaction.compact_table(spark, f"{workdir}/ingestion/texts", whole // 3)[1:] == (first[2], first[2])
