"""Incremental loads and streams end equal to the batch results, across reruns and restarts."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from compare import diff_rows
from rentlake.jobs import incremental
from rentlake.plans import inputs
from rentlake.streaming import current_versions, ingest

UTC = dt.timezone.utc


def _bag(df):
    return [tuple(r) for r in df.collect()]


def test_change_ingest_lands_every_row_once(spark, sf0001, workdir):
    source = inputs.raw(spark, sf0001, "loc_pedido_locacao")
    for bound in [dt.datetime(2021, 1, 1, tzinfo=UTC), dt.datetime(2023, 1, 1, tzinfo=UTC)]:
        incremental.ingest_order_changes(spark, source, workdir, bound)
    mark = incremental.read_mark(spark, workdir)
    assert incremental.ingest_order_changes(spark, source, workdir, dt.datetime(2023, 1, 1, tzinfo=UTC)) == 0
    assert incremental.read_mark(spark, workdir) == mark
    incremental.ingest_order_changes(spark, source, workdir, None)
    assert incremental.ingest_order_changes(spark, source, workdir, None) == 0
    landed = incremental.read_ingested_changes(spark, workdir, source.columns)
    assert diff_rows(_bag(landed), _bag(source)) == []


def test_ingest_without_new_rows_leaves_the_folder_as_it_was(spark, sf0001, workdir):
    source = inputs.raw(spark, sf0001, "loc_pedido_locacao")
    incremental.ingest_order_changes(spark, source, workdir)
    table = f"{workdir}/ingestion/{incremental.CHANGES_TABLE}"
    before = sorted(glob.glob(f"{table}/**", recursive=True))
    assert incremental.ingest_order_changes(spark, source, workdir) == 0
    assert sorted(glob.glob(f"{table}/**", recursive=True)) == before


def test_failed_ingest_leaves_mark_and_table(spark, sf0001, workdir):
    source = inputs.raw(spark, sf0001, "loc_pedido_locacao")
    incremental.ingest_order_changes(spark, source, workdir, dt.datetime(2021, 1, 1, tzinfo=UTC))
    mark = incremental.read_mark(spark, workdir)
    before = incremental.read_ingested_changes(spark, workdir, source.columns).count()
    broken = source.withColumn("nr_pedido", F.when(F.lit(True), F.raise_error("source lost")).cast("bigint"))
    try:
        incremental.ingest_order_changes(spark, broken, workdir, None)
    except Exception:
        pass
    assert incremental.read_mark(spark, workdir) == mark
    assert incremental.read_ingested_changes(spark, workdir, source.columns).count() == before


def test_merge_equals_full_rebuild_for_any_cuts(spark, sf0001, tmp_path):
    raw = inputs.raw(spark, sf0001, "loc_pedido_locacao")
    expected = _bag(inputs.current_orders(spark, sf0001, remarks=True))
    yearly = [dt.datetime(y, 1, 1, tzinfo=UTC) for y in range(2020, 2026)]
    target = str(tmp_path / "a")
    merged = incremental.merge_in_batches(spark, raw, target, yearly)
    assert diff_rows(_bag(merged), expected) == []
    incremental.merge_order_batch(spark, raw, target)
    incremental.merge_order_batch(spark, raw, target)
    assert diff_rows(_bag(incremental.read_merged(spark, target)), expected) == []
    other = incremental.merge_in_batches(spark, raw, str(tmp_path / "b"),
                                         [dt.datetime(2022, 7, 1, tzinfo=UTC)])
    assert diff_rows(_bag(other), expected) == []


def test_merge_of_a_range_that_grew_since_equals_full_rebuild(spark, sf0001, tmp_path):
    raw = inputs.raw(spark, sf0001, "loc_pedido_locacao")
    cuts = [dt.datetime(2022, 6, 1, tzinfo=UTC), dt.datetime(2022, 7, 1, tzinfo=UTC)]
    half = raw.where(F.col("dt_atualizacao") < F.lit(dt.datetime(2022, 6, 15, tzinfo=UTC)))
    incremental.merge_in_batches(spark, half, str(tmp_path / "lake"), cuts)
    merged = incremental.merge_in_batches(spark, raw, str(tmp_path / "lake"), cuts)
    assert diff_rows(_bag(merged), _bag(inputs.current_orders(spark, sf0001, remarks=True))) == []


def _split_export(spark, sf0001, folder, parts):
    """Write the raw orders as several files, ordered by update time."""
    raw = inputs.raw(spark, sf0001, "loc_pedido_locacao")
    staged = f"{folder}_staging"
    raw.repartitionByRange(parts, "dt_atualizacao").write.parquet(staged)
    os.makedirs(folder, exist_ok=True)
    files = sorted(glob.glob(f"{staged}/part-*.parquet"))
    for i, path in enumerate(files):
        shutil.copy(path, f"{folder}/orders-{i:03d}.parquet")
    return raw, sorted(glob.glob(f"{folder}/orders-*.parquet"))


def test_landing_stream_is_exactly_once_across_restarts(spark, sf0001, tmp_path):
    landing = str(tmp_path / "landing")
    raw, files = _split_export(spark, sf0001, landing, 4)
    held_back = str(tmp_path / "held")
    os.makedirs(held_back)
    for path in files[2:]:
        shutil.move(path, held_back)
    # A made-up file whose order number is text: it must be set aside.
    spark.createDataFrame([("x",)], "nr_pedido string").write.parquet(str(tmp_path / "bad"))
    bad = glob.glob(str(tmp_path / "bad" / "part-*.parquet"))[0]
    shutil.copy(bad, f"{landing}/orders-bad.parquet")
    root = str(tmp_path / "lake")
    ingest.land_order_stream(spark, landing, root, files_per_batch=1)
    for path in glob.glob(f"{held_back}/*"):
        shutil.move(path, landing)
    landed = ingest.land_order_stream(spark, landing, root, files_per_batch=1)
    assert diff_rows(_bag(landed), _bag(raw)) == []
    rejected = ingest.read_rejected(spark, f"{root}/ingestion/loc_pedido_locacao_stream").collect()
    assert [os.path.basename(r.path) for r in rejected] == ["orders-bad.parquet"]


def test_state_stream_equals_batch(spark, sf0001, tmp_path):
    landing = str(tmp_path / "landing")
    _split_export(spark, sf0001, landing, 5)
    root = str(tmp_path / "state")
    current_versions.run_change_log(spark, landing, root, files_per_batch=2)
    current_versions.run_change_log(spark, landing, root, files_per_batch=2)
    changes = current_versions.read_change_log(spark, root)
    current = inputs.current_orders(spark, sf0001, remarks=True)
    daily = (current.where(F.col("cd_agencia").isNotNull() & F.col("dt_locacao").isNotNull())
             .groupBy("cd_agencia", F.to_date("dt_locacao").alias("dia"))
             .agg(F.count(F.lit(1)).alias("rentals"), F.sum("vl_total").alias("revenue")))
    assert diff_rows(_bag(current_versions.branch_daily_revenue_from_changes(changes)), _bag(daily)) == []
    latest = inputs.raw(spark, sf0001, "loc_pedido_locacao")
    latest = current_versions.latest_versions(latest)
    is_open = (F.upper(F.trim("status")) == "A") & F.col("dt_entrega").isNull()
    open_batch = (latest.where(is_open).groupBy("cd_agencia")
                  .agg(F.count(F.lit(1)).alias("open_rentals"), F.min("dt_locacao").alias("oldest_start")))
    assert diff_rows(_bag(current_versions.open_rentals_from_changes(changes)), _bag(open_batch)) == []


def test_watermark_drops_rows_arriving_too_late(spark, tmp_path):
    from rentlake.sources.schemas import declared_schema
    from rentlake.streaming import watermark

    schema = declared_schema("loc_pedido_locacao")
    landing = tmp_path / "landing"
    base = dt.datetime(2024, 5, 1, 10, tzinfo=UTC)

    def file(name, starts):
        rows = [(ord(name) * 10 + i, 1, 1, 7, 7, s, None, None, None, "A", None, s) for i, s in enumerate(starts)]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / name))
        part = glob.glob(str(tmp_path / name / "part-*.parquet"))[0]
        os.makedirs(landing, exist_ok=True)
        target = landing / f"{name}.parquet"
        shutil.copy(part, target)
        # Files arrive in name order: give them increasing modification times.
        stamp = 1_700_000_000 + ord(name) * 100
        os.utime(target, (stamp, stamp))

    file("a", [base, base + dt.timedelta(minutes=10)])
    # The same two orders, exported again.
    shutil.copy(landing / "a.parquet", landing / "a2.parquet")
    file("b", [base + dt.timedelta(days=5)])
    file("c", [base + dt.timedelta(days=6)])
    file("d", [base + dt.timedelta(minutes=20), base + dt.timedelta(days=10)])
    out = watermark.run_hourly_starts(spark, str(landing), str(tmp_path / "out"), str(tmp_path / "ck"),
                                      lateness="1 day")
    got = {(r.hour_start.replace(tzinfo=None), r.starts) for r in out.collect()}
    # The 10:20 start in file d arrives after the watermark passed its hour: dropped.
    # The last hour is there although no later row closes it.
    assert got == {(base.replace(tzinfo=None), 2), *(((base + dt.timedelta(days=d)).replace(tzinfo=None), 1)
                                                     for d in (5, 6, 10))}


@pytest.fixture(scope="module")
def export_in_parts(spark, sf0001, tmp_path_factory):
    """An export whose order table is a folder of files."""
    folder = str(tmp_path_factory.mktemp("export"))
    spark.read.parquet(f"{sf0001}/loc_pedido_locacao.parquet").repartition(3).write.parquet(f"{folder}/loc_pedido_locacao.parquet")
    return folder


def _same_from_parts(run, spark, whole, parts):
    expected = _bag(run(spark, whole))
    assert expected and diff_rows(_bag(run(spark, parts)), expected) == []


def test_landing_takes_an_export_in_parts(spark, sf0001, export_in_parts):
    _same_from_parts(ingest.run_streaming_order_ingest, spark, sf0001, export_in_parts)


def test_daily_revenue_takes_an_export_in_parts(spark, sf0001, export_in_parts):
    _same_from_parts(current_versions.run_streaming_branch_daily_revenue, spark, sf0001, export_in_parts)


def test_hourly_starts_take_an_export_in_parts(spark, sf0001, export_in_parts):
    from rentlake.streaming import watermark

    _same_from_parts(watermark.run_streaming_hourly_starts_watermarked, spark, sf0001, export_in_parts)


def test_open_rentals_take_an_export_in_parts(spark, sf0001, export_in_parts):
    _same_from_parts(current_versions.run_streaming_open_rentals_state, spark, sf0001, export_in_parts)


def test_merge_rewrites_a_row_once_for_each_level(spark, sf0001, tmp_path):
    raw = inputs.raw(spark, sf0001, "loc_pedido_locacao")
    target = str(tmp_path / "merged")
    for i in range(12):
        incremental.merge_order_batch(spark, raw.where(F.col("nr_pedido") % 12 == i), target, compact_every=4)
    written = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").parquet(target)
    orders = raw.select("nr_pedido").distinct().count()
    assert orders and written.count() == 2 * orders and incremental.read_merged(spark, target).count() == orders
