"""Merging the small files of lake tables into few large ones, without changing a row.

Many small loads leave many small files, which are slow to list and to read.
Small files of a table, or of each of its partitions, are rewritten together.
The original files stay until the table is next replaced; see
:mod:`rentlake.sources.filesets` for what readers see.
"""

from __future__ import annotations

import uuid
from collections import defaultdict

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rentlake.jobs import incremental, layers
from rentlake.plans import inputs
from rentlake.session import new_work_dir, use_utc
from rentlake.sources import filesets
from rentlake.sources.filesets import MERGED, MergedFiles
from rentlake.sources.lake import LAYERS

TARGET_BYTES = 128 * 1024 * 1024

#: Partition columns that only tell loads apart, so that files of different loads may become one.
LOAD_COLUMNS = ("load",)


def _partition(name: str, base: str = "") -> tuple[str, ...]:
    """The partition folders of a file, without those of loads."""
    folders = name.removeprefix(f"{base}/").split("/")[:-1]
    return tuple(f for f in folders if "=" in f and f.partition("=")[0] not in LOAD_COLUMNS)


def _merge(spark: SparkSession, path: str, names: list[str], merged: list[MergedFiles], columns: list[str],
           parts: int) -> list[MergedFiles]:
    """Rewrite files into ``parts`` files for each partition; returns them by partition."""
    rows = filesets.read_files(spark, path, names, merged)
    expected, seen = rows.count(), Observation("merged")
    if columns:
        salt = F.pmod(F.monotonically_increasing_id(), F.lit(parts))
        spread = rows.repartition(*columns, salt) if parts > 1 else rows.repartition(*columns)
    else:
        spread = rows.coalesce(parts)
    folder = f"{MERGED}/{uuid.uuid4().hex}"
    writer = spread.observe(seen, F.count(F.lit(1)).alias("rows")).write
    (writer.partitionBy(*columns) if columns else writer).parquet(f"{path}/{folder}")
    if seen.get["rows"] != expected:
        raise RuntimeError(f"{path} changed while its files were merged")
    by_partition: dict[tuple, MergedFiles] = defaultdict(lambda: MergedFiles(folder, {}, []))
    for name, size in filesets.data_files(spark, f"{path}/{folder}").items():
        by_partition[_partition(name)].files[f"{folder}/{name}"] = size
    for name in [*names, *(n for m in merged for n in m.replaces)]:
        by_partition[_partition(name)].replaces.append(name)
    return list(by_partition.values())


def compact_table(spark: SparkSession, path: str, target_bytes: int = TARGET_BYTES) -> tuple[int, int, int]:
    """Merge a table's files below ``target_bytes``; returns its rows, and its files before and after.

    A partition whose small files fit into no fewer files, or were all merged
    before, is left as it is.  Loads that arrive meanwhile stay files of their own.
    """
    files, merged = filesets.current_files(spark, path)
    small: dict[tuple, list[str]] = defaultdict(list)
    for name, size in files.items():
        if size < target_bytes:
            small[_partition(name)].append(name)
    earlier: dict[tuple, list[MergedFiles]] = defaultdict(list)
    for entry in merged:
        if max(entry.files.values(), default=0) < target_bytes:
            earlier[_partition(next(iter(entry.files)), entry.folder)].append(entry)

    todo: dict[int, list[tuple]] = defaultdict(list)
    for partition, names in small.items():
        sizes = [files[n] for n in names] + [s for m in earlier[partition] for s in m.files.values()]
        parts = max(1, -(-sum(sizes) // target_bytes))
        if len(sizes) > parts:
            todo[parts].append(partition)
    before = len(files) + sum(len(m.files) for m in merged)
    for parts, partitions in todo.items():
        names = [n for p in partitions for n in small[p]]
        old = [m for p in partitions for m in earlier[p]]
        columns = [f.partition("=")[0] for f in partitions[0]]
        merged = [m for m in merged if m not in old] + _merge(spark, path, names, old, columns, parts)
        filesets.commit(spark, path, merged)
        files = {name: size for name, size in files.items() if name not in set(names)}
    after = len(files) + sum(len(m.files) for m in merged)
    return filesets.read_table(spark, path).count(), before, after


def compact_lake(spark: SparkSession, lake_root: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge the small files of every table of a lake; one row for each table.

    Returns ``table_path`` relative to the root, ``row_count``, ``files_before`` and
    ``files_after``.  Tables merged from batches are left out, since they rewrite themselves.
    """
    report = []
    for layer in LAYERS:
        base = f"{lake_root.rstrip('/')}/{layer}"
        for table in layers.tables_below(spark, base):
            if not incremental.is_merged(spark, f"{base}/{table}"):
                report.append((f"{layer}/{table}", *compact_table(spark, f"{base}/{table}", target_bytes)))
    return spark.createDataFrame(report, "table_path string, row_count bigint, files_before bigint, files_after bigint")


def lake_of_loads(spark: SparkSession, source_dir: str) -> str:
    """A fresh lake with raw tables, the monthly loads of changed orders and the export of orders by month."""
    use_utc(spark)
    root = new_work_dir(spark, "lake")
    layers.ingest_layer(spark, layers.parquet_export_reader(spark, source_dir), root, strict=True)
    incremental.ingest_by_month(spark, inputs.raw(spark, source_dir, "loc_pedido_locacao"), root)
    layers.export_orders_by_month(spark, inputs.cleansed_orders(spark, source_dir), root)
    return root


def run_compact_lake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a lake from many loads and merge its small files."""
    return compact_lake(spark, lake_of_loads(spark, source_dir))
