"""Which data files make up a lake table, once some of them were merged into larger ones.

Merged files lie in ``<table>/_merged/``, a folder that plain Parquet readers
skip: they go on reading the original files, which stay.  A commit file
lists which files stand for which others, and :func:`read_table` follows the
latest one.  Either way a reader sees every row once, also while files are
merged or after a stop.  Files that come later, such as new loads, are part of the
table at once.  Where an original file is gone, because its partition was
replaced, what was merged from it no longer counts.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.sources.lake import exists, latest_commit, qualified, write_commit

MERGED = "_merged"


@dataclass
class MergedFiles:
    """Files of one write below ``folder`` that stand for the files ``replaces``; names are relative to the table."""

    folder: str
    files: dict[str, int]
    replaces: list[str]


def data_files(spark: SparkSession, folder: str) -> dict[str, int]:
    """Sizes of the visible files below a folder, by relative name; Spark lists large folders in parallel."""
    base = qualified(spark, folder)
    found = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(base)
             .select("path", "length").collect())
    return {row.path[len(base) + 1:]: row.length for row in found}


def current_files(spark: SparkSession, path: str) -> tuple[dict[str, int], list[MergedFiles]]:
    """The original files that still count, with their sizes, and the merged ones."""
    files = data_files(spark, path)
    state = latest_commit(spark, f"{path}/{MERGED}") or {"merged": []}
    merged = [m for m in (MergedFiles(**entry) for entry in state["merged"]) if set(m.replaces) <= set(files)]
    replaced = {name for m in merged for name in m.replaces}
    return {name: size for name, size in files.items() if name not in replaced}, merged


def commit(spark: SparkSession, path: str, merged: list[MergedFiles]) -> None:
    """Make ``merged`` the merged files of the table, in one step."""
    folder = f"{path}/{MERGED}"
    seq = (latest_commit(spark, folder) or {"seq": 0})["seq"] + 1
    write_commit(spark, folder, seq, {"seq": seq, "merged": [asdict(m) for m in merged]})


def read_files(spark: SparkSession, path: str, names: list[str], merged: list[MergedFiles]) -> DataFrame:
    """The rows of some of a table's files, with the columns of the whole table in their order."""
    whole = spark.read.parquet(path).schema
    parts = [(path, [f"{path}/{name}" for name in names])] if names else []
    for folder in dict.fromkeys(m.folder for m in merged):
        parts.append((f"{path}/{folder}", [f"{path}/{name}" for m in merged if m.folder == folder for name in m.files]))
    rows = None
    for base, files in parts:
        part = spark.read.option("basePath", base).parquet(*files)
        part = part.select(*(F.col(f"`{c.name}`").cast(c.dataType).alias(c.name) for c in whole))
        rows = part if rows is None else rows.unionByName(part)
    return spark.createDataFrame([], whole) if rows is None else rows


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """A lake table from its current files."""
    if not exists(spark, f"{path}/{MERGED}"):
        return spark.read.parquet(path)
    files, merged = current_files(spark, path)
    return read_files(spark, path, sorted(files), merged)
