"""Reading source tables and lake layers, and replacing lake tables.

A lake table is an unpartitioned Parquet folder at ``<root>/<layer>/<table>``.
Layers are ``ingestion`` (raw copies), ``organization`` (cleansed) and
``query`` (extracts, dimensions, facts).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

INGESTION = "ingestion"
ORGANIZATION = "organization"
QUERY = "query"
LAYERS = (INGESTION, ORGANIZATION, QUERY)


def table_path(root: str, layer: str, table: str) -> str:
    """Folder of ``table`` in ``layer`` under lake ``root``."""
    return f"{root.rstrip('/')}/{layer}/{table}"


def read_exported_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one table of a Parquet export, stored as ``<folder>/<table>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def read_lake_table(spark: SparkSession, root: str, layer: str, table: str) -> DataFrame:
    """Read one lake table by layer and name, from merged files where it has them."""
    from rentlake.sources.filesets import read_table

    return read_table(spark, table_path(root, layer, table))


def exported_files(spark: SparkSession, folder: str, table: str) -> tuple[str, str]:
    """Folder and name pattern of the files of an exported table, which is one Parquet file or a folder of them."""
    path = f"{folder.rstrip('/')}/{table}.parquet"
    _, hpath, fs = _fs(spark, path)
    return (path, "*") if fs.getFileStatus(hpath).isDirectory() else (folder, f"{table}.parquet")


def overwrite_table(df: DataFrame, path: str, partition_by: Iterable[str] = ()) -> int:
    """Replace the Parquet table at ``path`` with ``df``; return the rows written.

    The count is observed while the rows are written, so the plan runs once.
    With ``partition_by``, only the partitions present in ``df`` are replaced
    (dynamic partition overwrite); other partitions stay untouched.
    """
    observation = Observation("rows_written")
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode("overwrite")
    cols = list(partition_by)
    if cols:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*cols)
    writer.parquet(path)
    return int(observation.get["rows"])


def append_table(df: DataFrame, path: str) -> int:
    """Append ``df`` to the Parquet table at ``path``; return the rows written."""
    observation = Observation("rows_appended")
    df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(path)
    return int(observation.get["rows"])


def jdbc_scan(spark: SparkSession, url: str, table: str,
              properties: Mapping[str, str] | None = None,
              partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None,
              fetch_size: int = 10_000) -> DataFrame:
    """Read a whole database table over JDBC with its own schema.

    ``properties`` carries driver, user, password and SSL options; they are
    passed to the reader only and never logged.  Large tables should name a
    numeric ``partition_column`` with bounds, so that ``num_partitions``
    executors read disjoint key ranges in parallel; rows outside the bounds
    still land in the first or last partition, so the table is read whole.
    """
    reader = (spark.read.format("jdbc")
              .option("url", url)
              .option("dbtable", table)
              .option("fetchsize", str(fetch_size)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partition column needs bounds and a partition count")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` that do not start with ``_`` or ``.``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    names = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and not name.startswith(("_", ".")):
            names.append(name)
    return sorted(names)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def qualified(spark: SparkSession, path: str) -> str:
    """The whole address of ``path``, with the scheme of its file system."""
    _, hpath, fs = _fs(spark, path)
    return str(fs.makeQualified(hpath).toString())


def publish_folder(spark: SparkSession, written: str, target: str) -> None:
    """Make a folder written elsewhere on the same file system visible as ``target``, in one step."""
    jvm, path, fs = _fs(spark, target)
    if fs.exists(path) or not fs.rename(jvm.org.apache.hadoop.fs.Path(written), path):
        raise FileExistsError(target)


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file that must not exist yet, atomically.

    The text goes to a uniquely named sibling first, which is then renamed;
    readers see either no file or the whole file.  Existing files are never
    replaced.
    """
    import uuid

    jvm, target, fs = _fs(spark, path)
    if fs.exists(target):
        raise FileExistsError(path)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.inprogress")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(target) or not fs.rename(tmp, target):
        raise FileExistsError(path)


def write_commit(spark: SparkSession, folder: str, seq: int, payload: dict) -> None:
    """Record commit ``seq`` of a table as ``<folder>/<seq>.json`` (append-only)."""
    import json

    write_new_text(spark, f"{folder.rstrip('/')}/{seq:020d}.json", json.dumps(payload))


def latest_commit(spark: SparkSession, folder: str) -> dict | None:
    """The payload of the highest commit in ``folder``, or ``None`` before the first."""
    import json

    _, hpath, fs = _fs(spark, folder)
    if not fs.exists(hpath):
        return None
    seqs = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.endswith(".json") and name[:-5].isdigit():
            seqs.append(int(name[:-5]))
    if not seqs:
        return None
    return json.loads(read_text(spark, f"{folder.rstrip('/')}/{max(seqs):020d}.json"))


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or ``None`` when it does not exist."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(conf)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()
