"""Session settings the library relies on, and shared folders for job output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job expects.  Calendar fields (year, month, day) are UTC.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.caseSensitive": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def cluster_conf(input_bytes: int, executors: int, cores_per_executor: int,
                 partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Settings that size scan and shuffle partitions for a given input volume.

    Scans split files into ``partition_bytes`` pieces; shuffles start with
    enough partitions for the whole input at that size (at least two waves
    of tasks) and let adaptive execution coalesce small ones and split
    skewed ones, so a partition stays well inside one task's memory.
    """
    slots = executors * cores_per_executor
    shuffle = max(2 * slots, -(-input_bytes // partition_bytes))
    return {
        **RECOMMENDED_CONF,
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(partition_bytes // 4),
    }


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Time-zone aware expressions take the zone when a DataFrame is analysed,
    so this must run before a plan that derives calendar fields is built.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is ``spark.checkpoint.dir`` as the session names it.  Only a local
    session without that setting gets a fresh private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach"
        )
    path = tempfile.mkdtemp(prefix="rentlake-ckpt-")
    sc.setCheckpointDir(path)
    return path


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under :func:`shared_dir` for one run's output."""
    return f"{shared_dir(spark)}/rentlake/{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python's os functions can use the path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return path


def build_session(app_name: str = "rentlake", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


__all__ = ["RECOMMENDED_CONF", "cluster_conf", "use_utc", "shared_dir", "new_work_dir",
           "local_path", "build_session", "ship_package"]


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers of a local session.

    Cluster deployments install the package on every executor; a local
    session whose Python workers may start outside the package's folder
    gets a zip of it through ``addPyFile`` (once per application).
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if not sc.master.startswith("local") or sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="rentlake-pkg-"), "rentlake.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
