"""Incremental loads of the order table: change ingestion and current-version merge.

Both jobs make their data visible in one last step, so a stopped or failed
run leaves the table unchanged and a rerun repeats nothing:

* :func:`ingest_order_changes` appends the rows updated after the stored
  high-water mark as a new load folder, whose name holds the new mark;
* :func:`merge_order_batch` upserts one batch of changes into a versioned
  current-orders table; the winner rule is a maximum, so merging a batch
  twice, or batches cut differently, gives the same table.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rentlake.operators.cleanse import cleanse_columns, with_rental_length
from rentlake.operators.versions import latest_versions, version_struct
from rentlake.session import new_work_dir, use_utc
from rentlake.sources.lake import (INGESTION, ORGANIZATION, exists, latest_commit, list_dirs, overwrite_table,
                                   publish_folder, read_lake_table, table_path, write_commit)

CHANGES_TABLE = "loc_pedido_locacao_changes"
MERGED_TABLE = "loc_pedido_locacao_merged"

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def month_starts(first: dt.datetime, last: dt.datetime) -> list[dt.datetime]:
    """UTC month starts after ``first`` up to and including the one after ``last``."""
    cur = dt.datetime(first.year, first.month, 1, tzinfo=dt.timezone.utc)
    end = last if last.tzinfo else last.replace(tzinfo=dt.timezone.utc)
    out = []
    while True:
        cur = dt.datetime(cur.year + (cur.month == 12), cur.month % 12 + 1, 1, tzinfo=dt.timezone.utc)
        out.append(cur)
        if cur > end:
            return out


def update_range(orders: DataFrame, updated: str = "dt_atualizacao") -> tuple:
    """Earliest and latest update time (one small aggregate)."""
    row = orders.agg(F.min(updated), F.max(updated)).first()
    return row[0], row[1]


# ---------------------------------------------------------------- change ingestion

def read_mark(spark: SparkSession, lake_root: str, table: str = CHANGES_TABLE) -> int | None:
    """The high-water mark, in microseconds since 1970: the greatest update time ingested so far."""
    loads = list_dirs(spark, table_path(lake_root, INGESTION, table))
    return max((int(name.removeprefix("load=")) for name in loads), default=None)


def ingest_order_changes(spark: SparkSession, source: DataFrame, lake_root: str,
                         upper_bound: dt.datetime | None = None,
                         table: str = CHANGES_TABLE, updated: str = "dt_atualizacao") -> int:
    """Append source rows updated after the mark and at most ``upper_bound``; return rows appended.

    The rows are written aside and then renamed to ``load=<mark>``, which
    adds them to the table and stores the new mark in one step.  A run that fails, or
    finds no rows, changes neither.
    """
    mark = read_mark(spark, lake_root, table)
    rows = source
    if mark is not None:
        rows = rows.where(F.col(updated) > F.lit(_EPOCH + dt.timedelta(microseconds=mark)))
    if upper_bound is not None:
        rows = rows.where(F.col(updated) <= F.lit(upper_bound if upper_bound.tzinfo
                                                  else upper_bound.replace(tzinfo=dt.timezone.utc)))
    if rows.isEmpty():
        return 0
    base = table_path(lake_root, INGESTION, table)
    aside = f"{base}/_unfinished/{uuid.uuid4().hex}"
    seen = Observation("load")
    rows.observe(seen, F.count(F.lit(1)).alias("n"),
                 F.max(F.unix_micros(F.col(updated))).alias("mark")).write.parquet(aside)
    publish_folder(spark, aside, f"{base}/load={seen.get['mark']}")
    return int(seen.get["n"])


def read_ingested_changes(spark: SparkSession, lake_root: str, columns: list[str],
                          table: str = CHANGES_TABLE) -> DataFrame:
    """All rows ingested into the change table."""
    return read_lake_table(spark, lake_root, INGESTION, table).select(*columns)


def ingest_by_month(spark: SparkSession, source: DataFrame, lake_root: str) -> None:
    """Ingest a source's orders by monthly update-time bounds, then a final unbounded run."""
    for bound in [*month_starts(*update_range(source)), None]:
        ingest_order_changes(spark, source, lake_root, bound)


def run_incremental_order_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the export's orders by monthly update-time bounds, then a final unbounded run."""
    use_utc(spark)
    source = spark.read.parquet(f"{source_dir.rstrip('/')}/loc_pedido_locacao.parquet")
    root = new_work_dir(spark, "lake")
    ingest_by_month(spark, source, root)
    return read_ingested_changes(spark, root, source.columns)


# ---------------------------------------------------------------- current-version merge
#
# The current-orders table is kept merge-on-read: change sets of the batches,
# each holding the batch's latest version per order.  The table is, per order,
# the version that wins the latest-version rule over all of them.  That rule is a maximum, so
# a batch merges without reading the table, merging a batch twice changes
# nothing, and the order or cut of batches does not matter.  Every
# ``compact_every`` change sets become one of the next level, and so do those,
# so that a row is rewritten once for each level and not with every later
# compaction.  Each write goes to a new folder and becomes visible with its commit file.
# Tables from before there were levels also have a base snapshot.


def _commits(target: str) -> str:
    return f"{target}/_commits"


def _stored(orders_latest: DataFrame) -> DataFrame:
    """Cleansed current rows plus the raw version key used to compare later changes."""
    keyed = orders_latest.withColumn("__version", version_struct(orders_latest, "nr_pedido",
                                                                 "dt_atualizacao"))
    return with_rental_length(cleanse_columns(keyed))


def _state(spark: SparkSession, target: str) -> dict:
    return latest_commit(spark, _commits(target)) or {"seq": 0, "base": None, "changes": []}


def is_merged(spark: SparkSession, target: str) -> bool:
    """Whether ``target`` is a table merged from batches, to be read by :func:`read_merged`."""
    return exists(spark, _commits(target))


def _current_view(spark: SparkSession, target: str, state: dict) -> DataFrame | None:
    folders = ([state["base"]] if state["base"] else []) + state["changes"]
    return _winners(spark, target, folders) if folders else None


def _winners(spark: SparkSession, target: str, folders: list[str]) -> DataFrame:
    """The winning version of each order in some change sets."""
    rows = spark.read.parquet(*[f"{target}/{f}" for f in folders])
    cols = [c for c in rows.columns if c != "nr_pedido"]
    best = rows.groupBy("nr_pedido").agg(F.max(F.struct(*[F.col(c) for c in ["__version"] + [
        c for c in cols if c != "__version"]])).alias("__best"))
    return best.select("nr_pedido", *[F.col(f"__best.`{c}`").alias(c) for c in cols])


def _level(folder: str) -> int:
    """How often the rows of a change set were compacted, by its folder."""
    return int(folder.split("/")[0].removeprefix("level-")) if folder.startswith("level-") else 0


def merge_order_batch(spark: SparkSession, batch: DataFrame, target: str,
                      compact_every: int = 12) -> None:
    """Upsert one batch of raw order rows into the current-orders table at ``target``.

    Rows of the batch compete by the latest-version rule among themselves
    and, when the table is read, with the stored rows of the same order;
    unseen orders are inserted and nothing is deleted.  Merging rows again
    changes nothing, so a batch may overlap or repeat earlier ones.
    """
    state = _state(spark, target)
    seq = state["seq"] + 1
    folder = f"changes/{seq:06d}-{uuid.uuid4().hex[:8]}"
    overwrite_table(_stored(latest_versions(batch)), f"{target}/{folder}")
    changes, level = state["changes"] + [folder], 0
    while len(full := [c for c in changes if _level(c) == level]) >= max(compact_every, 2):
        level += 1
        folder = f"level-{level}/{seq:06d}-{uuid.uuid4().hex[:8]}"
        overwrite_table(_winners(spark, target, full), f"{target}/{folder}")
        changes = [c for c in changes if c not in full] + [folder]
    write_commit(spark, _commits(target), seq, {"seq": seq, "base": state["base"], "changes": changes})


def read_merged(spark: SparkSession, target: str) -> DataFrame:
    """The current-orders table as of the last commit, without the internal version key."""
    view = _current_view(spark, target, _state(spark, target))
    if view is None:
        raise FileNotFoundError(f"nothing merged into {target}")
    return view.drop("__version")


def merge_in_batches(spark: SparkSession, raw_orders: DataFrame, target: str,
                     cuts: list[dt.datetime], updated: str = "dt_atualizacao") -> DataFrame:
    """Split ``raw_orders`` at the ``cuts`` by update time and merge the batches in order."""
    edges = [None] + sorted(c if c.tzinfo else c.replace(tzinfo=dt.timezone.utc) for c in cuts) + [None]
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(updated) >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col(updated) < F.lit(hi))
        merge_order_batch(spark, raw_orders.where(cond), target)
    return read_merged(spark, target)


def run_incremental_order_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the export's orders batch by batch, cut at each UTC month start."""
    use_utc(spark)
    raw = spark.read.parquet(f"{source_dir.rstrip('/')}/loc_pedido_locacao.parquet")
    first, last = update_range(raw)
    target = table_path(new_work_dir(spark, "lake"), ORGANIZATION, MERGED_TABLE)
    return merge_in_batches(spark, raw, target, month_starts(first, last))


def _sql():
    from rentlake.plans.inputs import CURRENT_ORDERS_SQL
    return CURRENT_ORDERS_SQL


#: DuckDB statement of the merged table after the last batch: the cleansed current orders.
INCREMENTAL_ORDER_MERGE_SQL = _sql()

#: DuckDB statement of the ingested change table after the final run: every raw row once.
INCREMENTAL_ORDER_INGEST_SQL = "SELECT * FROM loc_pedido_locacao"
