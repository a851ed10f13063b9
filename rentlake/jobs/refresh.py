"""The whole lake refresh: ingestion, cleansing, extracts and the three marts, resumable.

Every finished output is recorded in a run log under ``<root>/_runs/<run_id>/``
right after its write succeeds.  Rerunning with the same ``run_id`` after a
stop skips recorded outputs (reporting them ok with their recorded counts)
and redoes the rest; an output that was being written when the run stopped
is simply overwritten, so no partial or duplicated table survives.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rentlake.jobs import layers
from rentlake.jobs.report import FAILED, OK, SKIPPED, describe_error
from rentlake.sources.lake import (INGESTION, ORGANIZATION, QUERY, overwrite_table, read_text,
                                   table_path, write_new_text)
from rentlake.sources.schemas import SOURCE_TABLES

REFRESH_SCHEMA = T.StructType([
    T.StructField("stage", T.StringType()), T.StructField("table_name", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("row_count", T.LongType()),
    T.StructField("error", T.StringType()),
])

STAGES = ("ingestion", "organization", "query", layers.RENTAL, layers.REVENUE, layers.PERFORMANCE)


def _marker(root: str, run_id: str, stage: str, table: str) -> str:
    safe = re.sub(r"[^A-Za-z0-9_.-]", "_", table)
    return f"{root.rstrip('/')}/_runs/{run_id}/{stage}__{safe}.json"


def lake_refresh(spark: SparkSession, read_source: layers.TableReader, lake_root: str,
                 run_id: str, tables: list[str] | None = None,
                 secrets: tuple[str, ...] = ()) -> DataFrame:
    """Run the six stages in order; return one report row per output."""
    secrets = (*secrets, *getattr(read_source, "secrets", ()))
    listed = tables or SOURCE_TABLES
    rows: list[tuple] = []
    done: dict[tuple[str, str], bool] = {}

    def step(stage: str, table: str, build, path: str, needs: list[tuple[str, str]]) -> None:
        marker = _marker(lake_root, run_id, stage, table)
        recorded = read_text(spark, marker)
        if recorded is not None:
            rows.append((stage, table, OK, json.loads(recorded)["row_count"], None))
            done[(stage, table)] = True
            return
        missing = [f"{s}/{t}" for s, t in needs if not done.get((s, t), False)]
        if missing:
            rows.append((stage, table, SKIPPED, None, "input failed: " + ", ".join(missing)))
            done[(stage, table)] = False
            return
        try:
            count = overwrite_table(build(), path)
        except Exception as exc:
            rows.append((stage, table, FAILED, None, describe_error(exc, secrets)))
            done[(stage, table)] = False
            return
        write_new_text(spark, marker, json.dumps({"row_count": count}))
        rows.append((stage, table, OK, count, None))
        done[(stage, table)] = True

    for table in listed:
        step("ingestion", table, lambda t=table: read_source(t),
             table_path(lake_root, INGESTION, table), [])
    for table in listed:
        needs = [("ingestion", table)] + ([("ingestion", "loc_modelo")] if table == "loc_veiculo" else [])
        step("organization", table, lambda t=table: layers.cleansed_for_layer(spark, lake_root, t),
             table_path(lake_root, ORGANIZATION, table), needs)
    for name, reads, build in layers.query_extracts(spark, lake_root, listed):
        step("query", name, build, table_path(lake_root, QUERY, name), [("organization", t) for t in reads])
    for mart in (layers.RENTAL, layers.REVENUE, layers.PERFORMANCE):
        own = layers.MART_INPUTS[mart]
        for table, build in layers.mart_builders(spark, lake_root, mart):
            needs = [(mart if t in own else "organization", t) for t in own[table]]
            step(mart, table, build, table_path(lake_root, QUERY, f"{mart}/{table}"), needs)
    return spark.createDataFrame(rows, REFRESH_SCHEMA)


def run_lake_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh a fresh lake from the export through all six stages; return the report."""
    from rentlake.session import new_work_dir
    return lake_refresh(spark, layers.parquet_export_reader(spark, source_dir),
                        new_work_dir(spark, "lake"), run_id="refresh")


def _refresh_sql() -> str:
    stages = [("ingestion", layers.INGEST_LAYER_SQL), ("organization", layers.ORGANIZE_LAYER_SQL),
              ("query", layers.QUERY_LAYER_SQL)]
    stages += [(mart, layers.report_sql(tables)) for mart, tables in layers.mart_table_sql().items()]
    return " UNION ALL ".join(f"SELECT '{stage}' AS stage, * FROM ({body})" for stage, body in stages)


#: DuckDB statement of a complete refresh's report.
LAKE_REFRESH_SQL = _refresh_sql()
