"""Per-table job reports: one row per output with status, rows written and error."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("error", T.StringType()),
])

OK, FAILED, SKIPPED = "ok", "failed", "skipped"


@dataclass
class Outcome:
    table_name: str
    status: str
    row_count: int | None = None
    error: str | None = None

    def as_row(self) -> tuple:
        return (self.table_name, self.status, self.row_count, self.error)


def describe_error(exc: BaseException, secrets: tuple[str, ...] = ()) -> str:
    """The whole error message, with any secret values masked."""
    text = f"{type(exc).__name__}: {exc}"
    for secret in sorted(filter(None, secrets), key=len, reverse=True):
        text = text.replace(secret, "***")
    return text


def report_frame(spark: SparkSession, outcomes: list[Outcome]) -> DataFrame:
    """The outcomes as a report DataFrame (one row per output table)."""
    return spark.createDataFrame([o.as_row() for o in outcomes], REPORT_SCHEMA)
