"""Compare a Spark DataFrame with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with one view per Parquet table of ``folder``.

    The connection runs in a zone away from UTC, so statements must state
    their calendar fields in UTC themselves.
    """
    con = duckdb.connect()
    con.execute("SET TimeZone = 'America/Sao_Paulo'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def diff_rows(spark_rows, sql_rows, limit: int = 5) -> list[str]:
    """Differences between two bags of rows (empty when equal)."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in sql_rows), key=_key)
    problems = []
    if len(left) != len(right):
        problems.append(f"row counts differ: spark {len(left)} sql {len(right)}")
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"spark {a} != sql {b}")
            if len(problems) >= limit:
                break
    return problems


def compare(df, con: duckdb.DuckDBPyConnection, sql: str) -> list[str]:
    """Differences between ``df`` and ``sql`` (same column order)."""
    spark_rows = [tuple(r) for r in df.collect()]
    sql_rows = con.execute(sql).fetchall()
    cols = con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description
    names = [c[0] for c in cols]
    problems = []
    if [n.lower() for n in names] != [c.lower() for c in df.columns]:
        problems.append(f"columns differ: spark {df.columns} sql {names}")
    return problems + diff_rows(spark_rows, sql_rows)
