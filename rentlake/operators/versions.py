"""Order versions: the current version of each key and the validity history.

The source exports every change of an order as a new row.  The current
version of a key is its row with the greatest update time; when distinct rows
share that time, the greatest row wins, comparing the remaining columns in
table order with nulls lowest and strings by code point.  That is exactly
Spark's ordering of a struct of those columns, so the winner is a ``max`` of
a struct: a hash-partitioned aggregate with map-side combining, which does
not depend on row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.operators.ordered import neighbours_in_key


def version_order_columns(df: DataFrame, key: str, updated: str) -> list[str]:
    """The columns compared to order versions: update time, then the rest in table order."""
    return [updated] + [c for c in df.columns if c not in (key, updated)]


def version_struct(df: DataFrame, key: str, updated: str) -> Column:
    """A struct whose ordering is the version ordering of the rows of one key."""
    return F.struct(*[F.col(c) for c in version_order_columns(df, key, updated)])


def latest_versions(raw: DataFrame, key: str = "nr_pedido",
                    updated: str = "dt_atualizacao") -> DataFrame:
    """One row per ``key``: its current version, values unchanged, columns in table order."""
    winner = raw.groupBy(key).agg(F.max(version_struct(raw, key, updated)).alias("__v"))
    return winner.select(*[F.col(key) if c == key else F.col(f"__v.`{c}`").alias(c)
                           for c in raw.columns])


def version_history(raw: DataFrame, key: str = "nr_pedido",
                    updated: str = "dt_atualizacao") -> DataFrame:
    """Each distinct row of a key with its position and validity interval.

    Adds ``version`` (1, 2, ... in version order), ``valid_from`` (its update
    time), ``valid_to`` (the next version's update time, null for the last)
    and ``is_current``.  Rows are ordered within a key without sending the
    whole key to one task, so a key with very many versions is still split.
    """
    distinct = raw.dropDuplicates()
    order = version_order_columns(raw, key, updated)
    ranked = neighbours_in_key(distinct, key, order, [updated])
    return ranked.select(*raw.columns, F.col("position").alias("version"),
                         F.col(updated).alias("valid_from"), F.col(f"next_{updated}").alias("valid_to"),
                         F.col("is_last").alias("is_current"))
