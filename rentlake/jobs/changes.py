"""Comparing two full copies of a table, taken at different times, row by row.

The copies are compared as a tree of digests: first of ranges of keys, then of the keys in
ranges that differ, and only then of rows.  Digests are sums of row hashes, so neither the order of
rows nor their split into files matters.  Whole rows are only shuffled where keys differ, and the ranges
that are equal are not read again where files hold neighbouring keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Ranges of keys at the top of the tree; their digests pass through the driver.
RANGES = 4096
#: Runs of neighbouring ranges that a scan is limited to; further ones are joined into the nearest run.
MAX_RUNS = 64

_COUNT, _LOW, _HIGH = "n", "low", "high"


def _row_hash(columns: list[str]) -> Column:
    """A hash of all columns that tells nulls from one another."""
    nulls = F.concat(*(F.when(F.col(f"`{c}`").isNull(), "1").otherwise("0") for c in columns))
    return F.xxhash64(*(F.col(f"`{c}`") for c in columns), nulls)


def _digests(rows: DataFrame, group: Column, columns: list[str], name: str) -> DataFrame:
    """Count and hash sums of each group, in two halves so that sums cannot overflow."""
    hashed = rows.select(group.alias("part"), _row_hash(columns).alias("h"))
    return hashed.groupBy("part").agg(
        F.count(F.lit(1)).alias(f"{name}_{_COUNT}"), F.sum(F.col("h").bitwiseAND(0xFFFFFFFF)).alias(f"{name}_{_LOW}"),
        F.sum(F.shiftrightunsigned("h", 32)).alias(f"{name}_{_HIGH}"))


def _differing(before: DataFrame, after: DataFrame, group: Column, columns: list[str]) -> DataFrame:
    """Groups whose digests differ, with their rows in both copies."""
    left = _digests(before, group, columns, "before")
    right = _digests(after, group, columns, "after").withColumnRenamed("part", "other")
    same = reduce(Column.__and__, [F.col(f"before_{x}").eqNullSafe(F.col(f"after_{x}")) for x in (_COUNT, _LOW, _HIGH)])
    return (left.join(right, F.col("part").eqNullSafe(F.col("other")), "full").where(~same)
            .select(F.coalesce("part", "other").alias("part"), F.coalesce("before_n", F.lit(0)).alias("before_n"),
                    F.coalesce("after_n", F.lit(0)).alias("after_n")))


def _runs(parts: list[int]) -> list[tuple[int, int]]:
    """Sorted numbers as at most ``MAX_RUNS`` runs (first, last); the smallest gaps are closed."""
    gaps = sorted(range(1, len(parts)), key=lambda i: parts[i - 1] + 1 - parts[i])
    cuts = sorted(i for i in gaps[:MAX_RUNS - 1] if parts[i] > parts[i - 1] + 1)
    return [(parts[a], parts[b - 1]) for a, b in zip([0, *cuts], [*cuts, len(parts)], strict=True)]


def table_changes(before: DataFrame, after: DataFrame, key: str, ranges: int = RANGES) -> DataFrame:
    """Every distinct row that two copies of a table do not hold equally often.

    ``key`` is a whole number.  Returns the columns of ``before`` with ``change``: ``added`` if only the later copy
    has rows with the key, ``removed`` if only the earlier one has, else ``changed``; and ``rows_before``
    and ``rows_after``, how often each copy holds the row.  Nulls are equal, as keys too.
    """
    columns = before.columns
    after = after.select(*(F.col(f"`{c.name}`").cast(c.dataType).alias(c.name) for c in before.schema))
    number = F.col(f"`{key}`").cast("long")

    limits = before.select(number.alias("k")).unionByName(after.select(number.alias("k"))).agg(F.min("k"), F.max("k")).first()
    low, high = (limits[0] or 0), (limits[1] or 0)
    width = (high - low) // ranges + 1
    top = _differing(before, after, F.floor((number - F.lit(low)) / F.lit(width)), columns).select("part").collect()

    # Plain bounds on the key, which Parquet scans use to skip what is equal.
    wanted = [number.isNull()] if any(r.part is None for r in top) else []
    for first, last in _runs(sorted(r.part for r in top if r.part is not None)) if any(r.part is not None for r in top) else []:
        wanted.append(F.col(f"`{key}`").between(low + first * width, low + (last + 1) * width - 1))
    keep = reduce(Column.__or__, wanted, F.lit(False))
    before, after = before.where(keep), after.where(keep)
    keys = _differing(before, after, number, columns)

    both = before.withColumn("__later", F.lit(0)).unionByName(after.withColumn("__later", F.lit(1)))
    rows = both.join(keys, number.eqNullSafe(F.col("part")))
    change = F.when(F.col("before_n") == 0, "added").when(F.col("after_n") == 0, "removed").otherwise("changed")
    return (rows.groupBy(*(F.col(f"`{c}`") for c in columns), change.alias("change"))
            .agg(F.count_if(F.col("__later") == 0).alias("rows_before"), F.count_if(F.col("__later") == 1).alias("rows_after"))
            .where("rows_before != rows_after"))
