"""Ordered computations within a key that never put a whole key into one task.

A window partitioned by key sends every row of a key to one task; a key
holding a large share of the rows then bounds the job by one task.  Here
rows are range-partitioned by (key, order), so a large key is cut into
consecutive stretches held by different tasks.  Each task computes its
stretch locally; the value a stretch needs from the rows before it comes
from one summary row per (key, stretch), a table no larger than the number
of keys plus the number of partitions.  The range-partitioned rows are
checkpointed once (reliably, in the session's checkpoint folder), so the
input is computed a single time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlake.session import shared_dir


def _attach(rows: DataFrame, summary: DataFrame, key: str) -> DataFrame:
    """Join per-stretch summary values onto rows; a null key is a key like any other."""
    s = summary.withColumnRenamed(key, "__skey").withColumnRenamed("__stretch", "__sstretch")
    cond = rows[key].eqNullSafe(s["__skey"]) & (rows["__stretch"] == s["__sstretch"])
    return rows.join(s, cond, "left").drop("__skey", "__sstretch")


def _stretches(df: DataFrame, key: str, order: list[str], partitions: int | None) -> DataFrame:
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, F.col(key), *[F.col(c) for c in order]).withColumn(
        "__stretch", F.spark_partition_id())
    # Materialised once: the rows and the per-stretch summaries read the same
    # stretches, and a retried task cannot move a row to another stretch.
    shared_dir(df.sparkSession)
    return ranged.checkpoint(eager=True)


def previous_in_key(df: DataFrame, key: str, order: list[str], carry: list[str],
                    prefix: str = "previous_", partitions: int | None = None) -> DataFrame:
    """Add ``prefix + c`` for each ``carry`` column: its value on the previous row of the key.

    Rows of a key are ordered by ``order`` (which should be unique within a
    key); the first row of a key gets nulls.
    """
    ranged = _stretches(df, key, order, partitions)
    w = Window.partitionBy(key, "__stretch").orderBy(*order)
    local = ranged.select("*", F.row_number().over(w).alias("__pos"),
                          *[F.lag(c).over(w).alias(f"__lag_{c}") for c in carry])
    tails = ranged.groupBy(key, "__stretch").agg(
        F.max(F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)],
                       *[F.col(c).alias(f"v_{c}") for c in carry])).alias("__tail"))
    before = tails.select(key, "__stretch",
                          F.lag("__tail").over(Window.partitionBy(key).orderBy("__stretch")).alias("__before"))
    joined = _attach(local, before, key)
    out = [F.when(F.col("__pos") == 1, F.col(f"__before.v_{c}")).otherwise(F.col(f"__lag_{c}"))
           .alias(f"{prefix}{c}") for c in carry]
    return joined.select(*[F.col(f"`{c}`") for c in df.columns], *out)


def max_before_in_key(df: DataFrame, key: str, order: list[str], value: str, name: str,
                      partitions: int | None = None) -> DataFrame:
    """Add ``name``: the maximum of ``value`` over the earlier rows of the key (null for the first)."""
    ranged = _stretches(df, key, order, partitions)
    frame = (Window.partitionBy(key, "__stretch").orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, -1))
    local = ranged.withColumn("__local", F.max(value).over(frame))
    tails = ranged.groupBy(key, "__stretch").agg(F.max(value).alias("__tail"))
    earlier = (Window.partitionBy(key).orderBy("__stretch")
               .rowsBetween(Window.unboundedPreceding, -1))
    before = tails.select(key, "__stretch", F.max("__tail").over(earlier).alias("__before"))
    joined = _attach(local, before, key)
    return joined.select(*[F.col(f"`{c}`") for c in df.columns],
                         F.greatest(F.col("__local"), F.col("__before")).alias(name))


def neighbours_in_key(df: DataFrame, key: str, order: list[str], carry: list[str],
                      prefix: str = "next_", partitions: int | None = None) -> DataFrame:
    """Add ``position`` (1, 2, ... within the key), ``prefix + c`` and ``is_last``.

    ``prefix + c`` is the value of carry column ``c`` on the next row of the
    key in ``order`` (null on the last row); ``order`` should be unique
    within a key and sorts ascending with nulls first.  A stretch's offset is
    the sum of the sizes of the key's earlier stretches.
    """
    ranged = _stretches(df, key, order, partitions)
    w = Window.partitionBy(key, "__stretch").orderBy(*order)
    whole = Window.partitionBy(key, "__stretch")
    local = ranged.select("*", F.row_number().over(w).alias("__pos"),
                          F.count(F.lit(1)).over(whole).alias("__n"),
                          *[F.lead(c).over(w).alias(f"__lead_{c}") for c in carry])
    heads = ranged.groupBy(key, "__stretch").agg(
        F.count(F.lit(1)).alias("__size"),
        F.min(F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)],
                       *[F.col(c).alias(f"v_{c}") for c in carry])).alias("__head"))
    by_stretch = Window.partitionBy(key).orderBy("__stretch")
    earlier = by_stretch.rowsBetween(Window.unboundedPreceding, -1)
    summary = heads.select(key, "__stretch",
                           F.coalesce(F.sum("__size").over(earlier), F.lit(0)).alias("__offset"),
                           F.lead("__head").over(by_stretch).alias("__next_head"))
    joined = _attach(local, summary, key)
    tail = F.col("__pos") == F.col("__n")
    out = [F.when(tail, F.col(f"__next_head.v_{c}")).otherwise(F.col(f"__lead_{c}")).alias(f"{prefix}{c}")
           for c in carry]
    return joined.select(*[F.col(f"`{c}`") for c in df.columns],
                         (F.col("__offset") + F.col("__pos")).cast("int").alias("position"), *out,
                         (tail & F.col("__next_head").isNull()).alias("is_last"))


def bracket_levels(df: DataFrame, key: str, order: list[str], opens: str, partitions: int | None = None) -> DataFrame:
    """Add ``level``, by which opening and closing rows of a key pair up like brackets.

    ``opens`` is a boolean column.  A closing row pairs with the last opening row before it that no earlier
    closing row took; both get the same ``level``, on which they are neighbours in ``order``.  Closing
    rows that find none left get null.  ``order`` should be unique within a key.
    """
    ranged = _stretches(df, key, order, partitions)
    upto = (Window.partitionBy(key, "__stretch").orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier_rows = upto.rowsBetween(Window.unboundedPreceding, -1)
    local = (ranged.withColumn("__sum", F.sum(F.when(F.col(opens), 1).otherwise(-1)).over(upto))
             .withColumn("__low", F.min("__sum").over(earlier_rows)))
    totals = local.groupBy(key, "__stretch").agg(F.sum(F.when(F.col(opens), 1).otherwise(-1)).alias("__total"),
                                                 F.min("__sum").alias("__least"))
    earlier = Window.partitionBy(key).orderBy("__stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = (totals.withColumn("__offset", F.coalesce(F.sum("__total").over(earlier), F.lit(0)))
              .withColumn("__floor", F.min(F.col("__offset") + F.col("__least")).over(earlier))
              .select(key, "__stretch", "__offset", "__floor"))
    joined = _attach(local, before, key)
    # Closing rows that found nothing lower the floor from which depth is counted.
    depth = F.col("__offset") + F.col("__sum") - F.least(F.lit(0), F.col("__floor"), F.col("__offset") + F.col("__low"))
    return joined.select(*[F.col(f"`{c}`") for c in df.columns],
                         F.when(F.col(opens), depth).when(depth >= 0, depth + 1).alias("level"))
