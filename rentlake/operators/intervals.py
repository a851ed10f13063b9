"""Interval operators: union length, point coverage and overlapping pairs.

All three avoid comparing every pair of intervals of a key:

* :func:`union_length` sorts each key's intervals by start and adds, per
  interval, only the part beyond the running maximum of earlier ends (a
  large key is split across tasks by :mod:`rentlake.operators.ordered`);
* :func:`coverage_counts` turns ranges of integer positions into +1/-1
  changes and a running sum over the positions (a difference array), so its
  cost does not grow with interval length;
* :func:`overlapping_pairs` is a range join on time bins: an interval meets
  the intervals that start inside it, found by an equi-join on
  (key, bin).  Wasted comparisons happen only in an interval's last bin,
  and a busy key is spread over many (key, bin) groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlake.operators.ordered import max_before_in_key


def union_length(intervals: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Total length of the union of each key's ``[start, end)`` intervals.

    ``start`` and ``end`` are numeric; empty or null intervals are ignored.
    Returns ``(key, union_length)`` for keys with at least one interval.
    """
    valid = intervals.where(F.col(start).isNotNull() & F.col(end).isNotNull()
                            & (F.col(end) > F.col(start))).select(key, start, end)
    reached = max_before_in_key(valid, key, [start, end], end, "__reach")
    reach = F.col("__reach")
    piece = F.greatest(F.lit(0), F.col(end) - F.greatest(F.col(start), F.coalesce(reach, F.col(start))))
    return (reached.withColumn("__piece", piece)
            .groupBy(key).agg(F.sum("__piece").alias("union_length")))


def merged_ranges(ranges: DataFrame, key: str, first: str, last: str) -> DataFrame:
    """Disjoint integer ranges ``[first, last]`` covering the union of each key's ranges."""
    valid = ranges.where(F.col(first) <= F.col(last)).select(key, first, last)
    reach = F.col("__reach")
    new_first = F.greatest(F.col(first), F.coalesce(reach + 1, F.col(first)))
    return (max_before_in_key(valid, key, [first, last], last, "__reach")
            .withColumn("__first", new_first)
            .where(F.col("__first") <= F.col(last))
            .select(F.col(key), F.col("__first").alias(first), F.col(last)))


def coverage_counts(spark: SparkSession, ranges: DataFrame, first: str, last: str,
                    positions: int) -> DataFrame:
    """For positions 0..positions-1, how many ranges ``[first, last]`` cover each.

    Ranges are clipped to the positions.  Returns ``(position, covered)``
    with every position present.
    """
    clipped = (ranges.select(F.greatest(F.col(first), F.lit(0)).alias("__f"),
                             F.least(F.col(last), F.lit(positions - 1)).alias("__l"))
               .where(F.col("__f") <= F.col("__l")))
    changes = (clipped.select(F.col("__f").alias("position"), F.lit(1).alias("delta"))
               .unionByName(clipped.select((F.col("__l") + 1).alias("position"),
                                           F.lit(-1).alias("delta")))
               .groupBy("position").agg(F.sum("delta").alias("delta")))
    grid = spark.range(positions).select(F.col("id").alias("position"))
    w = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per position: the running sum is a single small task.
    return (grid.join(changes, "position", "left")
            .withColumn("covered", F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(w))
            .select("position", F.col("covered").cast("bigint")))


def _pairs_in_bins(base: DataFrame, starts: DataFrame, last_start: DataFrame, width_micros: int) -> DataFrame:
    """Pairs (a, b) with a from ``base`` and b a later start inside a's interval, by bins."""
    width = F.lit(width_micros)
    reach = F.least(F.coalesce(F.col("e") - 1, F.col("__last_start")), F.col("__last_start"))
    spread = (base.join(last_start, "k")
              .withColumn("bin", F.explode(F.sequence(F.floor(F.col("s") / width),
                                                      F.floor(F.greatest(reach, F.col("s")) / width))))
              .select("k", "bin", F.col("id").alias("id_a"), F.col("s").alias("s_a"),
                      F.col("e").alias("e_a"), F.col("ts_e").alias("end_a")))
    points = starts.select("k", F.floor(F.col("s") / width).alias("bin"), F.col("id").alias("id_b"),
                           F.col("s").alias("s_b"), F.col("ts_s").alias("start_b"),
                           F.col("ts_e").alias("end_b"))
    after: Column = (F.col("s_b") > F.col("s_a")) | ((F.col("s_b") == F.col("s_a"))
                                                     & (F.col("id_b") > F.col("id_a")))
    inside = F.col("e_a").isNull() | (F.col("s_b") < F.col("e_a"))
    return spread.join(points, ["k", "bin"]).where(after & inside)


def overlapping_pairs(intervals: DataFrame, key: str, ident: str, start: str, end: str,
                      bin_micros: int = 86_400_000_000,
                      open_bin_micros: int = 30 * 86_400_000_000) -> DataFrame:
    """Pairs of intervals of one key that share an instant.

    ``intervals`` has one row per (key, ident) with timestamp ``start`` and
    ``end`` (null end = unbounded; intervals must be non-empty).  Returns
    ``(key, ident_a, ident_b, overlap_start, overlap_end)`` with
    ``ident_a < ident_b``; ``overlap_end`` is null when both are unbounded.

    Each interval ``a`` is matched with the intervals ``b`` ordered after it
    (by start, then ident) whose start lies before ``a``'s end.  ``a`` is
    spread over the time bins it covers up to the key's last start, and
    ``b`` sits in the bin of its start.  Bounded intervals use ``bin_micros``
    bins; unbounded ones, which reach the key's last start, use the coarser
    ``open_bin_micros`` so that a long-open rental stays a few rows.  Every
    pair has exactly one earlier member, so the two passes never repeat a pair.
    """
    base = intervals.select(F.col(key).alias("k"), F.col(ident).alias("id"),
                            F.unix_micros(F.col(start)).alias("s"),
                            F.unix_micros(F.col(end)).alias("e"),
                            F.col(start).alias("ts_s"), F.col(end).alias("ts_e"))
    last_start = base.groupBy("k").agg(F.max("s").alias("__last_start"))
    pairs = (_pairs_in_bins(base.where(F.col("e").isNotNull()), base, last_start, bin_micros)
             .unionByName(_pairs_in_bins(base.where(F.col("e").isNull()), base, last_start,
                                         open_bin_micros)))
    return pairs.select(F.col("k").alias(key),
                        F.least("id_a", "id_b").alias(f"{ident}_a"),
                        F.greatest("id_a", "id_b").alias(f"{ident}_b"),
                        F.col("start_b").alias("overlap_start"),
                        F.least("end_a", "end_b").alias("overlap_end"))
