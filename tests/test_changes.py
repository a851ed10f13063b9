"""Differences between two copies of a table, against counts of whole rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from rentlake.jobs.changes import _runs, table_changes

SCHEMA = "k long, a string, b string"


def _expected(before, after):
    old, new = Counter(before), Counter(after)
    keys = {r[0] for r in before}, {r[0] for r in after}
    return sorted(((*row, "added" if row[0] not in keys[0] else "removed" if row[0] not in keys[1] else "changed",
                    old[row], new[row]) for row in old | new if old[row] != new[row]), key=repr)


@pytest.mark.parametrize("ranges", [1, 7, 4096])
def test_equals_counts_of_rows(spark, ranges):
    draw = random.Random(ranges)
    # Made-up rows with null keys, nulls that change places, repeats and text that differs in case alone.
    rows = [(draw.choice([None, *range(0, 900, 3)]), draw.choice([None, "x", "X"]), draw.choice([None, "x"])) for _ in range(600)]
    later = [r for r in rows if draw.random() > 0.05] + [(5, "new", None), (6, None, "x"), (6, None, "x"), (-4, "x", None)]
    before, after = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(later, SCHEMA)
    found = table_changes(before, after, "k", ranges)
    assert sorted((tuple(r) for r in found.collect()), key=repr) == _expected(rows, later)
    back = table_changes(after, before.repartition(5), "k", ranges)
    assert sorted((tuple(r) for r in back.collect()), key=repr) == _expected(later, rows)


def test_equal_and_empty_copies(spark):
    rows = spark.createDataFrame([(1, "a", None), (1, "a", None), (None, None, None)], SCHEMA)
    assert table_changes(rows, rows.repartition(3), "k").isEmpty()
    assert table_changes(rows.limit(0), rows.limit(0), "k").isEmpty()
    assert table_changes(rows.limit(0), rows, "k").count() == 2


def test_equal_ranges_are_not_read(spark, workdir):
    spark.range(100_000).selectExpr("id AS k", "'a' AS a").write.parquet(f"{workdir}/t")
    before = spark.read.parquet(f"{workdir}/t")
    plan = table_changes(before, before.where("k != 77777"), "k")._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(k,77775)" in plan
    assert _runs([1, 2, 3, 9, 11]) == [(1, 3), (9, 9), (11, 11)]
    assert len(_runs(list(range(0, 1000, 2)))) == 64
