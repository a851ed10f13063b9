"""Quotes and the rentals that came of them, against a plain loop over each customer."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from rentlake.operators import ordered
from rentlake.plans import quotes


def _by_loop(asked, rentals):
    """How many quotes were asked and taken, and the seconds until then, by channel and month."""
    free, taken = defaultdict(list), {}
    for number, customer, when, _ in asked:
        if customer is not None and when is not None:
            free[customer].append((when, number))
    for when, order, customer in sorted((w, o, c) for o, c, w in rentals if c is not None and w is not None):
        before = [q for q in free[customer] if q[0] <= when]
        if before:
            free[customer].remove(max(before))
            taken[max(before)[1]] = (when - max(before)[0]).total_seconds()
    result = defaultdict(lambda: [0, 0, 0.0])
    for number, _, when, channel in asked:
        group = result[channel, when and when.year, when and when.month]
        group[0] += 1
        group[1] += number in taken
        group[2] += taken.get(number, 0)
    return {k: (n, c, round(s / c) if c else None) for k, (n, c, s) in result.items()}


def _found(df):
    return {(r.ds_canal, r.ano, r.mes): (r.quotes, r.converted, r.mean_days and round(r.mean_days * 86400))
            for r in df.collect()}


def test_equals_a_loop_on_made_up_rows(spark):
    draw, start = random.Random(3), dt.datetime(2024, 1, 1)

    def moment():
        return None if draw.random() < 0.05 else start + dt.timedelta(hours=draw.randrange(24 * 90))

    asked = [(i, draw.choice([None, 10, 10, 10, 1, 2, 3]), moment(), draw.choice(["site", "telefone"])) for i in range(400)]
    rentals = [(i, draw.choice([None, 10, 10, 10, 1, 2, 4]), moment()) for i in range(400)]
    found = quotes.quote_conversion(
        spark.createDataFrame(asked, "nr_cotacao long, cd_cliente long, dt_cotacao timestamp, ds_canal string"),
        spark.createDataFrame(rentals, "nr_pedido long, cd_cliente long, dt_locacao timestamp"))
    assert _found(found) == _by_loop(asked, rentals)


def test_a_frequent_customer_is_split_over_tasks(spark):
    rows = spark.range(4000).select(F.lit(10).alias("k"), "id", (F.col("id") % 3 != 2).alias("opens"))
    levels = ordered.bracket_levels(rows, "k", ["id"], "opens", partitions=8)
    assert ordered._stretches(rows, "k", ["id"], 8).select("__stretch").distinct().count() > 4
    depth, expected = 0, {}
    for i in range(4000):
        expected[i] = depth + 1 if i % 3 != 2 else depth
        depth += 1 if i % 3 != 2 else -1
    assert {r.id: r.level for r in levels.collect()} == expected
