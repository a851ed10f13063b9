"""The approximate reports stay within their stated error bounds."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from rentlake.plans import approx, inputs


def test_distinct_customers_within_error(spark, sf001):
    current = inputs.current_orders(spark, sf001)
    est = approx.approx_distinct_customers_by_branch_month(current)
    exact = (current.where(F.col("dt_locacao").isNotNull())
             .groupBy("cd_agencia", F.year("dt_locacao").alias("ano"), F.month("dt_locacao").alias("mes"))
             .agg(F.countDistinct("cd_cliente").alias("exact")))
    got = {(r.cd_agencia, r.ano, r.mes): r.customers_approx for r in est.collect()}
    want = {(r.cd_agencia, r.ano, r.mes): r.exact for r in exact.collect()}
    assert set(got) == set(want)
    errors = [abs(got[k] - want[k]) / max(want[k], 1) for k in want]
    assert all(e <= 0.15 for e in errors)
    assert sum(1 for e in errors if e <= 0.05) >= 0.95 * len(errors)


def test_duration_quantiles_within_rank_error(spark, sf001):
    current = inputs.current_orders(spark, sf001)
    got = {r.cd_agencia: r for r in approx.approx_duration_quantiles_by_branch(current).collect()}
    values = {}
    for r in current.where(F.col("qt_dias").isNotNull()).select("cd_agencia", "qt_dias").collect():
        values.setdefault(r.cd_agencia, []).append(r.qt_dias)
    assert set(got) == set(values)
    for branch, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[branch].rentals == n
        for q, name in ((0.5, "p50_days"), (0.9, "p90_days"), (0.99, "p99_days")):
            target = math.ceil(q * n)
            slack = math.ceil(0.01 * n)
            v = getattr(got[branch], name)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= slack


def test_frequent_customers_meet_support_bounds(spark, sf001):
    raw = inputs.raw(spark, sf001, "loc_pedido_locacao")
    n = raw.count()
    got = {r.cd_cliente: r.rows_approx for r in approx.approx_frequent_customers(raw).collect()}
    true = {r.cd_cliente: r["count"] for r in raw.groupBy("cd_cliente").count().collect()
            if r.cd_cliente is not None}
    assert 10 in got
    for c, cnt in true.items():
        if cnt >= 0.01 * n:
            assert c in got
        if cnt < 0.005 * n:
            assert c not in got
    for c, est in got.items():
        assert abs(est - true[c]) <= 0.005 * n


def test_frequent_customers_on_skewed_rows_with_nulls(spark):
    rng = random.Random(4)
    # One value holds a third of the rows; the rest are spread thinly.
    values = [10] * 30000 + [rng.randrange(1000, 50000) for _ in range(58000)] + [77] * 1500 + [None] * 2000 + [5] * 400
    rows = spark.createDataFrame([(v,) for v in values], "cd_cliente long").repartition(12)
    got = {r.cd_cliente: r.rows_approx for r in approx.approx_frequent_customers(rows).collect()}
    assert set(got) == {10, 77}
    assert abs(got[10] - 30000) <= 0.005 * len(values) and abs(got[77] - 1500) <= 0.005 * len(values)
    assert approx.approx_frequent_customers(rows.limit(0)).collect() == []
