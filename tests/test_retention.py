"""The chance of renting again ranks customers, is calibrated, and knows nothing of what comes later."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rentlake.plans import inputs, retention


def test_ranks_and_is_calibrated(spark, sf001):
    rows = retention.run_customer_churn_risk(spark, sf001).collect()
    current = inputs.current_orders(spark, sf001)
    known = {r.cd_cliente for r in current.where(F.col("dt_locacao") < F.lit(retention.AS_OF)).select("cd_cliente").collect()}
    assert {r.cd_cliente for r in rows} == known - {None} and len(rows) == len(known - {None})
    yes = sorted(r.p_rent_again for r in rows if r.rented_again)
    no = sorted(r.p_rent_again for r in rows if not r.rented_again)
    wins = sum((a > b) + (a == b) / 2 for a in yes for b in no)
    share = len(yes) / len(rows)
    error = sum((r.p_rent_again - r.rented_again) ** 2 for r in rows) / len(rows)
    assert wins / len(yes) / len(no) >= 0.58
    assert error <= share * (1 - share) + 0.01


def test_later_events_change_no_chance(spark, sf0001):
    current = inputs.current_orders(spark, sf0001).select("cd_cliente", "dt_locacao", "dt_entrega")
    quotes = inputs.cleansed(spark, sf0001, "loc_cotacao").select("cd_cliente", "dt_cotacao")
    at, later = retention.AS_OF, retention.AS_OF + dt.timedelta(days=3)
    customers = current.where("cd_cliente IS NOT NULL").select("cd_cliente").distinct()
    more = current.unionByName(customers.select("cd_cliente", F.lit(at).alias("dt_locacao"), F.lit(later).alias("dt_entrega")))
    asked = quotes.unionByName(customers.select("cd_cliente", F.lit(at).alias("dt_cotacao")))
    before = {r.cd_cliente: r for r in retention.customer_churn_risk(current, quotes).collect()}
    after = {r.cd_cliente: r for r in retention.customer_churn_risk(more, asked).collect()}
    assert before.keys() == after.keys() and all(r.rented_again for r in after.values())
    for customer, row in before.items():
        assert after[customer].p_rent_again == pytest.approx(row.p_rent_again, abs=1e-6)


def test_periods_begin_with_their_first_instant(spark):
    at = retention.AS_OF
    days = [-200, -90, -1, 0, 89, 90]
    current = spark.createDataFrame([(1, at + dt.timedelta(days=d), None) for d in days] + [(2, at, None), (3, None, None)],
                                    "cd_cliente long, dt_locacao timestamp, dt_entrega timestamp")
    quotes = spark.createDataFrame([], "cd_cliente long, dt_cotacao timestamp")
    rows = {r.period: r for r in retention.behaviour(current, quotes).collect()}
    # The first rental falls into period 3; 90 days before the instant starts period 1.
    assert {p: r.rented_again for p, r in rows.items()} == {0: True, 1: True, 2: False}
    assert [round(2.718281828459045 ** rows[p].rentals - 1) for p in (0, 1, 2)] == [3, 1, 1]


def test_more_customers_make_more_parts(spark, monkeypatch):
    monkeypatch.setattr(retention, "_ROWS_PER_TASK", 10)
    start = F.timestamp_seconds(F.lit(1_600_000_000) + F.col("id"))
    orders = spark.range(300).select(F.col("id").alias("cd_cliente"), start.alias("dt_locacao"), start.alias("dt_entrega"))
    quotes = orders.select("cd_cliente", F.col("dt_locacao").alias("dt_cotacao"))
    assert retention.behaviour(orders, quotes).rdd.getNumPartitions() == 30
