"""Usual and unusual demand of branches, on made-up series with a known season, week and trend."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from rentlake.plans import demand

DAYS = np.arange(np.datetime64("2020-01-01"), np.datetime64("2024-01-01"))


def _usual(level):
    turn = 2 * np.pi * np.arange(len(DAYS)) / 365.25
    week = np.where(DAYS.astype(int) % 7 < 2, 1.5, 0.8)
    return level * (1 + 0.4 * np.sin(turn)) * week * np.linspace(0.8, 1.2, len(DAYS))


def test_planted_days_are_found_and_usual_ones_left(spark):
    draw, rows, planted = np.random.default_rng(4), [], {}
    for branch, level in enumerate((0.05, 2, 30, 400)):
        rentals = draw.poisson(_usual(level))
        for at in range(50 + branch, len(DAYS), 97):
            spike = at % 2 == 0 or level < 20  # a small branch often has no rentals
            rentals[at] = 2 * rentals[at] + 10 if spike else 0
            planted[branch, DAYS[at].item()] = spike
        rows += [(branch, day.item(), int(n)) for day, n in zip(DAYS, rentals, strict=True)]
    daily = spark.createDataFrame(rows, "cd_agencia long, dia date, rentals long")
    found = {(r.cd_agencia, r.dia): r for r in demand.unusual_days(daily).collect()}
    assert len(found) == len(rows)
    unusual = {k for k, r in found.items() if r.unusual}
    assert len(planted.keys() & unusual) >= 0.95 * len(planted)
    assert len(unusual - planted.keys()) <= 0.01 * len(rows)
    expected = np.array([found[3, day.item()].expected for day in DAYS])
    assert np.mean(np.abs(expected / _usual(400) - 1)) < 0.05


def test_days_without_rentals_count_and_null_branches_do_not(spark):
    orders = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 2, 23, 59)), (1, dt.datetime(2024, 1, 2)), (1, None), (None, dt.datetime(2024, 1, 1)),
         (2, dt.datetime(2023, 12, 31))], "cd_agencia long, dt_locacao timestamp")
    daily = demand.daily_starts(orders, dt.date(2024, 1, 1), dt.date(2024, 1, 3))
    assert sorted((r.cd_agencia, r.dia.day, r.rentals) for r in daily.collect()) == [
        (1, 1, 0), (1, 2, 2), (1, 3, 0), (2, 1, 0), (2, 2, 0), (2, 3, 0)]


def test_forecast_knows_the_season_and_the_week(spark):
    usual = _usual(20)
    known = len(DAYS) - 28
    orders = spark.createDataFrame([(7, day.item(), int(round(n))) for day, n in zip(DAYS[:known], usual[:known], strict=True)],
                                   "cd_agencia long, dia date, n int").select(
        "cd_agencia", F.col("dia").cast("timestamp").alias("dt_locacao"), F.explode(F.sequence(F.lit(1), F.col("n"))))
    rows = demand.rental_demand_forecast(orders, DAYS[0].item(), DAYS[known - 1].item()).orderBy("dia").collect()
    assert [r.dia for r in rows] == [d.item() for d in DAYS[known:]]
    assert np.mean(np.abs(np.array([r.forecast_rentals for r in rows]) / usual[known:] - 1)) < 0.15
