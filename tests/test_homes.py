"""Use of the fleet by home branch, against a count over single seconds and days."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from compare import compare, duckdb_over
from rentlake.plans import homes

DAY = dt.timedelta(days=1)


def test_equals_a_day_by_day_count(spark):
    d, t = dt.date, dt.datetime
    vehicles = [("a", d(2020, 1, 30)), ("a", d(2020, 2, 5)), ("b", None), ("c", d(2021, 1, 1)), ("d", d(2020, 1, 1))]
    transfers = [  # made up: late entries, a correction for one day, a missing home and an unknown vehicle
        (1, "a", 1, d(2020, 1, 30)), (5, "a", 2, d(2020, 2, 10)), (3, "a", 9, d(2020, 2, 10)), (4, "a", None, d(2020, 3, 1)),
        (6, "b", 2, d(2019, 5, 1)), (7, "x", 1, d(2020, 1, 1)), (8, "d", 1, d(2020, 2, 15))]
    orders = [(1, t(2020, 1, 20), t(2020, 2, 10, 12)), (2, t(2020, 2, 9), t(2020, 2, 12, 6)), (3, t(2020, 3, 5), t(2020, 3, 1)),
              (4, t(2019, 12, 1), t(2020, 12, 1)), (5, t(2020, 3, 2), None)]
    items = [(1, "a"), (1, "a"), (2, "a"), (3, "a"), (4, "b"), (5, "d"), (2, "d")]
    start, end = d(2020, 1, 1), d(2020, 4, 1)

    available, seconds = Counter(), Counter()
    for plate in ("a", "b", "c", "d"):
        acquired = min((day for p, day in vehicles if p == plate and day), default=start)
        day = max(acquired, start)
        while day < end:
            entries = [(when, number, branch) for number, p, branch, when in transfers if p == plate and when <= day]
            home = max(entries, key=lambda e: e[:2])[2] if entries else None
            group = home, day.year, day.month
            available[group] += 1
            midnight = t(day.year, day.month, day.day)
            hours = {h for number, s, e in orders if (number, plate) in items and e and e > s for h in range(24)
                     if s <= midnight + h * dt.timedelta(hours=1) < e}
            seconds[group] += 3600 * len(hours)
            day += DAY

    found = homes.fleet_utilization_by_branch(
        spark.createDataFrame(vehicles, "nr_placa string, data_aquisicao date"),
        spark.createDataFrame(transfers, "nr_transferencia long, nr_placa string, cd_agencia long, data_transferencia date"),
        spark.createDataFrame(items, "nr_pedido long, nr_placa string"),
        spark.createDataFrame(orders, "nr_pedido long, dt_locacao timestamp, dt_entrega timestamp"), start, end)
    assert {(r.cd_agencia, r.ano, r.mes): (r.available_days, round(r.rented_days * 86400)) for r in found.collect()} == {
        group: (days, seconds[group]) for group, days in available.items()}


def test_matches_sql(spark, odd, sf0001):
    for folder in (odd, sf0001):
        found = homes.run_fleet_utilization_by_branch(spark, folder)
        assert compare(found, duckdb_over(folder), homes.FLEET_UTILIZATION_BY_BRANCH_SQL) == []
        assert all(0 <= r.utilization <= 1 for r in found.collect())
