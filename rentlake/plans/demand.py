"""Daily demand of branches: its trend, season and week, and the days that fall out of them.

A branch's series has one row a day, so it fits one task whatever the number of rentals.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.plans import inputs
from rentlake.session import ship_package

#: The days that the order history covers.
FIRST_DAY, LAST_DAY = dt.date(2019, 1, 1), dt.date(2024, 12, 31)
#: Days over which the trend and the season are averaged.
TREND_DAYS, SEASON_DAYS = 181, 31
#: How strongly few rentals are drawn to the branch's mean, in rentals.
PRIOR = 5.0
#: Distance from the usual, in standard deviations, beyond which a day is unusual.
UNUSUAL = 2.8


def daily_starts(current: DataFrame, first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY) -> DataFrame:
    """Rental starts of every branch on every UTC day from ``first`` to ``last``, 0 included."""
    started = current.where(F.col("cd_agencia").isNotNull() & F.col("dt_locacao").isNotNull())
    counted = started.groupBy("cd_agencia", F.to_date("dt_locacao").alias("dia")).agg(F.count(F.lit(1)).alias("rentals"))
    days = (counted.select("cd_agencia").distinct()
            .select("cd_agencia", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("dia")))
    return days.join(counted, ["cd_agencia", "dia"], "left").fillna(0, ["rentals"])


@dataclass
class Demand:
    """Usual rentals of a branch: ``trend`` for each day, and factors for days of the year and of the week."""

    trend: np.ndarray
    season: np.ndarray
    week: np.ndarray
    #: Distance of each day from the usual, in standard deviations.
    distance: np.ndarray

    def usual(self, days: np.ndarray, trend: np.ndarray | float) -> np.ndarray:
        return trend * self.season[_day_of_year(days)] * self.week[_weekday(days)]


def _day_of_year(days: np.ndarray) -> np.ndarray:
    return (days - days.astype("datetime64[Y]").astype("datetime64[D]")).astype(int)


def _weekday(days: np.ndarray) -> np.ndarray:
    return days.astype("datetime64[D]").astype(int) % 7


def _moving_sum(values: np.ndarray, width: int) -> np.ndarray:
    """Sums over ``width`` days around each day, as far as there are any."""
    sums = np.concatenate([[0.0], np.cumsum(values)])
    at = np.arange(len(values))
    return sums[np.minimum(at + width // 2 + 1, len(values))] - sums[np.maximum(at - width // 2, 0)]


def decompose(days: np.ndarray, rentals: np.ndarray, rounds: int = 6) -> Demand:
    """Split a branch's daily rentals into trend, season and week, leaving unusual days out.

    ``days`` are consecutive.  Each part is the ratio of rentals to what the other parts explain.  Days far from
    the usual are left out of the next round, so that they do not hide themselves or others.
    """
    of_year, weekday = _day_of_year(days), _weekday(days)
    season, week, kept = np.ones(366), np.ones(7), np.ones(len(days), bool)
    trend = np.full(len(days), max(float(np.median(rentals)), 1e-9))
    for _ in range(rounds):
        seen = np.where(kept, rentals, 0.0)
        mean = max(seen.sum() / max(kept.sum(), 1), 1e-9)
        shape = np.where(kept, season[of_year] * week[weekday], 0.0)
        trend = (_moving_sum(seen, TREND_DAYS) + PRIOR) / (_moving_sum(shape, TREND_DAYS) + PRIOR / mean)
        explained = np.where(kept, trend * season[of_year], 0.0)
        week = (np.bincount(weekday, seen, 7) + PRIOR) / (np.bincount(weekday, explained, 7) + PRIOR)
        explained = np.where(kept, trend * week[weekday], 0.0)
        # The year is a circle: the first days of January follow the last ones of December.
        around = [_moving_sum(np.tile(np.bincount(of_year, v, 366), 3), SEASON_DAYS)[366:732] for v in (seen, explained)]
        season = (around[0] + PRIOR) / (around[1] + PRIOR)
        # The square root of a count varies equally at every level.
        distance = 2 * (np.sqrt(rentals + 0.375) - np.sqrt(trend * season[of_year] * week[weekday] + 0.375))
        spread = 1.4826 * np.median(np.abs(distance - np.median(distance)))
        distance = distance / max(spread, 1.0)
        kept = np.abs(distance) <= UNUSUAL
    return Demand(trend, season, week, distance)


def unusual_days(daily: DataFrame) -> DataFrame:
    """Add to every branch and day the ``expected`` rentals and whether the day is ``unusual``.

    ``daily`` has ``cd_agencia``, ``dia`` and ``rentals`` for consecutive days, see ``daily_starts``.
    """
    ship_package(daily.sparkSession)

    def examine(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("dia", ignore_index=True)
        days = series["dia"].to_numpy("datetime64[D]")
        found = decompose(days, series["rentals"].to_numpy(float))
        return series.assign(expected=found.usual(days, found.trend), unusual=np.abs(found.distance) > UNUSUAL)

    return (daily.select("cd_agencia", "dia", "rentals").groupBy("cd_agencia")
            .applyInPandas(examine, "cd_agencia long, dia date, rentals long, expected double, unusual boolean"))


def rental_demand_forecast(current: DataFrame, first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY,
                           horizon_days: int = 28) -> DataFrame:
    """Daily rental starts per branch for ``horizon_days`` after ``last``.

    The trend at the end of the history goes on, and the seasons of the year and the week shape it.
    """
    ship_package(current.sparkSession)
    ahead = np.datetime64(last) + np.arange(1, horizon_days + 1)

    def forecast(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("dia", ignore_index=True)
        found = decompose(series["dia"].to_numpy("datetime64[D]"), series["rentals"].to_numpy(float))
        return pd.DataFrame({"cd_agencia": series["cd_agencia"].iloc[0], "dia": ahead.astype(object),
                             "forecast_rentals": found.usual(ahead, found.trend[-1])})

    return (daily_starts(current, first, last).groupBy("cd_agencia")
            .applyInPandas(forecast, "cd_agencia long, dia date, forecast_rentals double"))


def run_rental_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return rental_demand_forecast(inputs.current_orders(spark, source_dir))
