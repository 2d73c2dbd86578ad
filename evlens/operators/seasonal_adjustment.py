"""Monthly sales without their usual seasonal swing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EV = "electric_vehicles_sold"
SHORTEST_SERIES = 36
#: How far months influence the trend around them (standard deviation, in months).
REACH = 5.0
ROUNDS = 10
SMALLEST_FACTOR = 0.001


def smoother(month: np.ndarray) -> np.ndarray:
    """A matrix that turns values into their trend: near each month, the line that fits them best.

    Nearer months weigh more. Lines, unlike averages, also follow growth at both ends of a series.
    """
    away = month[None, :] - month[:, None]
    weight = np.exp(-0.5 * (away / REACH) ** 2)
    total, lean, spread = (np.sum(weight * away ** n, axis=1, keepdims=True) for n in range(3))
    return weight * (spread - lean * away) / (spread * total - lean ** 2)


def seasonal_split(month: np.ndarray, sales: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The seasonal factor and the trend of each month of a series; ``month`` counts calendar months.

    Taking out the season gives a better trend, and a better trend gives better factors, so both are
    found in turns. A calendar month's factor is what was sold in it over all years against the trend's sum, so
    over the years nothing is added or lost. Factors average 1 over the year.
    """
    of_year, smooth = month % 12, smoother(month.astype(float))
    sold = np.bincount(of_year, sales, 12)
    factors = np.ones(12)
    for _ in range(ROUNDS):
        trend = np.maximum(smooth @ (sales / factors[of_year]), 0.0)
        usual = np.bincount(of_year, trend, 12)
        factors = np.maximum(np.where(usual > 0, sold / np.where(usual > 0, usual, 1), 1), SMALLEST_FACTOR)
        factors /= factors.mean()
    return factors[of_year], np.maximum(smooth @ (sales / factors[of_year]), 0.0)


def adjust_for_season(fact: DataFrame) -> DataFrame:
    """Each row of the state fact with its ``seasonal_factor``, ``adjusted_sales`` and ``trend``.

    All three are NULL for a state and category with less than three years of rows. A series is as
    long as the calendar at most, and is handed to Python as a whole, since each step needs all of it.
    """
    def adjusted(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("month")
        factor = trend = np.full(len(series), np.nan)
        if len(series) >= SHORTEST_SERIES:
            factor, trend = seasonal_split(series["month"].to_numpy(), series[EV].to_numpy(float))
        return series.drop(columns="month").assign(
            seasonal_factor=factor, adjusted_sales=series[EV] / factor, trend=trend)

    rows = fact.select("date", "vehicle_category", "state", EV, (F.year("date") * 12 + F.month("date") - 1).alias("month"))
    split = rows.groupBy("vehicle_category", "state").applyInPandas(
        adjusted, f"date date, vehicle_category string, state string, {EV} long, seasonal_factor double, "
                  "adjusted_sales double, trend double")
    return split.select("date", "vehicle_category", "state", EV, *[
        F.nanvl(c, F.lit(None).cast("double")).alias(c) for c in ("seasonal_factor", "adjusted_sales", "trend")])
