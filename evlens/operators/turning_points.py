"""Months in which a state's EV adoption began to rise faster or slower."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EV, TOTAL = "electric_vehicles_sold", "total_vehicles_sold"
SHORTEST_RUN = 12


def line_errors(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every run i..j: the squared error of its least-squares line, and the line's slope."""
    sums = np.array([np.concatenate([[0.0], np.cumsum(v)]) for v in (np.ones_like(x), x, y, x * x, x * y, y * y)])
    n, sx, sy, sxx, sxy, syy = sums[:, None, 1:] - sums[:, :-1, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        vx, vxy, vy = sxx - sx * sx / n, sxy - sx * sy / n, syy - sy * sy / n
        return np.maximum(vy - vxy * vxy / vx, 0.0), vxy / vx


def best_runs(x: np.ndarray, y: np.ndarray, shortest: int = SHORTEST_RUN) -> list[tuple[int, float]]:
    """Split a series into runs with a line each, at the least cost: (first entry, slope) of every run.

    The cost is the squared error of all lines, plus a price per run that grows with the
    series' own noise. The cheapest split of the first j entries is found from those of fewer entries, so
    all splits are considered.
    """
    count = len(x)
    x, y = x - x.mean(), y - y.mean()
    noise = max(float(np.mean(np.diff(y, 2) ** 2)) / 6, 0.0001)
    price = 4 * noise * np.log(count)
    errors, slopes = line_errors(x, y)
    cost, begin = np.full(count + 1, np.inf), np.zeros(count + 1, int)
    cost[0] = 0.0
    for end in range(shortest, count + 1):
        starts = cost[:end - shortest + 1] + errors[:end - shortest + 1, end - 1] + price
        begin[end] = int(np.argmin(starts))
        cost[end] = starts[begin[end]]
    runs, end = [], count
    while end:
        runs.append((int(begin[end]), float(slopes[begin[end], end - 1])))
        end = begin[end]
    return runs[::-1]


def turning_points(fact: DataFrame) -> DataFrame:
    """One row (state, date, slope_before, slope_after) per month in which the pace of adoption changed.

    Slopes are percentage points a year. A state's series has one entry per month with vehicles
    sold, all categories together; it takes two years of them to see a turn. The search over all splits isn't a
    Spark expression, so each state's series (as long as the calendar) is handed to Python.
    """
    monthly = (fact.groupBy("state", "date").agg(F.sum(EV).alias("ev"), F.sum(TOTAL).alias("total")).where("total > 0")
               .select("state", "date", (F.year("date") * 12 + F.month("date")).cast("double").alias("x"),
                       (F.lit(100.0) * F.col("ev") / F.col("total")).alias("y")))

    def turns(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("date")
        runs = best_runs(series["x"].to_numpy(), series["y"].to_numpy()) if len(series) >= 2 * SHORTEST_RUN else []
        found = [(series["state"].iloc[0], series["date"].iloc[start], 12 * before, 12 * after)
                 for (_, before), (start, after) in zip(runs, runs[1:])]
        return pd.DataFrame(found, columns=["state", "date", "slope_before", "slope_after"])

    return monthly.groupBy("state").applyInPandas(
        turns, "state string, date date, slope_before double, slope_after double")
