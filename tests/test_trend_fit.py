"""The penetration trend line against an exact rational least-squares fit."""

from __future__ import annotations

import math
from fractions import Fraction

from evlens.operators.penetration import trend_fit

SCHEMA = ("vehicle_category string, state string, fiscal_year int, "
          "electric_vehicles_sold long, total_vehicles_sold long")


def _exact(points):
    """Slope, intercept and r2 of y on x in rational arithmetic."""
    n = len(points)
    xs = [Fraction(x) for x, _ in points]
    ys = [Fraction(y) for _, y in points]
    xm, ym = sum(xs) / n, sum(ys) / n
    sxx = sum((x - xm) ** 2 for x in xs)
    sxy = sum((x - xm) * (y - ym) for x, y in zip(xs, ys))
    syy = sum((y - ym) ** 2 for y in ys)
    slope = sxy / sxx
    r2 = None if syy == 0 else float(sxy * sxy / (sxx * syy))
    return float(slope), float(ym - slope * xm), r2


def test_fit_matches_exact_least_squares(spark):
    rows = [
        # a state with noisy yearly shares, two rows in one year (summed first)
        ("2-Wheelers", "A", 2020, 3, 1000), ("2-Wheelers", "A", 2020, 4, 1000),
        ("2-Wheelers", "A", 2021, 19, 1800), ("2-Wheelers", "A", 2022, 55, 2100),
        ("2-Wheelers", "A", 2023, 61, 1950), ("2-Wheelers", "A", 2024, 140, 2300),
        # a year with zero total is skipped, leaving exactly three points
        ("2-Wheelers", "B", 2019, 0, 0), ("2-Wheelers", "B", 2020, 1, 10),
        ("2-Wheelers", "B", 2022, 3, 10), ("2-Wheelers", "B", 2024, 2, 10),
        # the same share every year: a flat line, r2 undefined
        ("4-Wheelers", "A", 2021, 5, 100), ("4-Wheelers", "A", 2022, 10, 200),
        ("4-Wheelers", "A", 2023, 1, 20),
        # only two usable years: no row
        ("4-Wheelers", "B", 2021, 5, 100), ("4-Wheelers", "B", 2022, 6, 100),
        ("4-Wheelers", "B", 2023, 0, 0),
    ]
    got = {(r.vehicle_category, r.state): r
           for r in trend_fit(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {("2-Wheelers", "A"), ("2-Wheelers", "B"), ("4-Wheelers", "A")}

    yearly: dict = {}
    for cat, state, year, ev, total in rows:
        e, t = yearly.get((cat, state, year), (0, 0))
        yearly[(cat, state, year)] = (e + ev, t + total)
    for key, row in got.items():
        points = [(y, 100.0 * e / t) for (c, s, y), (e, t) in sorted(yearly.items())
                  if (c, s) == key and t != 0]
        slope, intercept, r2 = _exact(points)
        assert row.years == len(points)
        assert math.isclose(row.slope, slope, rel_tol=1e-12, abs_tol=1e-12)
        assert math.isclose(row.intercept, intercept, rel_tol=1e-12, abs_tol=1e-9)
        if key == ("4-Wheelers", "A"):
            assert row.r2 is None
        else:
            assert math.isclose(row.r2, r2, rel_tol=1e-12)


def test_fit_does_not_depend_on_partitioning(spark):
    rows = [("2-Wheelers", f"S{s}", 2005 + y, (s * 7 + y * y * 13) % 97 + 1, 500 + y * 31 + s)
            for s in range(40) for y in range(20)]
    df = spark.createDataFrame(rows, SCHEMA)
    one = sorted(map(tuple, trend_fit(df.coalesce(1)).collect()))
    many = sorted(map(tuple, trend_fit(df.repartition(13)).collect()))
    assert one == many
