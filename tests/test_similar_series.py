"""Seasonal adjustment, peers and misspelt names on invented and sample data."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from evlens.operators import peers
from evlens.operators.seasonal_adjustment import adjust_for_season, seasonal_split
from evlens.operators.spelling import misspelt_groups, spelling_keys
from evlens.plans import analysis

FACT = "date date, vehicle_category string, state string, electric_vehicles_sold long"


# ------------------------------------------------------------------ season

def test_a_planted_season_is_found():
    month = np.arange(7, 127)
    season = 1 + 0.4 * np.sin(np.arange(12) * np.pi / 6)
    growth = 500 * 1.01 ** np.arange(120)
    factors, trend = seasonal_split(month, growth * season[month % 12])
    assert factors == pytest.approx(season[month % 12], rel=0.02)
    assert trend == pytest.approx(growth, rel=0.03)


def test_short_and_empty_series(spark):
    days = [dt.date(2015 + i // 12, i % 12 + 1, 1) for i in range(40)]
    rows = [(d, "2-Wheelers", "ZERO", 0) for d in days] + [(d, "2-Wheelers", "SHORT", 9) for d in days[:35]]
    found = adjust_for_season(spark.createDataFrame(rows, FACT)).toPandas()
    assert len(found) == 75
    assert found[found["state"] == "SHORT"][["seasonal_factor", "adjusted_sales", "trend"]].isna().all(axis=None)
    assert (found[found["state"] == "ZERO"][["seasonal_factor", "adjusted_sales", "trend"]] == [1, 0, 0]).all(axis=None)


@pytest.mark.parametrize("sample", ["sf0.001", "sf0.01"])
def test_adjusted_sales_follow_a_smooth_trend(spark, data_root, sample):
    rows = analysis.seasonally_adjusted_sales(spark, f"{data_root}/{sample}").toPandas()
    rows["month"] = pd.to_datetime(rows["date"]).dt.year * 12 + pd.to_datetime(rows["date"]).dt.month - 1
    off_years = []
    for _, series in rows.groupby(["vehicle_category", "state"]):
        series = series.sort_values("month")
        if len(series) < 36 or series["electric_vehicles_sold"].mean() < 100:
            continue
        sums = series.groupby(series["month"] % 12)[["adjusted_sales", "trend"]].sum()
        assert (abs(sums["adjusted_sales"] / sums["trend"] - 1) < 0.03).all()
        years = series.groupby((series["month"] - 3) // 12)[["adjusted_sales", "trend"]].agg(["sum", "count"])
        years = years[years["trend", "count"] == 12]
        off_years += list(abs(years["adjusted_sales", "sum"] / years["trend", "sum"] - 1) > 0.1)
        month, trend = series["month"].to_numpy(), series["trend"].to_numpy()
        inner = (month[2:] - month[:-2]) == 2
        assert (abs(trend[1:-1] / ((trend[2:] + trend[:-2]) / 2) - 1)[inner] < 0.03).all()
    assert np.mean(off_years) < 0.01


# ------------------------------------------------------------------- peers

def aligned(one, other) -> float:
    """The least sum over all alignments, found by recursion over their last pairs."""
    from functools import cache

    @cache
    def least(i, j):
        if i < 0 or j < 0 or abs(i - j) > peers.MOST_APART:
            return 0.0 if i == j == -1 else np.inf
        return (one[i] - other[j]) ** 2 + min(least(i - 1, j), least(i, j - 1), least(i - 1, j - 1))
    return least(len(one) - 1, len(other) - 1) ** 0.5


@pytest.mark.parametrize("at_once", [4, 1000])
def test_peers_equal_comparing_all_paths(spark, monkeypatch, at_once):
    monkeypatch.setattr(peers, "STATES_AT_ONCE", at_once)
    monkeypatch.setattr(peers, "COMPARED_AT_ONCE", 3)
    draw = np.random.default_rng(4)
    paths = {f"S{i:02}": np.cumsum(draw.random(40) * draw.choice([0.2, 1.0])).tolist() for i in range(18)}
    paths |= {"COPY": paths["S03"], "LATER": [0.0] * 3 + paths["S03"][:-3]}
    expected = {(state, rank, peer) for state, path in paths.items() for rank, (_, peer) in enumerate(
        sorted((round(aligned(path, other), 9), name) for name, other in paths.items() if name != state)[:3], 1)}
    rows = peers.peer_states(spark.createDataFrame(list(paths.items()), "state string, path array<double>")).collect()
    assert {tuple(r)[:3] for r in rows} == expected
    assert all(r["distance"] == pytest.approx(aligned(paths[r["state"]], paths[r["peer"]])) for r in rows)


def test_few_states_have_few_peers(spark):
    for count in range(3):
        paths = spark.createDataFrame([(f"S{i}", [float(i)] * 40) for i in range(count)], "state string, path array<double>")
        assert peers.peer_states(paths).count() == count * (count - 1)


def test_states_meet_only_those_that_can_be_peers(spark, monkeypatch):
    draw = np.random.default_rng(9)  # invented rates, many of them equal
    levels = np.repeat([1.0, 5.0, 20.0, 60.0], 60)
    rates = levels[:, None] + np.cumsum(draw.random((240, 40)), 1) * 0.05
    rates[:50] = 0
    met, aligned_pairs = spark.sparkContext.accumulator(0), peers.warped_distances

    def counted(one, other):
        met.add(len(one))
        return aligned_pairs(one, other)

    monkeypatch.setattr(peers, "STATES_AT_ONCE", 20)
    monkeypatch.setattr(peers, "warped_distances", counted)
    paths = spark.createDataFrame([(f"S{i:03}", row.tolist()) for i, row in enumerate(rates)], "state string, path array<double>")
    found = {(r["state"], r["rank"]): r["peer"] for r in peers.peer_states(paths).collect()}
    assert len(found) == 3 * 240 and met.value < 240 * 239 / 4
    assert [found["S001", rank] for rank in (1, 2, 3)] == ["S000", "S002", "S003"]
    assert [found["S049", rank] for rank in (1, 2, 3)] == ["S000", "S001", "S002"]


# ------------------------------------------------------------------- names

def edit_distance(one: str, other: str) -> int:
    row = list(range(len(other) + 1))
    for i, a in enumerate(one, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(other, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return row[-1]


def test_misspelt_names_equal_comparing_all_pairs(spark):
    draw = np.random.default_rng(6)
    known = ["".join(draw.choice(list("ABÉ 日&"), draw.integers(1, 9))) for _ in range(60)] + ["", "LONG NAME " * 12]
    # invented typing errors
    names = {*known}
    for name in known * 4:
        letters = list(name)
        for _ in range(draw.integers(1, 4)):
            at = int(draw.integers(0, len(letters) + 1))
            letters[at:at + int(draw.integers(0, 2))] = draw.choice(list("ABXÉ"), draw.integers(0, 2))
        names.add("".join(letters))
    makers = {name: (int(draw.choice([1, 3, 10, 40, 400])), i) for i, name in enumerate(sorted(names))}
    expected = []
    for name, (reports, ev) in makers.items():
        groups = [(-makers[other][0], other, edit_distance(name, other)) for other in makers
                  if other != name and makers[other][0] >= 10 * reports and edit_distance(name, other) <= 2]
        if groups:
            expected.append((name, *min(groups)[1:], reports, ev))
    found = misspelt_groups(spark.createDataFrame([(n, *v) for n, v in makers.items()],
                                                  "maker string, reports long, electric_vehicles_sold long"))
    assert sorted(map(tuple, found.collect())) == sorted(expected) and len(expected) > 50


def test_equal_characters_give_one_spelling_key(spark):
    """It doesn't matter which of several equal characters is left out. All names are made up for the test."""
    names = ["BANANA", "", None, "😀É😀"]
    found = spark.createDataFrame([(n,) for n in names], "maker string").select(
        "maker", spelling_keys("maker").alias("keys")).collect()
    # BANANA has one key as it is, three without a character, and five without two
    assert {r["maker"]: len(r["keys"]) for r in found} == {"BANANA": 9, "": 1, None: 1, "😀É😀": 5}


def test_names_in_another_order_are_not_misspelt(spark):
    """The same characters in another order are compared, but aren't similar. Missing names stay out.

    All names are made up for the test.
    """
    makers = [("KORPRA AUTO", 50, 1), ("PRAKOR AUTO", 2, 3), ("KROPRA AUTO", 2, 4), ("KORPRA AUTO", 10, 1),
              (None, 900, 1), (None, 1, 1), ("", 1, 5), ("AB", 10, 6), ("😀É", 1, 7), ("É😀", 3, 8), ("X😀ÉY", 40, 9)]
    found = misspelt_groups(spark.createDataFrame(makers, "maker string, reports long, electric_vehicles_sold long"))
    assert sorted(map(tuple, found.collect())) == [
        ("", "AB", 2, 1, 5), ("KROPRA AUTO", "KORPRA AUTO", 2, 2, 4), ("😀É", "X😀ÉY", 2, 1, 7)]
