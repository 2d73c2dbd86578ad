"""Segments, rank certainty, turning points and cohorts on invented series."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from evlens.operators import certainty, segments
from evlens.operators.cohorts import entry_cohorts
from evlens.operators.turning_points import best_runs, turning_points
from evlens.plans import analysis
from evlens.sources.calendar import fiscal_calendar
from tests.conftest import write_tables

TWO = "2-Wheelers"
FACT = "date date, vehicle_category string, state string, electric_vehicles_sold long, total_vehicles_sold long"


def months(count: int) -> list[dt.date]:
    return [dt.date(2010 + i // 12, i % 12 + 1, 1) for i in range(count)]


# ---------------------------------------------------------------- segments

def positions(rows) -> np.ndarray:
    values = np.array([[r["penetration_rate"], r["change_points"], np.log10(r["total_sales"])] for r in rows])
    spread = values.std(0)
    return (values - values.mean(0)) / np.where(spread > 0, spread, 1)


@pytest.mark.parametrize("sample", ["sf0.01", "sf0.1"])
def test_segments_are_compact(spark, data_root, sample):
    rows = analysis.state_segments(spark, f"{data_root}/{sample}").collect()
    places, found = positions(rows), np.array([r["segment"] for r in rows])
    centres = np.array([places[found == i].mean(0) for i in (1, 2, 3, 4)])
    distances = ((places[:, None] - centres) ** 2).sum(2)
    own = distances[np.arange(len(rows)), found - 1]
    assert (own <= distances.min(1) + 1e-9).mean() >= 0.99
    assert own.sum() <= 0.5 * (places ** 2).sum()
    rates = [np.mean([r["penetration_rate"] for r in rows if r["segment"] == i]) for i in (1, 2, 3, 4)]
    assert rates == sorted(rates)


def test_segments_do_not_depend_on_partitions(spark, data_root):
    profiles = segments.adoption_profiles(analysis.state_fact(spark, f"{data_root}/sf0.01"), 2022, 2024)
    first, second = (sorted(map(tuple, segments.segment_states(profiles.repartition(n)).collect())) for n in (1, 7))
    assert first == second


@pytest.mark.parametrize("kinds", [0, 1, 2, 3, 4])
def test_few_different_states_get_a_segment_each(spark, kinds):
    rows = [(f"S{i}", 1.0 + i % kinds, 0.5, 1000) for i in range(9)] if kinds else []
    found = segments.segment_states(spark.createDataFrame(
        rows, "state string, penetration_rate double, change_points double, total_sales long")).collect()
    assert {r["state"]: r["segment"] for r in found} == {f"S{i}": 1 + i % kinds for i in range(9 if kinds else 0)}


# --------------------------------------------------------------- certainty

def test_clear_leaders_are_certain_and_equal_ones_are_not(spark):
    rates = {"A": 900, "B": 800, "C": 500, "D": 500, "E": 10}
    noise = np.random.default_rng(1).permutation(np.tile([-90, 90], 6))
    rows = [(day, TWO, state, rate + int(noise[i]) * (-1 if state == "D" else 1), 10_000)
            for state, rate in rates.items() for i, day in enumerate(months(12))] + [(months(1)[0], "4-Wheelers", "A", 0, 0)]
    fact = spark.createDataFrame(rows, FACT)
    found = {(r["vehicle_category"], r["state"]): (r["penetration_rate"], r["top_percent"])
             for r in certainty.rank_certainty(fact, k=3).collect()}
    assert found["4-Wheelers", "A"] == (None, 100.0)
    assert found[TWO, "A"] == (9.0, 100.0) and found[TWO, "B"] == (8.0, 100.0) and found[TWO, "E"][1] == 0.0
    assert found[TWO, "C"][1] == pytest.approx(50, abs=5)
    assert found[TWO, "C"][1] + found[TWO, "D"][1] == pytest.approx(100)
    again = certainty.rank_certainty(fact.repartition(5), k=3).collect()
    assert {(r["vehicle_category"], r["state"]): tuple(r)[2:] for r in again} == found


def test_only_states_that_can_lead_are_drawn(spark):
    rates = {f"S{i:03}": 5000 - 20 * i for i in range(200)}
    rows = [(day, TWO, state, rate + 900 * (-1) ** i, 10_000) for state, rate in rates.items() for i, day in enumerate(months(12))]
    fact = spark.createDataFrame(rows, FACT)
    states = fact.selectExpr("vehicle_category", "state", "electric_vehicles_sold AS ev", "total_vehicles_sold AS total").groupBy(
        *certainty.WITHIN).agg(F.sum("ev").alias("ev"), F.sum("total").alias("total"), F.max(F.col("ev") / F.col("total")).alias("best"))
    drawn = {r["state"] for r in certainty.possible_leaders(fact, states, 5, 200).select("state").distinct().collect()}
    led = {}
    for r in certainty.drawn_rates(fact, 200).collect():
        led.setdefault(r["draw"], []).append((-(-1 if r["rate"] is None else r["rate"]), r["state"]))
    leaders = [state for found in led.values() for _, state in sorted(found)[:5]]
    assert set(leaders) <= drawn and len(drawn) < 150
    found = {r["state"]: r["top_percent"] for r in certainty.rank_certainty(fact, draws=200).collect()}
    assert found == {state: 100 * leaders.count(state) / 200 for state in rates}


def test_certainty_equals_drawing_weights(spark, data_root):
    fact = analysis.state_fact(spark, f"{data_root}/sf0.01").where(f"fiscal_year = 2024 AND vehicle_category = '{TWO}'")
    found = {r["state"]: r["top_percent"] for r in certainty.rank_certainty(fact).collect()}
    rows, states = fact.collect(), sorted(found)
    held = np.array([[r["state"] == s for r in rows] for s in states])
    weights = np.random.default_rng(2).poisson(1, (20_000, len(rows)))
    ev, total = (weights * [r[c] for r in rows] @ held.T for c in ("electric_vehicles_sold", "total_vehicles_sold"))
    leaders = np.argsort(-np.where(total > 0, ev / np.maximum(total, 1), -1), axis=1, kind="stable")[:, :5]
    expected = 100 * np.bincount(leaders.ravel(), minlength=len(states)) / 20_000
    assert all(abs(found[s] - e) < 5 for s, e in zip(states, expected))


def test_poisson_weights(spark):
    drawn = spark.range(200_000).select(certainty.poisson(F.xxhash64("id")).alias("n"))
    mean, variance, none = drawn.selectExpr("avg(n)", "var_pop(n)", "avg(int(n = 0))").first()
    assert mean == pytest.approx(1, abs=0.01) and variance == pytest.approx(1, abs=0.02)
    assert none == pytest.approx(np.exp(-1), abs=0.005)


# ---------------------------------------------------------- turning points

def split_cost(x, y, cuts) -> float:
    """What a split costs, by fitting every run's line anew."""
    price = 4 * max(np.mean(np.diff(y, 2) ** 2) / 6, 0.0001) * np.log(len(x))
    bounds = [0, *cuts, len(x)]
    errors = [np.sum((y[a:b] - np.polyval(np.polyfit(x[a:b], y[a:b], 1), x[a:b])) ** 2) for a, b in zip(bounds, bounds[1:])]
    return sum(errors) + price * len(errors)


def test_the_cheapest_of_all_splits_is_found():
    draw = np.random.default_rng(3)
    for _ in range(15):
        x = np.sort(draw.choice(60, 44, False)).astype(float)
        y = np.abs(x - draw.integers(10, 50)) * 0.2 + draw.normal(0, 0.3, 44)
        cuts = [[], *([a] for a in range(12, 33)), *([a, b] for a in range(12, 33) for b in range(a + 12, 33))]
        found = [start for start, _ in best_runs(x, y)][1:]
        assert split_cost(x, y, found) == pytest.approx(min(split_cost(x, y, c) for c in cuts), rel=1e-6)


def test_planted_turns_are_found(spark):
    def rows(state, rate, count, skipped=()):
        return [(d, TWO, state, round(rate(i)), 100_000) for i, d in enumerate(months(count)) if i not in skipped]

    fact = spark.createDataFrame([
        *rows("BENT", lambda i: 1000 + 100 * min(i, 30) + 10 * max(i - 30, 0), 60), *rows("STRAIGHT", lambda i: 500 + 37 * i, 90),
        *rows("SHORT", lambda i: 1000 * abs(i - 11), 23), *rows("GAPS", lambda i: 50 * i, 70, {20, 21, 22, 50}),
        (months(1)[0], TWO, "NONE", 0, 0)], FACT)
    found = turning_points(fact).collect()
    assert [r["state"] for r in found] == ["BENT"]
    assert found[0]["date"] in months(60)[29:32]
    assert (found[0]["slope_before"], found[0]["slope_after"]) == (pytest.approx(1.2, abs=0.01), pytest.approx(0.12, abs=0.01))


# ----------------------------------------------------------------- cohorts

def test_cohorts_by_hand(spark):
    rows = [("A", 2022, 5), ("B", 2022, 0), ("B", 2023, 30), ("C", 2023, 10), ("C", 2024, 0), ("A", 2024, 60),
            ("B", 2024, 20), ("D", 2024, 0)]
    fact = spark.createDataFrame([(TWO, *r) for r in rows],
                                 "vehicle_category string, maker string, fiscal_year int, electric_vehicles_sold long")
    found = entry_cohorts(fact, fiscal_calendar(spark, "2021-04-01", "2025-03-01"))
    assert sorted(tuple(r)[1:] for r in found.collect()) == [
        (2023, 2023, 2, 2, 40, 100.0), (2023, 2024, 2, 1, 20, 25.0), (2023, 2025, 2, 0, 0, None)]


def test_cohorts_of_odd_reports(spark, tmp_path):
    """Copies count once, names that are missing are one maker, and reports without a category are left out.

    All reports are made up for the test.
    """
    at, y22, y23, y24 = dt.datetime(2024, 6, 1), *(dt.date(y, 4, 1) for y in (2021, 2022, 2023))
    reports = [(y22, TWO, "A", 5), (y23, TWO, None, 4), (y23, TWO, None, 2), (y23, TWO, "b ", 0), (y24, TWO, "B", 3),
               (y24, TWO, "A", 3), (y23, None, "C", 9), (y24, TWO, "C", None), (None, TWO, "C", 1), (y23, "", "A", 1)]
    root = write_tables(spark, str(tmp_path), {
        "dim_month": [tuple(r) for r in fiscal_calendar(spark, "2021-04-01", "2024-03-01").collect()],
        "maker_sales": [(i, *r, at) for i, r in enumerate(reports)] * 2})
    assert sorted(map(tuple, analysis.maker_entry_cohorts(spark, root).collect())) == [
        ("", 2023, 2023, 1, 1, 1, 100.0), ("", 2023, 2024, 1, 0, 0, None),
        (TWO, 2023, 2023, 1, 1, 6, 100.0), (TWO, 2023, 2024, 1, 0, 0, 0.0), (TWO, 2024, 2024, 1, 1, 3, 50.0)]
