"""The dashboard cube, revised figures, change drivers and estimated months, worked out by hand.

All states, numbers and upload lines are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from evlens.operators import gaps, penetration
from evlens.operators.dashboard import dashboard_cube
from evlens.plans import analysis, loads
from evlens.plans.inputs import STORED_SETTING
from evlens.sources.calendar import fiscal_calendar
from tests.conftest import write_tables

D = dt.date
EARLY, LATE = dt.datetime(2024, 6, 1), dt.datetime(2024, 7, 2)
TWO, FOUR = "2-Wheelers", "4-Wheelers"


def upload(i, date, state, category, ev, total, at, line=2):
    return (i, "2024/07/a.csv", line, date, state, category, ev, total, at)


@pytest.fixture()
def root(spark, tmp_path):
    months = [tuple(r) for r in fiscal_calendar(spark, "2021-04-01", "2025-03-01").collect()]
    return write_tables(spark, str(tmp_path / "tables"), {
        "dim_month": months, "unit_prices": [(TWO, 10), (FOUR, 100)],
        "state_sales": [
            (1, D(2022, 4, 1), "North", TWO, 10, 100, EARLY),
            (2, D(2022, 5, 1), "north ", TWO, 20, 100, EARLY),
            (3, D(2022, 4, 1), "South", FOUR, 1, 10, EARLY),
            (4, D(2022, 7, 1), "South", FOUR, 2, 10, LATE),
            (4, D(2022, 7, 1), "South", FOUR, 2, 10, LATE),
            (5, D(2023, 4, 1), "East", "Tractors", 3, 4, EARLY),
            (6, D(2024, 4, 1), "South", FOUR, 5, 10, LATE)],
        "state_upload": [
            upload(1, "01-May-22", "North", TWO, "30", "100", EARLY),
            upload(2, "01-May-22", "North", TWO, "40", "100", LATE),
            upload(2, "01-May-22", "North", TWO, "40", "100", LATE),
            upload(3, "01-Apr-22", "West", FOUR, "0", "0", LATE),
            upload(4, "01-Apr-22", "West", FOUR, "x", "0", LATE)]})


def test_cube_by_hand(spark, root):
    found = {tuple(r)[:4]: tuple(r)[4:] for r in loads.publish_dashboard_cube(spark, root).collect()}
    assert found[None, None, None, None] == (61, 234, 4, 26.07, 50 * 10 + 8 * 100)
    assert found[2023, None, None, None] == (53, 220, 3, 24.09, 50 * 10 + 3 * 100)
    assert found[2023, "Q1", FOUR, None] == (1, 10, 2, 10.0, 100)
    assert found[2023, "Q1", FOUR, "WEST"] == (0, 0, 1, None, 0)
    assert found[None, None, "Tractors", None] == (3, 4, 1, 75.0, None)
    assert found[None, None, None, "SOUTH"] == (8, 30, 1, 26.67, 800)
    again = loads.publish_dashboard_cube(spark, root)
    assert {tuple(r)[:4]: tuple(r)[4:] for r in again.collect()} == found and again.count() == len(found)


def test_cube_without_labels(spark):
    """Figures without a state or category count towards totals, where they are one more state.

    All figures are made up for the test.
    """
    fact = spark.createDataFrame(
        [(2023, "Q1", TWO, "A", 1, 10), (2023, "Q1", TWO, "A", 2, 10), (2023, "Q1", None, "A", 4, 10),
         (2023, "Q2", TWO, None, 8, 10), (2024, "Q1", "", "", 0, 0)],
        "fiscal_year int, quarter string, vehicle_category string, state string, "
        "electric_vehicles_sold long, total_vehicles_sold long")
    prices = spark.createDataFrame([(TWO, 10)], "vehicle_category string, unit_price long")
    cube = dashboard_cube(fact, prices)
    found = {tuple(r)[:4]: tuple(r)[4:] for r in cube.collect()}
    assert len(found) == cube.count() == 12 + 13
    assert found[None, None, None, None] == (15, 40, 3, 37.5, 110)
    assert found[None, None, TWO, None] == (11, 30, 2, 36.67, 110)
    assert found[2023, "Q1", None, "A"] == (7, 30, 1, 23.33, 30)
    assert found[2023, "Q1", TWO, "A"] == (3, 20, 1, 15.0, 30)
    assert found[2023, "Q2", TWO, None] == (8, 10, 1, 80.0, 80)
    assert found[2024, "Q1", "", ""] == (0, 0, 1, None, None)


def test_sums_of_a_state_are_complete_before_they_are_shuffled(spark):
    """However the figures lie in files, only one row per row of the result is shuffled for the sums."""
    fact = spark.range(0, 720, numPartitions=12).selectExpr(
        "cast(2020 + id % 3 as int) fiscal_year", "concat('Q', id % 4 + 1) quarter", "'Cars' vehicle_category",
        "concat('S', id % 5) state", "id electric_vehicles_sold", "2 * id total_vehicles_sold")
    cube = dashboard_cube(fact, spark.createDataFrame([("Cars", 10)], "vehicle_category string, unit_price long"))
    plan = cube._jdf.queryExecution().executedPlan().toString()
    by_state = [line for line in plan.splitlines() if "Exchange hashpartitioning(state" in line]
    assert by_state and all("REPARTITION_BY_COL" in line for line in by_state)
    assert cube.where("state IS NOT NULL").count() == 5 * 2 * (1 + 3 + 12)


def test_parts_of_the_cube_add_up(spark, data_root):
    cube = [r.asDict() for r in loads.publish_dashboard_cube(spark, f"{data_root}/sf0.001").collect()]
    choices = ["fiscal_year", "quarter", "vehicle_category", "state"]
    cells = {tuple(r[c] for c in choices): r for r in cube}
    for choice in choices:
        parts = {}
        for key, row in cells.items():
            if row[choice] is None:
                continue
            if choice == "fiscal_year" and row["quarter"] is not None:
                continue
            total = tuple(None if c == choice else v for c, v in zip(choices, key))
            for measure in ("ev_sales", "total_sales"):
                parts[total, measure] = parts.get((total, measure), 0) + row[measure]
        assert parts and all(cells[total][measure] == value for (total, measure), value in parts.items())


def test_revised_figures_by_hand(spark, root):
    found = sorted(map(tuple, loads.revised_state_figures(spark, root).collect()))
    assert found == [
        (2023, TWO, "NORTH", 40, 50, 200, 200, 20.0, 25.0, 0, 1),
        (2023, FOUR, "SOUTH", 1, 3, 10, 20, 10.0, 15.0, 1, 0),
        (2023, FOUR, "WEST", None, 0, None, 0, None, None, 0, 1)]


def test_analyses_of_reports_ignore_merged_uploads(spark, root):
    jobs = [analysis.state_penetration_by_year, loads.upload_changes_vs_reports]
    derived = [sorted(map(tuple, job(spark, root).collect()), key=repr) for job in jobs]
    loads.upsert_state_uploads(spark, root)
    spark.conf.set(STORED_SETTING, "stored")
    try:
        assert [sorted(map(tuple, job(spark, root).collect()), key=repr) for job in jobs] == derived
    finally:
        spark.conf.unset(STORED_SETTING)


def test_new_reports_reach_the_next_merge(spark, root):
    before = loads.upsert_state_uploads(spark, root).count()
    more = spark.createDataFrame([(7, D(2024, 5, 1), "North", FOUR, 1, 9, LATE)],
                                 spark.read.parquet(f"{root}/state_sales.parquet").schema)
    more.write.mode("append").parquet(f"{root}/state_sales.parquet")
    after = loads.upsert_state_uploads(spark, root)
    assert after.count() == before + 1
    versions = len(loads.merged_state_fact(spark, root).commits())
    loads.upsert_state_uploads(spark, root)
    assert len(loads.merged_state_fact(spark, root).commits()) == versions


def cells(spark, rows):
    return spark.createDataFrame(rows, "vehicle_category string, state string, fiscal_year int, "
                                 "electric_vehicles_sold long, total_vehicles_sold long")


def test_change_drivers_by_hand(spark):
    rows = [(TWO, "A", 2022, 10, 100), (TWO, "A", 2024, 40, 200), (TWO, "B", 2022, 30, 100), (FOUR, "C", 2024, 10, 200),
            (TWO, "A", 2023, 99, 99), (FOUR, "D", 2022, 0, 0)]
    found = {r["state"]: tuple(r)[2:] for r in penetration.change_drivers(cells(spark, rows)).collect()}
    # nationally 20 % in 2022 and 12.5 % in 2024
    assert found == {"A": (10.0, 20.0, 5.0, 0.0), "B": (30.0, None, 0.0, -0.5 * (60 - 32.5) / 2),
                     "C": (None, 5.0, 0.0, 0.5 * (10 - 32.5) / 2)}
    assert penetration.change_drivers(cells(spark, rows).where("fiscal_year = 2022")).count() == 0


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from([TWO, FOUR]), st.sampled_from("ABCD"), st.sampled_from([2022, 2024]),
                          st.integers(0, 50), st.integers(0, 50)), min_size=1, max_size=12))
def test_effects_add_up_to_the_national_change(spark, rows):
    rows = [(*row[:3], row[3], row[3] + row[4]) for row in rows]
    sums = {y: (sum(r[3] for r in rows if r[2] == y), sum(r[4] for r in rows if r[2] == y)) for y in (2022, 2024)}
    found = penetration.change_drivers(cells(spark, rows)).collect()
    if not all(total for _, total in sums.values()):
        assert found == []
        return
    change = 100 * sums[2024][0] / sums[2024][1] - 100 * sums[2022][0] / sums[2022][1]
    assert sum(r["rate_effect"] + r["mix_effect"] for r in found) == pytest.approx(change, abs=1e-9)


def months(first: str, count: int) -> list[dt.date]:
    year, month = map(int, first.split("-"))
    return [D(year + (month - 1 + i) // 12, (month - 1 + i) % 12 + 1, 1) for i in range(count)]


def fact(spark, rows):
    return spark.createDataFrame(rows, "date date, vehicle_category string, state string, "
                                 "electric_vehicles_sold long, total_vehicles_sold long")


def test_a_missing_month_follows_the_other_states(spark):
    season = [100, 120, 200, 90, 100, 110, 100, 100]
    rows = [(d, TWO, state, size * s // 100, size * s // 10) for d, s in zip(months("2023-01", 8), season)
            for state, size in (("A", 100), ("B", 300)) if not (state == "B" and s == 200)]
    rows.append((D(2023, 1, 1), FOUR, "A", 5, 9))
    calendar = fiscal_calendar(spark, "2023-01-01", "2023-12-01")
    found = {(r["date"], r["vehicle_category"], r["state"]): tuple(r)[3:]
             for r in gaps.estimate_months(fact(spark, rows), calendar).collect()}
    assert len(found) == 8 * 2 + 1
    assert found[D(2023, 3, 1), TWO, "B"] == (None, None, 600, 6000)
    assert found[D(2023, 4, 1), TWO, "A"] == (90, 900, 90, 900)
    assert found[D(2023, 1, 1), FOUR, "A"] == (5, 9, None, None)


def test_estimates_use_no_count_of_their_own_month(spark, data_root):
    root = f"{data_root}/sf0.001"
    given = analysis.state_fact(spark, root, with_calendar=False).select(
        "date", "vehicle_category", "state", gaps.EV, gaps.TOTAL)
    some = (F.col("date") == "2019-07-01") & (F.col("state") == given.agg(F.min("state")).first()[0])
    changed = given.withColumn(gaps.TOTAL, F.when(some, 10 * F.col(gaps.TOTAL) + 7).otherwise(F.col(gaps.TOTAL)))
    calendar = analysis.tables.calendar(spark, root)
    before, after = (sorted(map(tuple, gaps.estimate_months(df, calendar).where(some).select(
        "vehicle_category", "estimated_ev", "estimated_total").collect())) for df in (given, changed))
    assert before == after and before


@pytest.mark.parametrize("sample", ["sf0.001", "sf0.01"])
def test_estimates_are_close(spark, data_root, sample):
    found = analysis.estimate_missing_state_months(spark, f"{data_root}/{sample}")
    known = found.where("estimated_total IS NOT NULL AND total_vehicles_sold IS NOT NULL")
    total, ev = known.agg(
        F.sum(F.abs(F.col("estimated_total") - F.col(gaps.TOTAL))) / F.sum(gaps.TOTAL),
        F.sum(F.abs(F.col("estimated_ev") - F.col(gaps.EV))) / F.sum(gaps.EV)).first()
    assert total < 0.08 and ev < 0.25
    assert found.where("estimated_ev < 0 OR estimated_ev > estimated_total").count() == 0
