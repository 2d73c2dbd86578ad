"""Analyses on small invented tables whose answers can be worked out by hand.

The maker table has a tie, a zero base year, missing years and a March row;
the state table has a decline, a rounding tie (23/160), a zero denominator
and a (month, category) pair the maker table lacks. All names and numbers
are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from evlens.operators import quality
from evlens.plans import analysis, loads
from evlens.plans.inputs import maker_fact, state_fact
from evlens.sources.calendar import fiscal_calendar
from tests.conftest import write_tables

D = dt.date
AT = dt.datetime(2024, 6, 1, 12, 0, 0)

MAKERS = [
    (D(2021, 4, 1), "4-Wheelers", "Alpha", 100),
    (D(2021, 4, 1), "4-Wheelers", "Beta", 100),
    (D(2021, 4, 1), "4-Wheelers", "Gamma", 40),
    (D(2021, 4, 1), "4-Wheelers", "Delta", 0),
    (D(2022, 4, 1), "4-Wheelers", "Alpha", 150),
    (D(2023, 4, 1), "4-Wheelers", "Alpha", 400),
    (D(2023, 4, 1), "4-Wheelers", "Beta", 25),
    (D(2023, 4, 1), "4-Wheelers", "Delta", 300),
    (D(2024, 3, 1), "4-Wheelers", "Gamma", 90),
    (D(2021, 4, 1), "2-Wheelers", "Omega", 70),
]

STATES = [
    (D(2021, 4, 1), "North", "4-Wheelers", 100, 1000),
    (D(2022, 4, 1), "North", "4-Wheelers", 200, 1000),
    (D(2023, 4, 1), "North", "4-Wheelers", 400, 1440),
    (D(2021, 4, 1), "South", "4-Wheelers", 92, 400),
    (D(2024, 3, 1), "South", "4-Wheelers", 23, 160),
    (D(2021, 4, 1), "East", "4-Wheelers", 0, 50),
    (D(2023, 4, 1), "East", "4-Wheelers", 10, 50),
    (D(2023, 4, 1), "West", "4-Wheelers", 0, 0),
    (D(2021, 4, 1), "North", "2-Wheelers", 50, 500),
    (D(2023, 4, 1), "North", "2-Wheelers", 200, 720),
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("small"))
    cal = [tuple(r) for r in fiscal_calendar(spark, "2021-04-01", "2024-03-01").collect()]
    # Each maker report is delivered twice as identical copies, to check that
    # a report counts once.
    maker_rows = []
    for i, (d, c, m, n) in enumerate(MAKERS):
        maker_rows.append((i, d, c, m, n, AT))
        maker_rows.append((i, d, c, m, n, AT))
    state_rows = [(100 + i, d, s, c, e, t, AT) for i, (d, s, c, e, t) in enumerate(STATES)]
    write_tables(spark, folder, {
        "dim_month": cal,
        "unit_prices": [("2-Wheelers", 85000), ("4-Wheelers", 1500000)],
        "maker_sales": maker_rows,
        "state_sales": state_rows,
    })
    return folder


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_calendar_rule(spark):
    cal = {r.date: (r.fiscal_year, r.quarter)
           for r in fiscal_calendar(spark, "2021-04-01", "2024-03-01").collect()}
    assert len(cal) == 36
    assert cal[D(2021, 4, 1)] == (2022, "Q1")
    assert cal[D(2021, 12, 1)] == (2022, "Q3")
    assert cal[D(2022, 3, 1)] == (2022, "Q4")
    assert cal[D(2024, 3, 1)] == (2024, "Q4")


def test_top_and_bottom_makers(spark, root):
    top = analysis.top_makers_by_sales(spark, root, category="4-wheelers", years=(2023, 2024))
    assert [(r.maker, r.electric_vehicles_sold, r.rank) for r in top.orderBy("rank").collect()] \
        == [("ALPHA", 550, 1), ("DELTA", 300, 2), ("GAMMA", 90, 3)]
    bottom = analysis.bottom_makers_by_sales(spark, root, category="4-Wheelers",
                                             years=(2023, 2024))
    assert [(r.maker, r.electric_vehicles_sold) for r in bottom.orderBy("rank").collect()] \
        == [("DELTA", 300), ("GAMMA", 90), ("BETA", 25)]


def test_tie_at_limit_broken_by_name(spark, root):
    top = analysis.top_makers_by_sales(spark, root, category="4-Wheelers", years=(2022,), k=1)
    assert rows(top, "maker", "electric_vehicles_sold") == [("ALPHA", 100)]


def test_penetration_in_one_year(spark, root):
    out = analysis.top_states_by_penetration(spark, root, year=2024, categories=("4-Wheelers",))
    got = [(r.state, r.penetration_rate) for r in out.orderBy("rank").collect()]
    assert got == [("NORTH", 27.78), ("EAST", 20.0), ("SOUTH", 14.38), ("WEST", None)]


def test_penetration_decline(spark, root):
    out = analysis.penetration_decline(spark, root)
    assert rows(out, "state", "start_rate", "end_rate", "decline") == [
        ("SOUTH", 23.0, 14.38, -8.62)]


def test_quarterly_leaders_keep_ties(spark, root):
    out = analysis.quarterly_top_makers(spark, root, n=2)
    assert rows(out, "quarter", "maker", "electric_vehicles_sold") == [
        ("Q1", "ALPHA", 650), ("Q1", "BETA", 100), ("Q1", "DELTA", 300), ("Q1", "GAMMA", 40),
        ("Q4", "GAMMA", 90)]


def test_compare_named_states(spark, root):
    sales = analysis.compare_state_sales(spark, root, names=["north", " South ", "north"])
    assert rows(sales, "state", "electric_vehicles_sold") == [("NORTH", 600), ("SOUTH", 23)]
    pen = analysis.compare_state_penetration(spark, root, names=["North", "South"])
    assert rows(pen, "state", "penetration_rate") == [("NORTH", 27.7778), ("SOUTH", 14.375)]


def test_cagr_variants(spark, root):
    makers = analysis.maker_cagr(spark, root)
    assert rows(makers, "maker", "cagr_percent") == [
        ("ALPHA", 100), ("BETA", -50), ("DELTA", None), ("GAMMA", 50)]
    states = analysis.state_cagr_fraction(spark, root)
    assert rows(states, "state", "cagr_fraction") == [
        ("EAST", None), ("NORTH", 1.0), ("SOUTH", -0.5), ("WEST", None)]
    market = analysis.state_market_cagr(spark, root)
    assert rows(market, "state", "cagr_percent") == [
        ("EAST", 0), ("NORTH", 20), ("SOUTH", -37), ("WEST", None)]


def test_seasons(spark, root):
    out = analysis.seasonal_peaks_lows(spark, root, k=1)
    assert rows(out, "season", "month", "electric_vehicles_sold") == [
        ("low", "March", 90), ("peak", "April", 1185)]


def test_projection(spark, root):
    out = analysis.state_sales_projection_frame(spark, root)
    assert rows(out, "state", "penetration_rate", "projected_sales") == [
        ("EAST", 10.0, None), ("NORTH", 20.39, 38400), ("SOUTH", 20.54, 0), ("WEST", None, None)]


def test_revenue_and_growth(spark, root):
    rev = analysis.category_revenue(spark, root)
    four = rows(rev.where("vehicle_category = '4-Wheelers'"), "fiscal_year", "revenue")
    assert four == [(2022, 288_000_000), (2023, 300_000_000), (2024, 649_500_000)]
    growth = analysis.revenue_growth(spark, root)
    assert rows(growth, "vehicle_category", "base_year", "growth_percent") == [
        ("2-Wheelers", 2022, 300.0), ("4-Wheelers", 2022, 125.52), ("4-Wheelers", 2023, 116.5)]


def test_orphan_category_month(spark, root):
    out = quality.orphan_keys(state_fact(spark, root, False), maker_fact(spark, root, False),
                              ["date", "vehicle_category"])
    assert rows(out, "date", "vehicle_category") == [(D(2023, 4, 1), "2-Wheelers")]


def test_copies_count_once(spark, root):
    fact = loads.load_maker_reports(spark, root)
    alpha = fact.where("maker = 'ALPHA' AND date = DATE'2023-04-01'").first()
    assert (alpha.electric_vehicles_sold, alpha.reports) == (400, 1)


def test_a_drifted_column_type_is_reported(spark, tmp_path):
    for name, kind in (("maker_sales", "string"), ("state_sales", "int"), ("state_upload", "string")):
        spark.createDataFrame([(12345,), (None,)], "vehicle_category int").selectExpr(
            f"CAST(vehicle_category AS {kind})").write.parquet(str(tmp_path / f"{name}.parquet"))
    assert rows(loads.column_conformance(spark, str(tmp_path)), "table_name", "data_type", "max_length", "null_rows") == [
        ("maker_sales", "string", 5, 1), ("state_sales", "int", 5, 1), ("state_upload", "string", 5, 1)]


def test_unmatched_categories_not_in_semantics(spark):
    left = spark.createDataFrame([("2-Wheelers",), ("Bus",), (None,)], "vehicle_category string")
    right = spark.createDataFrame([("2-Wheelers",)], "vehicle_category string")
    assert rows(quality.unmatched_values(spark, left, right, "vehicle_category"),
                "vehicle_category") == [("Bus",)]
    with_null = right.unionByName(spark.createDataFrame([(None,)], "vehicle_category string"))
    assert quality.unmatched_values(spark, left, with_null, "vehicle_category").count() == 0


def test_named_projection_is_replaced_not_duplicated(spark, root):
    first = loads.save_and_reload_projection(spark, root, name="projection_small")
    again = loads.save_and_reload_projection(spark, root, name="projection_small")
    assert again.count() == first.count() == 4
    assert spark.table("projection_small").count() == 4
    report = {r.state: (r.current_sales_k, r.projected_sales_m)
              for r in loads.projection_report(spark, root).collect()}
    assert report["NORTH"] == ("0.6 K", "0.0 M")
    assert report["WEST"] == ("0.0 K", None)


def test_maker_share_change(spark, root):
    got = {(r.fiscal_year, r.vehicle_category, r.maker):
           (r.electric_vehicles_sold, r.share_percent, r.prev_share_percent, r.share_change_points)
           for r in analysis.maker_share_change(spark, root).collect()}
    assert got[(2022, "4-Wheelers", "ALPHA")] == (100, 41.67, None, None)
    assert got[(2022, "4-Wheelers", "DELTA")] == (0, 0.0, None, None)
    assert got[(2023, "4-Wheelers", "ALPHA")] == (150, 100.0, 41.67, 58.33)
    assert got[(2024, "4-Wheelers", "ALPHA")] == (400, 49.08, 100.0, -50.92)
    # Beta skipped a year: 2022 is not the previous year of 2024.
    assert got[(2024, "4-Wheelers", "BETA")] == (25, 3.07, None, None)
    assert got[(2024, "4-Wheelers", "GAMMA")] == (90, 11.04, None, None)
    assert got[(2024, "4-Wheelers", "DELTA")] == (300, 36.81, None, None)
    assert got[(2022, "2-Wheelers", "OMEGA")] == (70, 100.0, None, None)
    assert len(got) == 10


def test_state_projection_report_by_category_labels(spark, root):
    from decimal import ROUND_HALF_UP, Decimal

    def label(n, divisor, suffix):
        if n is None:
            return None
        tenths = (Decimal(n) / divisor).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
        return f"{tenths}{suffix}"

    plain = {(r.vehicle_category, r.state): r
             for r in analysis.state_projection_by_category(spark, root).collect()}
    report = analysis.state_projection_report_by_category(spark, root).collect()
    assert len(report) == len(plain)
    for r in report:
        p = plain[(r.vehicle_category, r.state)]
        assert r.cagr_percent == p.cagr_percent
        assert r.end_sales_k == label(p.end_sales, 1000, " K")
        assert r.projected_sales_m == label(p.projected_sales, 1_000_000, " M")


#: Results worked out by hand from MAKERS and STATES: job, columns, expected rows (sorted, one category or year where said).
WORKED = [
    ("fiscal_year_summary", None, [
        (2022, 242, 1950, 12.41, 192 * 1_500_000 + 50 * 85_000, None), (2023, 200, 1000, 20.0, 300_000_000, -17.36),
        (2024, 633, 2370, 26.71, 433 * 1_500_000 + 200 * 85_000, 216.5)]),
    ("state_category_leaders", "fiscal_year = 2022 AND vehicle_category = '4-Wheelers'", [
        (2022, "4-Wheelers", "EAST", 0, 3, 0.0), (2022, "4-Wheelers", "NORTH", 100, 1, 52.08),
        (2022, "4-Wheelers", "SOUTH", 92, 2, 47.92)]),
    ("penetration_leaders_by_year", "fiscal_year = 2022", [
        (2022, "2-Wheelers", "NORTH", 10.0, 1), (2022, "4-Wheelers", "EAST", 0.0, 3),
        (2022, "4-Wheelers", "NORTH", 10.0, 2), (2022, "4-Wheelers", "SOUTH", 23.0, 1)]),
    ("maker_quarterly_growth", "maker = 'ALPHA'", [
        (2022, "Q1", "4-Wheelers", "ALPHA", 100, None, None, None, None),
        (2023, "Q1", "4-Wheelers", "ALPHA", 150, None, 100, None, 50.0),
        (2024, "Q1", "4-Wheelers", "ALPHA", 400, None, 150, None, 166.67)]),
    ("category_quarterly_trend", "fiscal_year = 2024", [
        (2024, "Q1", "4-Wheelers", 725, 3, 1), (2024, "Q4", "4-Wheelers", 90, 1, 1)]),
    ("category_monthly_trend", "fiscal_year = 2024 AND vehicle_category = '4-Wheelers'", [
        (D(2023, 4, 1), 2024, "4-Wheelers", 410, 1490, 27.52, 410), (D(2024, 3, 1), 2024, "4-Wheelers", 23, 160, 14.38, 433)]),
    ("maker_revenue", "fiscal_year = 2022", [
        (2022, "ALPHA", 100, 150_000_000), (2022, "BETA", 100, 150_000_000), (2022, "DELTA", 0, 0),
        (2022, "GAMMA", 40, 60_000_000), (2022, "OMEGA", 70, 5_950_000)]),
    ("state_revenue", "state = 'NORTH'", [
        (2022, "NORTH", 150, 154_250_000), (2023, "NORTH", 200, 300_000_000), (2024, "NORTH", 600, 617_000_000)]),
    ("state_scorecard", None, [
        ("EAST", 10, 90, 15_000_000, 10.0, None), ("NORTH", 950, 3710, 1_071_250_000, 20.39, 100),
        ("SOUTH", 115, 445, 172_500_000, 20.54, -50), ("WEST", 0, 0, 0, None, None)]),
    ("state_category_mix", "state IN ('NORTH', 'SOUTH')", [("NORTH", 250, None, 700, 26.32), ("SOUTH", None, None, 115, None)]),
    ("state_penetration_by_year", "state = 'NORTH' AND vehicle_category = '4-Wheelers'", [
        (2022, "4-Wheelers", "NORTH", 100, 1000, 10.0, None), (2023, "4-Wheelers", "NORTH", 200, 1000, 20.0, 10.0),
        (2024, "4-Wheelers", "NORTH", 400, 1440, 27.78, 7.78)]),
    ("maker_yearly_rank", "vehicle_category = '4-Wheelers' AND fiscal_year <> 2023", [
        (2022, "4-Wheelers", "ALPHA", 100, 1, None), (2022, "4-Wheelers", "BETA", 100, 1, None),
        (2022, "4-Wheelers", "DELTA", 0, 3, None), (2022, "4-Wheelers", "GAMMA", 40, 2, None),
        (2024, "4-Wheelers", "ALPHA", 400, 1, 1), (2024, "4-Wheelers", "BETA", 25, 4, None),
        (2024, "4-Wheelers", "DELTA", 300, 2, None), (2024, "4-Wheelers", "GAMMA", 90, 3, None)]),
    ("ev_vs_traditional", "fiscal_year = 2024", [
        (2024, "EAST", 10, 40, 3, 3), (2024, "NORTH", 600, 1560, 1, 1), (2024, "SOUTH", 23, 137, 2, 2),
        (2024, "WEST", 0, 0, 4, 4)]),
    ("maker_state_reconciliation", "year(date) = 2023", [
        (D(2023, 4, 1), "2-Wheelers", None, 200, None, None), (D(2023, 4, 1), "4-Wheelers", 725, 410, -315, 0.5655)]),
    ("revenue_yoy", None, [
        ("4-Wheelers", 2023, 288_000_000, 300_000_000, 4.17), ("4-Wheelers", 2024, 300_000_000, 649_500_000, 116.5)]),
    ("maker_projection", "vehicle_category = '4-Wheelers'", [
        ("4-Wheelers", "ALPHA", 100, 400, 100, 400 * 2**6), ("4-Wheelers", "BETA", 100, 25, -50, 0),
        ("4-Wheelers", "DELTA", 0, 300, None, None), ("4-Wheelers", "GAMMA", 40, 90, 50, 1025)]),
    ("category_top_makers_cross_join", "rank = 1", [
        ("2-Wheelers", "OMEGA", 70 * 36, 1), ("4-Wheelers", "ALPHA", 650 * 36, 1)]),
    ("maker_activity_span", "maker IN ('DELTA', 'GAMMA')", [
        ("4-Wheelers", "DELTA", D(2021, 4, 1), D(2023, 4, 1), 2, 1, 23),
        ("4-Wheelers", "GAMMA", D(2021, 4, 1), D(2024, 3, 1), 2, 0, 34)]),
    ("state_data_quality_flags", None, [(D(2023, 4, 1), "4-Wheelers", "WEST", ["zero_total"])]),
    ("years_to_target_penetration", "state = 'NORTH'", [("NORTH", 27.78, 2025)]),
    ("key_profile", None, [(20, 10, 10, 2, 0)]),
    ("report_latency", "fact = 'state_sales' AND date >= '2023-04-01'", [
        ("state_sales", D(2023, 4, 1), 4, 397, 4, 4), ("state_sales", D(2024, 3, 1), 1, 61, 0, 0)]),
]


@pytest.mark.parametrize("name,part,expected", WORKED, ids=[w[0] for w in WORKED])
def test_worked_by_hand(spark, root, name, part, expected):
    job = getattr(analysis, name, None) or getattr(loads, name)
    assert sorted(map(tuple, job(spark, root).where(part or "true").collect()), key=repr) == expected


def test_year_given_as_text(spark, root):
    as_text, as_number = (analysis.top_makers_by_sales(spark, root, category="4-Wheelers", years=years).collect()
                          for years in (("2023", "2024"), (2023, 2024)))
    assert as_text == as_number and as_text
