"""Audits and upload reports over tables with faults planted for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from evlens.plans import analysis, loads
from evlens.sources.calendar import fiscal_calendar
from tests.conftest import write_tables

D = dt.date
AT = dt.datetime(2024, 6, 1)
TWO = "2-Wheelers"


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    lines = [("01-Apr-23", "North", TWO, "7", "10"), ("01-May-23", "north", "2-wheelers", "3", "10"),
             ("01-Jun-23", "North", TWO, "1", "9"), ("1-Jun-23", "North", TWO, "1", "9"), ("01-Jun-23", "North", "2W", "1", "9"),
             ("01-Jun-23", " ", TWO, "1", "9"), ("01-Jun-23", "North", TWO, "1,0", "90"), ("01-Jun-23", "North", TWO, "10", "9")]
    uploads = [(i, "2023/06/north.csv", i + 2, *line, AT) for i, line in enumerate(lines)]
    return write_tables(spark, str(tmp_path_factory.mktemp("dirty")), {
        "dim_month": [tuple(r) for r in fiscal_calendar(spark, "2022-04-01", "2024-03-01").collect()],
        "unit_prices": [(TWO, 10)],
        "maker_sales": [
            (1, D(2023, 4, 1), TWO, "Volt  Bikes", 5, AT), (1, D(2023, 4, 1), TWO, "Volt  Bikes", 5, AT),
            (2, D(2023, 5, 1), TWO, "VOLT BIKES ", 6, AT), (3, D(2023, 4, 1), TWO, "Others", 9, AT),
            (4, D(2023, 4, 1), TWO, "Others", 6, AT), (5, D(2030, 1, 1), TWO, "Late", 1, AT), (6, None, TWO, "Late", 1, AT),
            (7, D(2023, 4, 1), None, "Late", 1, AT), (8, D(2023, 4, 1), TWO, "Late", -1, AT),
            (9, D(2023, 4, 1), TWO, "Twice", 1, AT), (9, D(2023, 4, 1), TWO, "Twice", 2, AT)],
        "state_sales": [
            (1, D(2023, 4, 1), "North", TWO, 5, 10, AT), (2, D(2023, 5, 1), "North", TWO, 3, 10, AT),
            (3, D(2023, 5, 1), "South", TWO, 11, 10, AT), (4, D(2030, 1, 1), "South", TWO, 1, 10, AT)],
        "state_upload": [*uploads, uploads[0]]})


def found(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def test_rejected_records_are_counted_by_reason(spark, root):
    assert found(loads.quarantine_summary(spark, root)) == [
        ("maker_sales", "category", 1), ("maker_sales", "count", 1), ("maker_sales", "date", 2),
        ("state_sales", "date", 1), ("state_sales", "ev_above_total", 1), ("state_upload", "category", 1),
        ("state_upload", "count", 1), ("state_upload", "date", 1), ("state_upload", "ev_above_total", 1),
        ("state_upload", "state_or_maker", 1)]


def test_repeated_and_conflicting_deliveries(spark, root):
    assert found(loads.report_copy_audit(spark, root)) == [
        ("maker_sales", 11, 9, 2, 2, 1), ("state_sales", 4, 4, 0, 0, 0), ("state_upload", 9, 8, 1, 1, 0)]


def test_spellings_of_one_maker(spark, root):
    assert found(loads.maker_name_variants(spark, root)) == [("VOLT BIKES", 2, 2, 11)]


def test_months_missing_from_the_calendar(spark, root):
    assert [r for r in found(loads.audit_orphan_dates(spark, root)) if r[1]] == [
        ("maker_sales", D(2030, 1, 1), 1), ("state_sales", D(2030, 1, 1), 1)]


def test_what_uploads_change(spark, root):
    assert found(loads.upload_changes_vs_reports(spark, root)) == [
        (D(2023, 4, 1), TWO, "NORTH", "update", 5, 10, 7, 10, 2), (D(2023, 5, 1), TWO, "NORTH", "same", 3, 10, 3, 10, 0),
        (D(2023, 6, 1), TWO, "NORTH", "insert", None, None, 1, 9, None)]


def test_the_catch_all_maker(spark, root):
    assert found(analysis.maker_lifetime_total(spark, root)) == [("OTHERS", 15)]
    share = analysis.catch_all_share(spark, root).first()
    assert (share["others_sales"], share["others_reports"]) == (15, 2)
    assert share["others_share"] == round(100 * 15 / share["all_sales"], 2)
