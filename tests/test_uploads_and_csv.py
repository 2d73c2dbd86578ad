"""Upload-line parsing rules, winner choice, and the CSV round trip.

Every line, name and number below is made up for the test; several lines are
deliberately malformed.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from evlens.operators import uploads
from evlens.sources.calendar import fiscal_calendar
from evlens.sources.csv_io import SALES_CSV_SCHEMA, read_sales_csv, write_sales_csv
from evlens.sources.tables import PRICE_SCHEMA, UPLOAD_LINE_SCHEMA

AT = dt.datetime(2023, 8, 2, 10, 0, 0)
F_JUL = "uploads/2023/07/a.csv"

LINES = [
    # (id, date, state, category, ev, total, expected reason)
    (1, "01-Jul-23", " north  coast ", "2-Wheelers", "88", "900", None),
    (2, "01-JUL-23", "North Coast", " 4w ", "1", "2", "category"),
    (3, "01-jul-23", "North Coast", "4-wheelers", " 88 ", "900", None),
    (4, "01-Sept-23", "North Coast", "2-Wheelers", "1", "2", "date"),
    (5, "2023-07-01", "North Coast", "2-Wheelers", "1", "2", "date"),
    (6, "31-Jul-23", "North Coast", "2-Wheelers", "1", "2", "date"),
    (7, "01-Jul-23", "   ", "2-Wheelers", "1", "2", "state_or_maker"),
    (8, "01-Jul-23", "North Coast", "2-Wheelers", "1,204", "2000", "count"),
    (9, "01-Jul-23", "North Coast", "2-Wheelers", "1e3", "2000", "count"),
    (10, "01-Jul-23", "North Coast", "2-Wheelers", "-5", "20", "count"),
    (11, "01-Jul-23", "North Coast", "2-Wheelers", "12.0", "20", "count"),
    (12, "01-Jul-23", "North Coast", "2-Wheelers", "30", "20", "ev_above_total"),
    (13, "01-Jul-23", "North Coast", "2-Wheelers", None, "20", "count"),
    (14, "01-Jul-30", "North Coast", "2-Wheelers", "1", "2", "date"),
    (15, None, "North Coast", "2-Wheelers", "1", "2", "date"),
    (16, "01-Jul-23", "North Coast", "Four-Wheelers", "1", "2", "category"),
    (17, "01-Jul-23", "North Coast", "2-Wheelers", "99999999999999999999", "9", "count"),
]


@pytest.fixture()
def flagged(spark):
    lines = spark.createDataFrame(
        [(i, F_JUL, i + 1, d, s, c, e, t, AT) for i, d, s, c, e, t, _ in LINES],
        UPLOAD_LINE_SCHEMA)
    prices = spark.createDataFrame([("2-Wheelers", 1), ("4-Wheelers", 2), ("3-Wheelers", 3)],
                                   PRICE_SCHEMA)
    cal = fiscal_calendar(spark, "2020-04-01", "2025-03-01")
    # Every line delivered twice: copies must count once.
    return uploads.flag_upload_lines(lines.unionByName(lines), cal, prices)


def test_each_rule_rejects_with_its_reason(flagged):
    got = {r.upload_id: r.reason for r in flagged.select("upload_id", "reason").collect()}
    assert got == {i: reason for i, *_, reason in LINES}


def test_parsed_values_are_typed_and_normalised(flagged):
    rows = {r.upload_id: r for r in uploads.parsed_lines(flagged).collect()}
    assert set(rows) == {1, 3}
    assert rows[1].state == "NORTH COAST" and rows[1].date == dt.date(2023, 7, 1)
    assert rows[3].vehicle_category == "4-Wheelers" and rows[3].electric_vehicles_sold == 88


def test_latest_line_wins_then_file_then_line(spark):
    base = dict(date=dt.date(2023, 7, 1), vehicle_category="2-Wheelers", state="X")
    rows = [
        {**base, "upload_id": 1, "file_name": "a", "line_no": 9, "uploaded_at": AT,
         "electric_vehicles_sold": 1, "total_vehicles_sold": 10},
        {**base, "upload_id": 2, "file_name": "b", "line_no": 2, "uploaded_at": AT,
         "electric_vehicles_sold": 2, "total_vehicles_sold": 10},
        {**base, "upload_id": 3, "file_name": "b", "line_no": 3, "uploaded_at": AT,
         "electric_vehicles_sold": 3, "total_vehicles_sold": 10},
        {**base, "upload_id": 4, "file_name": "z", "line_no": 1,
         "uploaded_at": AT - dt.timedelta(days=1),
         "electric_vehicles_sold": 4, "total_vehicles_sold": 10},
    ]
    parsed = spark.createDataFrame(rows).select(*uploads.PARSED_COLUMNS)
    winners = uploads.winning_lines(parsed)
    assert [r.upload_id for r in winners.collect()] == [3]
    lost = {r.upload_id: r.counts_differ for r in uploads.superseded(parsed, winners).collect()}
    assert lost == {1: True, 2: True, 4: True}


def test_csv_round_trip_keeps_awkward_names(spark, tmp_path):
    rows = [(dt.date(2005, 4, 1), "2-Wheelers", 'ACME, "QUICK" & SONS', 5),
            (dt.date(2024, 12, 1), "4-Wheelers", "ÉLAN-MOTORS\nEAST", 0),
            (dt.date(2019, 9, 1), "3-Wheelers", "  PADDED  ", 12345678901)]
    df = spark.createDataFrame(rows, SALES_CSV_SCHEMA)
    path = str(tmp_path / "csv")
    write_sales_csv(df, path)
    text = "".join(p.read_text() for p in (tmp_path / "csv").rglob("*.csv"))
    assert "01-Apr-05" in text and '"ACME, ""QUICK"" & SONS"' in text
    back = read_sales_csv(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_csv_read_fails_on_malformed_line(spark, tmp_path):
    bad = tmp_path / "bad"
    bad.mkdir()
    (bad / "x.csv").write_text("date,vehicle_category,maker,electric_vehicles_sold\n"
                               "01-Jul-23,2-Wheelers,OK,5\n"
                               "2023-07-01,2-Wheelers,BROKEN,five\n")
    with pytest.raises(Exception):
        read_sales_csv(spark, str(bad)).collect()


def test_file_manifest_counts(flagged):
    row = uploads.file_manifest(flagged).first()
    assert row.folder_month == dt.date(2023, 7, 1)
    assert (row.lines, row.parsed_lines, row.rejected_lines) == (17, 2, 15)
    assert row.month_mismatches == 0
    assert flagged.where(F.col("reason").isNull()).count() == 2
