"""Registered jobs on a fresh store, on tables stored as folders, and when called again."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from evlens.functions.keys import name_key, python_name_key
from evlens.functions.parse import parse_month_date
from evlens.operators.incremental import IncrementalMakerTable
from evlens.plans import loads
from evlens.sources import tables
from evlens.streaming import jobs


@pytest.fixture(scope="module")
def as_folders(spark, data_root, tmp_path_factory):
    """The smallest sample tables, with the two streamed ones as folders of part files."""
    folder = tmp_path_factory.mktemp("folders")
    for name in ("dim_month", "unit_prices", "state_sales"):
        shutil.copy(f"{data_root}/sf0.001/{name}.parquet", folder)
    for name in ("maker_sales", "state_upload"):
        tables.scan_table(spark, f"{data_root}/sf0.001", name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("job", [jobs.stream_monthly_category_totals, jobs.stream_watermarked_totals,
                                 jobs.stream_state_uploads])
def test_stream_reads_folders_and_resumes(spark, data_root, as_folders, job):
    expected = rows(job(spark, f"{data_root}/sf0.001"))
    assert expected
    assert rows(job(spark, as_folders)) == expected
    assert rows(job(spark, as_folders)) == expected


def test_upsert_on_a_fresh_store(spark, as_folders):
    first = rows(loads.upsert_state_uploads(spark, as_folders))
    assert first and rows(loads.upsert_state_uploads(spark, as_folders)) == first


def test_far_upper_bound_leaves_later_reports_to_load(spark, as_folders, scratch):
    raw, calendar = tables.maker_reports(spark, as_folders), tables.calendar(spark, as_folders)
    early = F.col("reported_at") < "2020-01-01"
    parts = IncrementalMakerTable(spark, f"{scratch}/parts")
    parts.load(raw.where(early), calendar, upper="2030-01-01 00:00:00")
    parts.load(raw, calendar)
    whole = IncrementalMakerTable(spark, f"{scratch}/whole")
    whole.load(raw, calendar)
    assert rows(parts.read()) == rows(whole.read())


def test_odd_white_space(spark):
    df = spark.createDataFrame([("01-Jul-23\n", "Volt Bikes ")], "date string, maker string")
    row = df.select(parse_month_date("date").alias("date"), name_key("maker").alias("maker")).first()
    assert row["date"] is None
    assert row["maker"] == python_name_key("Volt Bikes ")
