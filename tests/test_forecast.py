"""The monthly forecast, scored on fiscal years held out of its input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from evlens.operators.forecast import seasonal_forecast
from evlens.plans import analysis
from evlens.plans.inputs import maker_fact


@pytest.fixture(scope="module")
def fact(spark, data_root):
    return maker_fact(spark, f"{data_root}/sf0.1", with_calendar=False)


def _error(fc, fact):
    actual = fact.groupBy("vehicle_category", "date").agg(
        F.sum("electric_vehicles_sold").alias("a"))
    j = fc.join(actual, ["vehicle_category", "date"], "left").fillna(0, ["a"])
    return j.agg((F.sum(F.abs(F.col("forecast_sales") - F.col("a"))) / F.sum("a"))).first()[0]


@pytest.mark.parametrize("as_of", ["2019-03-01", "2021-03-01", "2022-03-01", "2023-03-01"])
def test_held_out_year_error_is_small(fact, as_of):
    fc = seasonal_forecast(fact, 12, as_of=as_of)
    assert fc.count() == 3 * 12
    assert _error(fc, fact) < 0.2


def test_shares_cover_the_year_and_job_shape(spark, data_root, fact):
    fc = seasonal_forecast(fact, 12, as_of="2022-03-01")
    shares = fc.groupBy("vehicle_category").agg(F.sum("seasonal_share").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in shares)
    job = analysis.seasonal_sales_forecast(spark, f"{data_root}/sf0.001")
    assert job.columns == ["vehicle_category", "date", "horizon", "seasonal_share",
                           "growth_factor", "forecast_sales"]
    assert {r.horizon for r in job.collect()} == set(range(1, 13))
