"""Analyses read the written clean facts when the session asks for them."""

from __future__ import annotations

import pytest

from evlens.plans import analysis, loads
from evlens.plans.inputs import STORED_SETTING

JOBS = ["top_makers_by_sales", "maker_cagr", "maker_market_share", "state_scorecard",
        "top_states_by_penetration", "category_monthly_trend", "maker_activity_span"]


@pytest.fixture(scope="module")
def loaded(spark, data_root):
    root = f"{data_root}/sf0.001"
    loads.load_maker_reports(spark, root)
    loads.load_state_reports(spark, root)
    return root


@pytest.mark.parametrize("name", JOBS)
def test_stored_and_derived_facts_agree(spark, loaded, name):
    job = getattr(analysis, name)
    derived = sorted(map(tuple, job(spark, loaded).collect()), key=repr)
    spark.conf.set(STORED_SETTING, "stored")
    try:
        df = job(spark, loaded)
        stored = sorted(map(tuple, df.collect()), key=repr)
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset(STORED_SETTING)
    assert stored == derived
    assert "maker_sales.parquet" not in plan and "state_sales.parquet" not in plan


def test_stored_mode_needs_a_load(spark, tmp_path):
    spark.conf.set(STORED_SETTING, "stored")
    try:
        with pytest.raises(FileNotFoundError):
            analysis.maker_cagr(spark, str(tmp_path / "never_loaded"))
    finally:
        spark.conf.unset(STORED_SETTING)
