"""Physical-plan checks: the jobs stay inside the JVM and scan what they need."""

from __future__ import annotations

import re

import pytest

from evlens.plans import analysis, loads

ANALYSES = [n for n in dir(analysis)
            if not n.startswith("_") and callable(getattr(analysis, n))
            and getattr(getattr(analysis, n), "__module__", "") == analysis.__name__
            # searches over whole series, which are Python
            and n not in ("adoption_turning_points", "seasonally_adjusted_sales", "peer_states")]
AUDITS = ["audit_orphan_dates", "audit_orphan_category_months", "unmatched_categories",
          "column_conformance", "key_profile", "report_copy_audit", "maker_name_variants",
          "report_latency", "quarantine_summary", "superseded_upload_lines",
          "upload_changes_vs_reports", "upload_file_manifest", "approx_report_size_quantiles"]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("name", ANALYSES + AUDITS)
def test_no_python_and_no_cartesian_product(spark, root, name):
    job = getattr(analysis, name, None) or getattr(loads, name)
    plan = plan_of(job(spark, root))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("name,table", [("penetration_decline", "state_sales"),
                                        ("state_sales_projection_frame", "state_sales"),
                                        ("maker_cagr", "maker_sales"),
                                        ("maker_entry_cohorts", "maker_sales")])
def test_one_fact_scan(spark, root, name, table):
    plan = plan_of(getattr(analysis, name)(spark, root))
    assert len(re.findall(rf"FileScan parquet [^\n]*{table}\.parquet", plan)) == 1


def test_year_window_reaches_the_scan(spark, root):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = plan_of(analysis.top_makers_by_sales(spark, root))
    scan = [line for line in plan.splitlines() if "maker_sales.parquet" in line][0]
    assert "GreaterThanOrEqual(date,2022-04-01)" in scan
    assert "LessThanOrEqual(date,2024-03-01)" in scan


def test_only_needed_columns_are_read(spark, root):
    plan = plan_of(analysis.state_category_mix(spark, root))
    scan = [line for line in plan.splitlines() if "state_sales.parquet" in line][0]
    assert "reported_at" not in scan.split("ReadSchema:")[1]


def test_per_group_top_k_is_limited_before_the_window(spark, root):
    plan = plan_of(analysis.penetration_leaders_by_year(spark, root))
    assert "WindowGroupLimit" in plan
