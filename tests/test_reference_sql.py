"""Every job against its reference SQL, run by DuckDB over the same tables.

Runs on the smallest sample and on the deliberately dirty copy (NULLs,
repeated rows, repeated keys). Rows are compared as multisets; doubles within
a relative 1e-12 or an absolute 1e-9 (two correct sums of the same doubles
may differ in the last bits, so rounding both to fixed places could split
a tie at a rounding boundary).
"""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pytest

from evlens.plans import analysis, loads
from evlens.plans.reference_sql import reference_queries
from evlens.streaming import jobs as streams

JOBS = {
    **{n: getattr(analysis, n) for n in dir(analysis) if not n.startswith("_")},
    **{n: getattr(loads, n) for n in dir(loads) if not n.startswith("_")},
    **{n: getattr(streams, n) for n in dir(streams) if n.startswith("stream_")},
}
TABLES = ["dim_month", "unit_prices", "maker_sales", "state_sales", "state_upload"]
SAMPLES = ["sf0.001", "odd"]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(v):
    """Doubles coarsened to six places only to line rows up for comparison."""
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, tuple):
        return tuple(_sort_key(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _bag(rows):
    normed = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(normed, key=lambda r: repr(_sort_key(r)))


def same_bag(got, expected) -> bool:
    """Multiset equality of two row lists, doubles compared with a tolerance."""
    a, b = _bag(got), _bag(expected)
    return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))


@pytest.fixture(scope="module")
def duck(data_root):
    cons = {}
    for sample in SAMPLES:
        con = duckdb.connect()
        con.sql("SET TimeZone = 'UTC'")
        for t in TABLES:
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_root}/{sample}/{t}.parquet'")
        cons[sample] = con
    yield cons
    for con in cons.values():
        con.close()


@pytest.mark.parametrize("sample", SAMPLES)
@pytest.mark.parametrize("name", sorted(reference_queries()))
def test_job_matches_reference_sql(spark, duck, data_root, sample, name):
    job = JOBS[name]
    got = job(spark, f"{data_root}/{sample}").collect()
    expected = duck[sample].sql(reference_queries()[name]).fetchall()
    assert same_bag(got, expected), (_bag(got)[:5], _bag(expected)[:5])
