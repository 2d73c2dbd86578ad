"""Sketch-based jobs stay within their stated error against exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from evlens.operators import clean
from evlens.plans import analysis, loads
from evlens.plans.inputs import maker_fact
from evlens.sources import tables


def test_distinct_makers_within_error(spark, data_root):
    root = f"{data_root}/sf0.01"
    exact = {(r[0], r[1]): r[2] for r in maker_fact(spark, root)
             .groupBy("fiscal_year", "vehicle_category").agg(F.countDistinct("maker")).collect()}
    est = {(r[0], r[1]): r[2] for r in analysis.approx_makers_per_period(spark, root).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert all(est[k] == exact[k] for k in exact if exact[k] < 100)


def test_quantiles_are_report_values_within_rank_error(spark, data_root):
    root = f"{data_root}/odd"
    flagged = clean.flag_maker_reports(tables.maker_reports(spark, root),
                                       tables.calendar(spark, root))
    valid = clean.distinct_reports(flagged.where("reason IS NULL"))
    values = {}
    for r in valid.select("vehicle_category", "electric_vehicles_sold").collect():
        values.setdefault(r[0], []).append(r[1])
    for row in loads.approx_report_size_quantiles(spark, root).collect():
        v = sorted(values[row.vehicle_category])
        n = len(v)
        assert row.reports == n
        for p, q in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert q in v
            below = sum(x < q for x in v)
            upto = sum(x <= q for x in v)
            gap = 0 if below <= p * n <= upto else min(abs(below - p * n), abs(upto - p * n))
            assert gap <= 0.01 * n


def test_heavy_makers_meet_the_threshold(spark, data_root):
    root = f"{data_root}/sf0.01"
    fact = maker_fact(spark, root, with_calendar=False)
    sums = fact.groupBy("date", "maker").agg(F.sum("electric_vehicles_sold").alias("s"))
    totals = sums.groupBy("date").agg(F.sum("s").alias("t"))
    joined = sums.join(totals, "date")
    must = {(r.date, r.maker) for r in joined.where("t > 0 AND s >= 0.10 * t").collect()}
    never = {(r.date, r.maker) for r in joined.where("s < 0.09 * t").collect()}
    got = {(r.date, r.maker) for r in analysis.approx_heavy_makers(spark, root).collect()}
    assert must <= got
    assert not (got & never)
