"""The watermark lookup of the late-report stream against its definition.

For a report arriving at ``t`` the watermark is the latest sales month whose
earliest arrival is strictly before ``t``. All times here are made up.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from evlens.streaming.jobs import _month_of, watermark_intervals

D, T = dt.date, dt.datetime


def _lookup(spark, seen, reports):
    first_seen = spark.createDataFrame(seen, "date date, first_arrival timestamp")
    rep = spark.createDataFrame(reports, "id int, reported_at timestamp")
    intervals = watermark_intervals(first_seen, rep.agg(F.max("reported_at")).scalar())
    t = F.col("reported_at")
    inside = ((F.col("_m") == F.col("_bin")) & (t > F.col("_lo"))
              & (F.col("_hi").isNull() | (t <= F.col("_hi"))))
    joined = rep.withColumn("_m", _month_of(t)).join(F.broadcast(intervals), inside, "left")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "NestedLoop" not in plan
    rows = joined.select("id", "_mark").collect()
    assert len(rows) == len(reports)  # intervals never overlap
    return {r.id: r._mark for r in rows}


def _brute(seen, t):
    if t is None:
        return None
    before = [d for d, a in seen if a is not None and a < t]
    return max(before) if before else None


def test_boundaries_ties_and_gaps(spark):
    seen = [(D(2023, 1, 1), T(2023, 2, 10)), (D(2023, 3, 1), T(2023, 2, 10)),
            (D(2022, 6, 1), T(2023, 5, 1)), (D(2023, 7, 1), T(2023, 9, 30, 23, 59, 59)),
            (D(2021, 1, 1), None)]
    reports = [(1, T(2023, 2, 10)), (2, T(2023, 2, 10, 0, 0, 1)), (3, T(2020, 1, 1)),
               (4, T(2023, 5, 1)), (5, T(2024, 12, 31)), (6, None), (7, T(2023, 9, 30, 23, 59, 59)),
               (8, T(2023, 10, 1))]
    got = _lookup(spark, seen, reports)
    assert got == {i: _brute(seen, t) for i, t in reports}
    assert got[1] is None and got[2] == D(2023, 3, 1) and got[8] == D(2023, 7, 1)


def test_random_history_matches_definition(spark):
    rng = random.Random(7)
    start = T(2020, 1, 1)
    seen = [(D(2019 + m // 12, m % 12 + 1, 1),
             start + dt.timedelta(days=rng.randrange(0, 900), seconds=rng.randrange(0, 86400)))
            for m in range(40)]
    reports = [(i, start + dt.timedelta(days=rng.randrange(-30, 1000),
                                        seconds=rng.randrange(0, 86400)))
               for i in range(500)]
    reports += [(1000 + i, a) for i, (_, a) in enumerate(seen[:10])]  # exactly on a step
    got = _lookup(spark, seen, reports)
    assert got == {i: _brute(seen, t) for i, t in reports}
