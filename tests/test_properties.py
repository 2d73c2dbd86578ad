"""Laws the analyses must obey, checked on generated tables.

Generated makers, states and counts are invented for the test.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from evlens.operators import clean, penetration
from evlens.sources.calendar import fiscal_calendar
from evlens.sources.tables import MAKER_REPORT_SCHEMA, STATE_REPORT_SCHEMA

AT = dt.datetime(2024, 6, 1)
MONTHS = [dt.date(2021 + (m + 3) // 12, (m + 3) % 12 + 1, 1) for m in range(36)]

state_rows = st.lists(
    st.tuples(st.sampled_from(MONTHS), st.sampled_from(["North", "south", "East "]),
              st.sampled_from(["2-Wheelers", "4-Wheelers"]),
              st.integers(0, 500), st.integers(0, 500)),
    min_size=1, max_size=30)

SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _state_df(spark, rows, split=False, scale=1):
    out, rid = [], 0
    for d, s, c, a, b in rows:
        ev, total = min(a, b) * scale, max(a, b) * scale
        parts = [(ev // 2, total // 2), (ev - ev // 2, total - total // 2)] if split else [
            (ev, total)]
        for e, t in parts:
            rid += 1
            out.append((rid, d, s, c, e, t, AT))
    return spark.createDataFrame(out, STATE_REPORT_SCHEMA)


def _fact(spark, raw):
    cal = fiscal_calendar(spark, "2021-04-01", "2024-03-01")
    return clean.clean_state_fact(clean.flag_state_reports(raw, cal), with_calendar=True)


def _bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


@SETTINGS
@given(rows=state_rows)
def test_repartitioning_changes_nothing(spark, rows):
    raw = _state_df(spark, rows)
    a = penetration.penetration(_fact(spark, raw), ["fiscal_year", "state"])
    b = penetration.penetration(_fact(spark, raw.repartition(7)), ["fiscal_year", "state"])
    assert _bag(a) == _bag(b)


@SETTINGS
@given(rows=state_rows)
def test_splitting_a_report_changes_no_sum(spark, rows):
    whole = _fact(spark, _state_df(spark, rows)).drop("reports", "last_reported_at")
    split = _fact(spark, _state_df(spark, rows, split=True)).drop("reports", "last_reported_at")
    assert _bag(whole) == _bag(split)


def test_copies_do_not_change_the_fact(spark):
    rows = [(1, MONTHS[0], "Alpha", "4-Wheelers", 5, 10, AT),
            (2, MONTHS[1], "Beta", "2-Wheelers", 3, 9, AT)]
    raw = spark.createDataFrame(rows, STATE_REPORT_SCHEMA)
    doubled = raw.unionByName(raw).unionByName(raw.where(F.col("report_id") == 1))
    assert _bag(_fact(spark, raw)) == _bag(_fact(spark, doubled))


def test_maker_schema_round_trip(spark):
    df = spark.createDataFrame([], MAKER_REPORT_SCHEMA)
    assert df.schema == MAKER_REPORT_SCHEMA


group_values = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]),
                                  st.one_of(st.none(), st.integers(-5, 40))),
                        min_size=1, max_size=60)


@SETTINGS
@given(rows=group_values, buckets=st.sampled_from([1, 2, 3, 8]))
def test_bucketed_dense_rank_equals_window_dense_rank(spark, rows, buckets):
    from pyspark.sql import Window

    from evlens.operators.ranking import dense_rank_desc
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(rows)],
                               "id long, g string, v long")
    want = df.withColumn("rank", F.dense_rank().over(
        Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())).cast("int"))
    expected = _bag(want.select("id", "g", "v", "rank"))
    spread = dense_rank_desc(df, ["g"], "v", buckets=buckets)
    assert _bag(spread.select("id", "g", "v", "rank")) == expected
