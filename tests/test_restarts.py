"""Streams and incremental loads: batch splits, replays and restarts.

The tests cut the sample maker and upload tables into arrival-ordered files
and feed them in several runs; the final tables must equal the one-shot
batch results, whatever the split.
"""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from evlens.operators import clean, uploads
from evlens.operators.incremental import IncrementalMakerTable
from evlens.plans.inputs import maker_fact, state_fact
from evlens.sources import tables
from evlens.sources.store import VersionedTable
from evlens.streaming import jobs as streams


def bag(df):
    return sorted(tuple(r) for r in df.collect())


def split_by_arrival(df, time_col, folder, parts):
    """Write ``df`` as ``parts`` files in arrival order.

    Identical copies sort next to each other, so a file boundary can fall
    between two copies of a report: that is the cross-batch duplicate case.
    """
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(time_col, df.columns[0])))
    for p in range(1, parts + 1):
        (ranked.where(F.col("_part") == p).drop("_part").coalesce(1)
         .write.mode("overwrite").parquet(f"{folder}/part={p:03d}"))
    return [f"{folder}/part={p:03d}" for p in range(1, parts + 1)]


@pytest.fixture(scope="module")
def sample(data_root):
    return f"{data_root}/odd"


def test_incremental_load_equals_full_load(spark, sample, tmp_path):
    raw = tables.maker_reports(spark, sample)
    cal = tables.calendar(spark, sample)
    table = IncrementalMakerTable(spark, str(tmp_path / "inc"))
    table.load(raw, cal, upper="2012-01-01 00:00:00")
    # A run that wrote its increment but stopped before committing: the next
    # run must ignore the orphan folder and redo the slice.
    orphan = table.log.version_path(1)
    raw.limit(10).write.mode("overwrite").parquet(orphan)
    table.load(raw, cal, upper="2019-06-01 00:00:00")
    table.load(raw, cal)
    assert table.load(raw, cal) is None
    expected = maker_fact(spark, sample, with_calendar=False).select(
        *tables.CLEAN_MAKER_SCHEMA.fieldNames())
    assert bag(table.read().select(*expected.columns)) == bag(expected)


def test_monthly_totals_stream_survives_restart(spark, sample, tmp_path):
    raw = tables.maker_reports(spark, sample)
    src = tmp_path / "src"
    files = split_by_arrival(raw, "reported_at", str(src / "all"), 6)
    landing = tmp_path / "landing"
    cal = tables.calendar(spark, sample)
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    for f in files[:3]:
        spark.read.parquet(f).write.mode("append").parquet(str(landing))
    streams.monthly_category_totals(spark, str(landing), cal, state, ckpt, files_per_batch=1)
    for f in files[3:]:
        spark.read.parquet(f).write.mode("append").parquet(str(landing))
    # The same copies delivered again in a late file must not count twice.
    spark.read.parquet(files[0]).write.mode("append").parquet(str(landing))
    got = streams.monthly_category_totals(spark, str(landing), cal, state, ckpt,
                                          files_per_batch=2)
    fact = maker_fact(spark, sample, with_calendar=False)
    expected = fact.groupBy("date", "vehicle_category").agg(
        F.sum("electric_vehicles_sold").cast("long"), F.sum("reports").cast("long"),
        F.count(F.lit(1)).cast("long"))
    assert bag(got) == bag(expected)


def test_replayed_batch_is_applied_once(spark, sample, tmp_path):
    raw = tables.maker_reports(spark, sample)
    sink = streams.MonthlyCategoryTotals(spark, str(tmp_path / "s"),
                                         tables.calendar(spark, sample))
    sink.process(raw, 0)
    first = bag(sink.read())
    sink.process(raw, 0)
    assert bag(sink.read()) == first


def test_watermark_split_matches_single_batch(spark, sample, tmp_path):
    raw = tables.maker_reports(spark, sample)
    cal = tables.calendar(spark, sample)
    one = streams.WatermarkedTotals(spark, str(tmp_path / "one"), cal)
    one.process(raw, 0)
    files = split_by_arrival(raw, "reported_at", str(tmp_path / "parts"), 4)
    many = streams.WatermarkedTotals(spark, str(tmp_path / "many"), cal)
    # Out of order: a later batch with earlier arrivals must revise what came before it.
    for i, f in enumerate([files[2], files[0], files[3], files[1]]):
        many.process(spark.read.schema(tables.MAKER_REPORT_SCHEMA).parquet(f), i)
    assert bag(many.read()) == bag(one.read())
    totals = many.read().agg(F.sum("on_time_reports") + F.sum("late_reports")).first()[0]
    valid = clean.distinct_reports(
        clean.flag_maker_reports(raw, cal).where("reason IS NULL")).count()
    assert totals == valid
    assert many.late_reports().count() == many.read().agg(F.sum("late_reports")).first()[0]


def test_upload_stream_matches_batch_upsert(spark, sample, tmp_path):
    lines = tables.upload_lines(spark, sample)
    cal, prices = tables.calendar(spark, sample), tables.prices(spark, sample)
    base = state_fact(spark, sample, with_calendar=False)
    files = split_by_arrival(lines, "uploaded_at", str(tmp_path / "parts"), 5)
    stored = VersionedTable(spark, str(tmp_path / "fact"), tables.CLEAN_STATE_SCHEMA, ["date"])
    stored.commit(base.select(*tables.CLEAN_STATE_SCHEMA.fieldNames()))
    sink = streams.StateUploadMerge(spark, str(tmp_path / "merge"), stored, cal, prices)
    # Feed the files out of order: the winner must not depend on arrival.
    for i, f in enumerate([files[3], files[0], files[4], files[1], files[2], files[0]]):
        sink.process(spark.read.schema(tables.UPLOAD_LINE_SCHEMA).parquet(f), i)
    winners = uploads.winning_lines(uploads.parsed_lines(
        uploads.flag_upload_lines(lines, cal, prices)))
    expected = uploads.merge_uploads(base, winners)
    cols = tables.CLEAN_STATE_SCHEMA.fieldNames()
    assert bag(sink.merge()) == bag(expected.select(*cols))
    versions = len(stored.commits())
    assert bag(sink.merge()) == bag(stored.read().select(*cols)) and len(stored.commits()) == versions


def test_id_ledger_splits_a_busy_month_and_keeps_every_id(spark, tmp_path):
    import datetime as dt
    import os

    from evlens.streaming.ledger import IdLedger
    # Invented arrivals: one month holds nearly all ids, a few months hold one each.
    busy = dt.datetime(2024, 5, 17)
    rows = [(i, busy) for i in range(60_000)] + [(100_000 + m, dt.datetime(2023, m, 2))
                                                   for m in range(1, 13)]
    batch = spark.createDataFrame(rows, "report_id long, reported_at timestamp")
    ledger = IdLedger(spark, str(tmp_path / "ids"), "report_id", "reported_at")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        ledger.record(batch, 0)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    busy_dir = tmp_path / "ids" / "arrival_month=2024-05-01"
    files = [f for f in os.listdir(busy_dir) if f.endswith(".parquet")]
    assert len(files) > 1
    stored = spark.read.parquet(str(tmp_path / "ids"))
    assert stored.count() == len(rows)
    assert stored.select("report_id").distinct().count() == len(rows)
    assert ledger.fresh(batch, 1).count() == 0
