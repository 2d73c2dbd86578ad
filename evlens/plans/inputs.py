"""Inputs shared by the jobs: the clean facts.

Analyses read the *clean* facts. By default these helpers derive them lazily
from the raw reports, so every job runs on its own against a folder of raw
tables. On a large installation the load jobs (``load_maker_reports``,
``load_state_reports`` or the incremental load) write the clean facts once,
partitioned by month; setting ``spark.evlens.cleanFacts=stored`` then makes
every analysis read those tables instead, and the fiscal-year window of a
job prunes whole month partitions rather than rescanning raw reports.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evlens.operators.clean import (attach_calendar, clean_maker_fact, clean_state_fact,
                                    flag_maker_reports, flag_state_reports)
from evlens.plans.warehouse import table
from evlens.sources import tables


def fiscal_window(calendar: DataFrame, years: Iterable[int]) -> tuple | None:
    """First and last calendar month of the given fiscal years (a tiny lookup).

    Returned as literals so the range can be pushed into the fact scan, where
    Parquet statistics, or month partitions of a stored fact, skip every
    month outside it; a join to the calendar could not be pushed down.
    """
    ys = [int(y) for y in years]
    row = (calendar.where(F.col("fiscal_year").isin(ys))
           .agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first())
    return None if row is None or row["lo"] is None else (row["lo"], row["hi"])


def _scoped(raw: DataFrame, calendar: DataFrame, years) -> DataFrame:
    if years is None:
        return raw
    window = fiscal_window(calendar, years)
    if window is None:
        return raw.where(F.lit(False))
    return raw.where(F.col("date").between(F.lit(window[0]), F.lit(window[1])))


STORED_SETTING = "spark.evlens.cleanFacts"


def _stored(spark: SparkSession, root: str, name: str, schema) -> DataFrame | None:
    """The committed clean table ``name`` when the session asks for stored facts."""
    if (spark.conf.get(STORED_SETTING, "derived") or "derived").lower() != "stored":
        return None
    stored = table(spark, root, name, schema, ["date"])
    if not stored.exists():
        raise FileNotFoundError(
            f"{STORED_SETTING}=stored but no committed {name} table for {root}; "
            "run the load job first")
    return stored.read().select(*schema.fieldNames())


def _finish(fact: DataFrame, cal: DataFrame, with_calendar: bool) -> DataFrame:
    return attach_calendar(fact, cal) if with_calendar else fact


def maker_fact(spark: SparkSession, root: str, with_calendar: bool = True,
               years: Iterable[int] | None = None) -> DataFrame:
    """The clean maker fact; with fiscal year and quarter when ``with_calendar``.

    ``years`` limits the scan to the months of those fiscal years; callers
    still filter on ``fiscal_year`` themselves.
    """
    stored = _stored(spark, root, "clean_maker_fact", tables.CLEAN_MAKER_SCHEMA)
    cal = tables.calendar(spark, root)
    if stored is not None:
        return _finish(_scoped(stored, cal, years), cal, with_calendar)
    raw = _scoped(tables.maker_reports(spark, root), cal, years)
    return clean_maker_fact(flag_maker_reports(raw, cal), with_calendar)


def state_fact(spark: SparkSession, root: str, with_calendar: bool = True,
               years: Iterable[int] | None = None) -> DataFrame:
    """The clean state fact; with fiscal year and quarter when ``with_calendar``."""
    stored = _stored(spark, root, "clean_state_fact", tables.CLEAN_STATE_SCHEMA)
    cal = tables.calendar(spark, root)
    if stored is not None:
        return _finish(_scoped(stored, cal, years), cal, with_calendar)
    raw = _scoped(tables.state_reports(spark, root), cal, years)
    return clean_state_fact(flag_state_reports(raw, cal), with_calendar)
