"""Validation and cleaning of raw maker and state reports.

Raw reports may be delivered more than once (identical copies share a
``report_id``), may carry names in several spellings, and may hold dates
outside the calendar, NULLs or negative counts. These operators

1. tag every row with the first rule it breaks (``reason``); copies of a
   report are identical, so every copy gets the same verdict and the rules
   can run map-side before any shuffle,
2. count each report once (copies are identical) on each branch:
   the quarantine only shuffles the few rejected rows, and the partial
   aggregate collapses copies map-side, so even a report copied millions of
   times costs one row per map task,
3. sum the valid ones to one row per month, category and name key.

The result is the *clean fact* that every analysis reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evlens.functions.keys import name_key

MAKER_KEYS = ["date", "vehicle_category", "maker"]
STATE_KEYS = ["date", "vehicle_category", "state"]


def distinct_reports(raw: DataFrame, id_col: str = "report_id") -> DataFrame:
    """One row per report id.

    Copies of a report are identical rows, so a plain ``distinct()`` keeps one
    per id. It plans as a hash aggregate on all columns, which is cheaper than
    ``dropDuplicates([id])`` (a sort aggregate keeping ``first()`` of every
    other column) and, like it, collapses copies map-side before the shuffle.
    ``id_col`` names the id for readers; the copy audit checks the promise.
    """
    return raw.distinct()


def _with_calendar(reports: DataFrame, calendar: DataFrame) -> DataFrame:
    """Left-join the calendar columns; NULL ``fiscal_year`` means off-calendar.

    The calendar has one row per month, so Spark broadcasts it by size and the
    join adds no shuffle.
    """
    cal = calendar.select("date", "fiscal_year", "quarter")
    return reports.join(cal, "date", "left")


def flag_maker_reports(raw: DataFrame, calendar: DataFrame) -> DataFrame:
    """Maker report rows with calendar columns and a rejection ``reason``.

    ``reason`` is NULL for a valid report, otherwise the first failing rule in
    the order ``date``, ``category``, ``count``.
    """
    reports = _with_calendar(raw, calendar)
    ev = F.col("electric_vehicles_sold")
    reason = (F.when(F.col("fiscal_year").isNull(), "date")
              .when(F.col("vehicle_category").isNull(), "category")
              .when(ev.isNull() | (ev < 0), "count"))
    return reports.withColumn("reason", reason)


def flag_state_reports(raw: DataFrame, calendar: DataFrame) -> DataFrame:
    """State report rows with calendar columns and a rejection ``reason``.

    Rules in order: ``date`` (not a calendar month), ``count`` (either count
    NULL or negative), ``ev_above_total``.
    """
    reports = _with_calendar(raw, calendar)
    ev, total = F.col("electric_vehicles_sold"), F.col("total_vehicles_sold")
    reason = (F.when(F.col("fiscal_year").isNull(), "date")
              .when(ev.isNull() | total.isNull() | (ev < 0) | (total < 0), "count")
              .when(ev > total, "ev_above_total"))
    return reports.withColumn("reason", reason)


def rejected(flagged: DataFrame) -> DataFrame:
    """The quarantine: rejected reports, once each, with their reason."""
    return distinct_reports(flagged.where(F.col("reason").isNotNull())
                            .drop("fiscal_year", "quarter"))


def _summed(flagged: DataFrame, keys: list[str], counts: list[str], with_calendar: bool) -> DataFrame:
    """Count each valid report once and sum ``counts`` by ``keys`` (the last is the name).

    Copies of a report are identical, so any of them will do. Its counts and
    arrival are aggregates here, not keys: Spark then leaves out those that an
    analysis doesn't use, down to the scan.
    """
    name = keys[-1]
    keys = [*keys, "fiscal_year", "quarter"] if with_calendar else keys
    once = (flagged.where(F.col("reason").isNull()).groupBy("report_id", *keys)
            .agg(*[F.max(c).alias(c) for c in [*counts, "reported_at"]]))
    return (once.withColumn(name, name_key(name)).groupBy(*keys)
            .agg(*[F.sum(c).alias(c) for c in counts], F.count(F.lit(1)).alias("reports"),
                 F.max("reported_at").alias("last_reported_at")))


def clean_maker_fact(flagged: DataFrame, with_calendar: bool = False) -> DataFrame:
    """Sum valid maker reports to one row per month, category and maker key.

    With ``with_calendar=True`` the fiscal year and quarter ride along (they
    depend on the month only), which spares analyses a second calendar join.
    """
    return _summed(flagged, MAKER_KEYS, ["electric_vehicles_sold"], with_calendar)


def added_up(parts: DataFrame) -> DataFrame:
    """Clean maker facts of different reports, put together by month, category and maker."""
    return parts.groupBy(*MAKER_KEYS).agg(
        F.sum("electric_vehicles_sold").cast("long").alias("electric_vehicles_sold"),
        F.sum("reports").cast("long").alias("reports"), F.max("last_reported_at").alias("last_reported_at"))


def clean_state_fact(flagged: DataFrame, with_calendar: bool = False) -> DataFrame:
    """Sum valid state reports to one row per month, category and state key."""
    return _summed(flagged, STATE_KEYS, ["electric_vehicles_sold", "total_vehicles_sold"], with_calendar)


def attach_calendar(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Inner join a clean fact to the calendar on ``date`` (fiscal year, quarter)."""
    return fact.join(calendar.select("date", "fiscal_year", "quarter"), "date")
