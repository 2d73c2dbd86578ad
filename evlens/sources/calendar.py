"""The monthly fiscal calendar, generated from a rule rather than stored.

A fiscal year that starts in month ``m`` is named for the calendar year in
which it ends. Shifting a date forward by ``(13 - m) % 12`` months moves the
fiscal year onto the calendar year, so ``year`` and ``quarter`` of the shifted
date are the fiscal year and fiscal quarter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def fiscal_calendar(spark: SparkSession, start: str | dt.date, end: str | dt.date,
                    start_month: int = 4) -> DataFrame:
    """One row per first-of-month from ``start`` to ``end`` inclusive.

    Columns: ``date``, ``fiscal_year`` (year the fiscal year ends in) and
    ``quarter`` (``Q1`` .. ``Q4`` counted from ``start_month``).
    """
    if not 1 <= start_month <= 12:
        raise ValueError("start_month must be 1..12")
    shift = (13 - start_month) % 12
    months = F.sequence(F.trunc(F.lit(str(start)).cast("date"), "month"),
                        F.trunc(F.lit(str(end)).cast("date"), "month"),
                        F.expr("interval 1 month"))
    shifted = F.add_months(F.col("date"), shift)
    return (spark.range(1)
            .select(F.explode(months).alias("date"))
            .select("date",
                    F.year(shifted).cast("int").alias("fiscal_year"),
                    F.concat(F.lit("Q"), F.quarter(shifted).cast("string")).alias("quarter")))


def calendar_differences(generated: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows present on one side only (``side`` = 'generated' or 'stored').

    Empty means the two calendars are equal row for row. Uses a full outer
    join on the date key; both sides are one row per month.
    """
    cols = ["date", "fiscal_year", "quarter"]
    g = generated.select(*cols)
    s = stored.select(*cols)
    only_g = g.exceptAll(s).withColumn("side", F.lit("generated"))
    only_s = s.exceptAll(g).withColumn("side", F.lit("stored"))
    return only_g.unionByName(only_s)
