"""What was known at a past moment against what is known now."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evlens.functions.keys import name_key
from evlens.functions.metrics import rounded_ratio
from evlens.operators.clean import STATE_KEYS

EV, TOTAL = "electric_vehicles_sold", "total_vehicles_sold"


def figures_at(reports: DataFrame, lines: DataFrame, published: datetime) -> DataFrame:
    """Per month, category and state: the merged counts as of ``published`` and as of now.

    ``reports`` are valid state reports and ``lines`` parsed upload lines, each maybe
    delivered several times. At either moment the latest upload line known then gives the counts;
    without one they are the sums of the reports known then. Both moments
    are worked out in the same aggregation. The struct columns ``then`` and ``now`` hold the counts
    (NULL when nothing was known); ``late_reports`` and ``late_uploads`` count what arrived after.
    """
    known = F.col("at") <= F.lit(published)
    columns = [*STATE_KEYS, EV, TOTAL]
    once = (reports.groupBy("report_id", "date", "vehicle_category", "state")
            .agg(F.max(EV).alias(EV), F.max(TOTAL).alias(TOTAL), F.max("reported_at").alias("at"))
            .select(*STATE_KEYS[:2], name_key("state").alias("state"), EV, TOTAL, "at"))
    order = F.struct(F.col("uploaded_at"), "file_name", "line_no", "upload_id")
    # lines are distinct already
    arrivals = once.unionByName(lines.select(*columns, F.col("uploaded_at").alias("at"), order.alias("line")),
                                allowMissingColumns=True)
    report, upload = F.col("line").isNull(), F.col("line").isNotNull()

    def figures(when: Column) -> Column:
        line = F.max(F.when(upload & when, F.struct("line", EV, TOTAL)))
        reported = [F.sum(F.when(report & when, F.col(c))) for c in (EV, TOTAL)]
        return F.struct(*[F.coalesce(line[c], r).alias(c) for c, r in zip((EV, TOTAL), reported)])

    return arrivals.groupBy(*STATE_KEYS).agg(
        figures(known).alias("then"), figures(F.lit(True)).alias("now"),
        F.count_if(report & ~known).alias("late_reports"), F.count_if(upload & ~known).alias("late_uploads"))


def revised_figures(figures: DataFrame, calendar: DataFrame, last_year: int) -> DataFrame:
    """Yearly figures that differ between both moments, or that are known only now."""
    years = calendar.where(F.col("fiscal_year") <= last_year).select("date", "fiscal_year")
    sums = figures.join(years, "date").groupBy("fiscal_year", "vehicle_category", "state").agg(
        F.sum(F.col("then")[EV]).alias("published_ev"), F.sum(F.col("now")[EV]).alias("current_ev"),
        F.sum(F.col("then")[TOTAL]).alias("published_total"), F.sum(F.col("now")[TOTAL]).alias("current_total"),
        F.sum("late_reports").alias("late_reports"), F.sum("late_uploads").alias("late_uploads"))
    same = F.col("published_ev").eqNullSafe(F.col("current_ev")) & F.col("published_total").eqNullSafe(F.col("current_total"))
    return sums.where(~same).select(
        "fiscal_year", "vehicle_category", "state", "published_ev", "current_ev", "published_total", "current_total",
        rounded_ratio("published_ev", "published_total").alias("published_rate"),
        rounded_ratio("current_ev", "current_total").alias("current_rate"), "late_reports", "late_uploads")
