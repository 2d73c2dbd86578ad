"""Estimates for months that a state hasn't reported.

A state's figure for a month is estimated from its own figures in the months around it,
carried over by the other states' seasonal shape: if these sold a tenth more in that month
than in the ones around it, so would this state. The month's own figures take
no part, so reported months get an estimate too, and comparing both shows how
good the estimates are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evlens.operators.clean import STATE_KEYS

EV, TOTAL = "electric_vehicles_sold", "total_vehicles_sold"
SERIES = ["vehicle_category", "state"]
#: Months to either side whose sums are added up, so that nearer months count more.
REACHES = (1, 3, 6)


def with_missing_months(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """The fact with a row of NULL counts for each month missing between a state's first and last one."""
    following = F.lead("date").over(Window.partitionBy(*SERIES).orderBy("date"))
    months = F.sequence("date", F.coalesce(F.add_months(following, -1), "date"), F.expr("INTERVAL 1 MONTH"))
    filled = fact.withColumn("months", months).withColumn("month", F.explode("months"))
    reported = F.col("month") == F.col("date")
    return filled.select(F.col("month").alias("date"), *SERIES, *[F.when(reported, F.col(c)).alias(c) for c in (EV, TOTAL)]
                         ).join(calendar.select("date"), "date", "left_semi")


def estimate_months(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each state's figures and their estimates, for every month from its first to its last one.

    ``estimated_ev`` and ``estimated_total`` are NULL only if the state has no other month in the
    category. All sums are of whole numbers, so results don't depend on the order of rows.
    """
    national = fact.groupBy("date", "vehicle_category").agg(
        F.sum(EV).alias("all_ev"), F.sum(TOTAL).alias("all_total"), F.count(F.lit(1)).alias("reporting"))
    rows = (with_missing_months(fact, calendar).join(national, ["date", "vehicle_category"], "left")
            .withColumn("month_number", F.year("date") * 12 + F.month("date"))
            .withColumn("others", F.coalesce("reporting", F.lit(0)) - F.col(TOTAL).isNotNull().cast("int")))
    total = _estimate(rows, TOTAL, "all_total")
    ev = _estimate(rows, EV, "all_ev")
    return (rows.withColumn("estimated_total", total).withColumn("estimated_ev", F.least(ev, "estimated_total"))
            .select(*STATE_KEYS, EV, TOTAL, "estimated_ev", "estimated_total"))


def _estimate(rows: DataFrame, measure: str, national: str) -> Column:
    """The state's level in other months times the other states' figure for this month."""
    own = F.coalesce(measure, F.lit(0))
    others = F.coalesce(national, F.lit(0)) - own
    reported = F.col(measure).isNotNull().cast("long")
    comparable = reported * (F.col("others") > 0).cast("long")
    series = Window.partitionBy(*SERIES).orderBy("month_number")

    def carried(*reaches: int) -> Column:
        """From the months within each reach of this one, which is itself left out."""
        def elsewhere(value: Column) -> Column:
            return sum((F.sum(value).over(series.rangeBetween(-r, r)) - value for r in reaches), F.lit(0))

        shape, months = elsewhere(others * comparable), elsewhere(reported)
        by_shape = elsewhere(own * comparable).cast("double") * others / F.when((F.col("others") > 0) & (shape > 0), shape)
        return F.coalesce(by_shape, elsewhere(own).cast("double") / F.when(months > 0, months))

    return F.round(F.coalesce(carried(*REACHES), carried(Window.unboundedFollowing))).cast("long")
