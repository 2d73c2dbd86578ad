"""The dashboard's measures for every choice of period, category and state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evlens.functions.metrics import rounded_ratio

PERIODS = [[], ["fiscal_year"], ["fiscal_year", "quarter"]]
CHOICES = ["fiscal_year", "quarter", "vehicle_category", "state"]


def dashboard_cube(fact: DataFrame, prices: DataFrame) -> DataFrame:
    """One row per period, category and state, each of which can also be all of them (NULL).

    ``fact`` has monthly state figures with fiscal year and quarter. They are first brought together
    by state, which has at most one row per month and category, so that each sum of a state is
    complete before it is shuffled. Rows of single states are added up to rows of all states: a state
    occurs once among the rows that are added, so counting them counts the states, and no
    distinct count is needed. Rows without a category or state count towards totals only.
    """
    figures = (fact.repartition("state")
               .select(*CHOICES, F.col("electric_vehicles_sold").alias("ev_sales"),
                       F.col("total_vehicles_sold").alias("total_sales"))
               .join(prices.select("vehicle_category", "unit_price"), "vehicle_category", "left")
               .withColumn("revenue", F.col("ev_sales") * F.col("unit_price")))
    sums = [F.sum(c).alias(c) for c in ("ev_sales", "total_sales", "revenue")]
    by_state = figures.groupingSets(
        [[*period, *category, "state"] for period in PERIODS for category in ([], ["vehicle_category"])], *CHOICES,
    ).agg(*sums, F.grouping_id().alias("level")).where(_named("vehicle_category"))

    # ``level`` tells a total from a row whose label is missing, until such rows are dropped
    all_states = by_state.groupBy("level", "fiscal_year", "quarter", "vehicle_category").agg(
        *sums, F.count(F.lit(1)).alias("states"))
    single = by_state.where(F.col("state").isNotNull()).withColumn("states", F.lit(1).cast("long"))
    return single.unionByName(all_states.withColumn("state", F.lit(None).cast("string"))).select(
        *CHOICES, "ev_sales", "total_sales", "states",
        rounded_ratio("ev_sales", "total_sales").alias("penetration_rate"), "revenue")


def _named(choice: str) -> Column:
    """Whether the row is a total over ``choice`` or has a label for it."""
    bit = len(CHOICES) - 1 - CHOICES.index(choice)
    return F.col("level").bitwiseAND(1 << bit).cast("boolean") | F.col(choice).isNotNull()
