"""Estimated EV revenue: units times an assumed unit price per category.

Prices are a small dimension (one row per category); Spark broadcasts it by
size. Revenue is summed as ``sum(units * price)``; because multiplication
distributes over the sum, that equals the sum over categories of
``category units * price``, and an unpriced category (NULL price) simply adds
nothing. The sum is NULL only when no category of the group has a price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evlens.functions.metrics import percent_change
from evlens.operators.ranking import restrict

EV = "electric_vehicles_sold"


def with_price(df: DataFrame, prices: DataFrame) -> DataFrame:
    """Left-join the unit price on the exact stored category spelling."""
    return df.join(prices.select("vehicle_category", "unit_price"), "vehicle_category", "left")


def category_revenue(df: DataFrame, prices: DataFrame, years=None) -> DataFrame:
    """Per fiscal year and category: EV units, unit price and revenue."""
    per_cat = (restrict(df, None, years)
               .groupBy("fiscal_year", "vehicle_category")
               .agg(F.sum(EV).cast("long").alias("total_sales")))
    return (with_price(per_cat, prices)
            .withColumn("revenue", (F.col("total_sales") * F.col("unit_price")).cast("long"))
            .select("fiscal_year", "vehicle_category", "total_sales", "unit_price", "revenue"))


def entity_revenue(df: DataFrame, prices: DataFrame, by: str) -> DataFrame:
    """Per fiscal year and entity: EV units over all categories and revenue."""
    priced = with_price(df, prices)
    return (priced.groupBy("fiscal_year", by)
            .agg(F.sum(EV).cast("long").alias(EV),
                 F.sum(F.col(EV) * F.col("unit_price")).cast("long").alias("revenue")))


def revenue_growth(revenue: DataFrame, bases=(2022, 2023), target: int = 2024) -> DataFrame:
    """Percent change of revenue from each base year to the target, per category.

    Only categories with a row in both the base and the target year appear
    (the inner-join meaning). The target year's revenue is spread to the base
    rows with a window per category (a handful of rows each) instead of a
    self-join.
    """
    years = [int(b) for b in bases] + [int(target)]
    scoped = revenue.where(F.col("fiscal_year").isin(years))
    w = Window.partitionBy("vehicle_category")
    fy = F.col("fiscal_year")
    staged = (scoped
              .withColumn("_has_target", F.max((fy == target).cast("int")).over(w))
              .withColumn("target_revenue", F.max(F.when(fy == target, F.col("revenue"))).over(w)))
    return (staged.where((F.col("_has_target") == 1) & fy.isin([int(b) for b in bases]))
            .select("vehicle_category",
                    fy.cast("int").alias("base_year"),
                    F.lit(int(target)).cast("int").alias("target_year"),
                    F.col("revenue").alias("base_revenue"),
                    "target_revenue",
                    percent_change("target_revenue", "revenue").alias("growth_percent")))


def revenue_year_over_year(revenue: DataFrame) -> DataFrame:
    """Change of revenue from the previous fiscal year, per category.

    A year appears only when its category also has a row for the year before;
    the window frame ``rangeBetween(-1, -1)`` looks up exactly that year.
    """
    prev_frame = Window.partitionBy("vehicle_category").orderBy("fiscal_year").rangeBetween(-1, -1)
    staged = (revenue
              .withColumn("_prev_rows", F.count(F.lit(1)).over(prev_frame))
              .withColumn("previous_revenue", F.first("revenue").over(prev_frame)))
    return (staged.where(F.col("_prev_rows") > 0)
            .select("vehicle_category", F.col("fiscal_year").cast("int").alias("fiscal_year"),
                    "previous_revenue", "revenue",
                    percent_change("revenue", "previous_revenue").alias("growth_percent")))
