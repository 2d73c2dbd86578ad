"""What becomes of makers after they enter a category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evlens.functions.metrics import rounded_ratio

EV = "electric_vehicles_sold"
COHORT = ["vehicle_category", "entry_year"]


def entry_cohorts(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per category and entry year, for that and each later year: makers still selling, units and share.

    A maker enters with its first year of sales above 0. Those of the calendar's first year are
    left out, since they may have started before it. All measures come from one pass over the
    makers' yearly sums: after that there is one row per category, entry year and year, and
    categories are totalled over these rows.
    """
    year, entered, sells = F.col("fiscal_year"), F.col("entry_year"), F.col(EV) > 0
    first, last = (calendar.agg(f("fiscal_year")).scalar() for f in (F.min, F.max))
    entry = F.min(F.when(sells, year)).over(Window.partitionBy("vehicle_category", "maker"))
    sums = (df.groupBy("vehicle_category", "maker", "fiscal_year").agg(F.sum(EV).alias(EV))
            .withColumn("entry_year", entry).groupBy(*COHORT, "fiscal_year")
            .agg(F.count_if(sells).alias("active_makers"), F.sum(F.when(sells, F.col(EV))).alias(EV),
                 F.sum(EV).alias("all_units")))
    # all makers of a cohort sell in its entry year, and that row also stands for years without sales
    shown = F.when(year == entered, F.sequence(entered, last)).otherwise(F.array(year))
    own = F.col("shown_year") == year
    years = (sums.withColumn("shown_year", F.explode(shown)).groupBy(*COHORT, "shown_year")
             .agg(F.max(F.when(year == entered, F.col("active_makers"))).alias("entrants"),
                  *[F.sum(F.when(own, F.col(c))).alias(c) for c in ("active_makers", EV, "all_units")])
             .withColumnRenamed("shown_year", "fiscal_year"))
    total = F.sum("all_units").over(Window.partitionBy("vehicle_category", "fiscal_year"))
    units = F.coalesce(EV, F.lit(0))
    return (years.withColumn("category_total", total).where((entered > first) & (year >= entered))
            .select(*COHORT, "fiscal_year", "entrants", F.coalesce("active_makers", F.lit(0)).alias("active_makers"),
                    units.alias(EV), rounded_ratio(units, F.col("category_total")).alias("share_percent")))
