"""EV penetration: the share of all vehicles sold that are electric.

Penetration is always a ratio of sums (``100 * sum(EV) / sum(total)``), never
an average of per-row ratios, and is rounded exactly (see
``evlens.functions.metrics``). Year-over-year comparisons use a window framed
on the fiscal year (``rangeBetween(-1, -1)``): it finds the previous *year*,
not the previous row, so a missing year yields NULL instead of a wrong match,
and it needs one shuffle instead of a self-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evlens.functions.keys import python_name_key
from evlens.functions.metrics import (rounded_ratio, rounded_ratio_units,
                                      units_to_double)
from evlens.operators.ranking import restrict, top_per_group

EV = "electric_vehicles_sold"
TOTAL = "total_vehicles_sold"


def penetration(df: DataFrame, keys: list[str], places: int = 2) -> DataFrame:
    """Per key: EV sum, total sum and the exact rounded ``penetration_rate``."""
    return (df.groupBy(*keys)
            .agg(F.sum(EV).alias("ev_sales"), F.sum(TOTAL).alias("total_sales"))
            .withColumn("penetration_rate",
                        rounded_ratio("ev_sales", "total_sales", places)))


def top_penetration(df: DataFrame, year: int, categories=("2-Wheelers", "4-Wheelers"),
                    k: int = 5) -> DataFrame:
    """Per category, the k states with the highest rounded rate in one fiscal year."""
    rates = penetration(restrict(df, categories, [year]), ["vehicle_category", "state"])
    return top_per_group(rates, ["vehicle_category"], "state", k, "penetration_rate").select(
        "vehicle_category", "state", "penetration_rate", "rank")


def penetration_leaders(df: DataFrame, k: int = 5) -> DataFrame:
    """For every fiscal year and category, the k states with the highest rate."""
    rates = penetration(df, ["fiscal_year", "vehicle_category", "state"])
    return top_per_group(rates, ["fiscal_year", "vehicle_category"], "state", k,
                         "penetration_rate").select(
        "fiscal_year", "vehicle_category", "state", "penetration_rate", "rank")


def penetration_decline(df: DataFrame, category: str = "4-Wheelers", start: int = 2022,
                        end: int = 2024) -> DataFrame:
    """States whose rounded rate fell from ``start`` to ``end`` (in points).

    One pass: four conditional sums per state. Each year's rate is rounded to
    two places first, and the difference of the rounded rates is exact.
    """
    scoped = restrict(df, [category], [start, end])
    fy = F.col("fiscal_year")
    sums = scoped.groupBy("state").agg(
        F.sum(F.when(fy == start, F.col(EV))).alias("ev_s"),
        F.sum(F.when(fy == start, F.col(TOTAL))).alias("tot_s"),
        F.sum(F.when(fy == end, F.col(EV))).alias("ev_e"),
        F.sum(F.when(fy == end, F.col(TOTAL))).alias("tot_e"))
    su = rounded_ratio_units("ev_s", "tot_s")
    eu = rounded_ratio_units("ev_e", "tot_e")
    out = sums.select("state", su.alias("_su"), eu.alias("_eu"))
    return (out.where((F.col("_eu") - F.col("_su")) < 0)
            .select("state",
                    units_to_double(F.col("_su")).alias("start_rate"),
                    units_to_double(F.col("_eu")).alias("end_rate"),
                    units_to_double(F.col("_eu") - F.col("_su")).alias("decline")))


def _named(df: DataFrame, names: list[str]) -> DataFrame:
    keys = sorted({python_name_key(n) for n in names})
    return df.where(F.col("state").isin(keys))


def compare_sales(df: DataFrame, names: list[str], year: int = 2024) -> DataFrame:
    """EV sums of the listed states in one fiscal year, all categories together."""
    return (_named(restrict(df, None, [year]), names)
            .groupBy("state").agg(F.sum(EV).cast("long").alias(EV)))


def compare_penetration(df: DataFrame, names: list[str], year: int = 2024,
                        places: int = 4) -> DataFrame:
    """Pooled penetration of the listed states in one fiscal year."""
    return (penetration(_named(restrict(df, None, [year]), names), ["state"], places)
            .select("state", "penetration_rate"))


def penetration_by_year(df: DataFrame) -> DataFrame:
    """Per fiscal year, category and state: sums, rate and change in points."""
    rates = penetration(df, ["fiscal_year", "vehicle_category", "state"])
    units = rounded_ratio_units("ev_sales", "total_sales")
    prev = (Window.partitionBy("vehicle_category", "state").orderBy("fiscal_year")
            .rangeBetween(-1, -1))
    with_units = rates.withColumn("_u", units)
    return (with_units
            .withColumn("_prev_u", F.first("_u").over(prev))
            .withColumn("change_points", units_to_double(F.col("_u") - F.col("_prev_u")))
            .select("fiscal_year", "vehicle_category", "state",
                    F.col("ev_sales").cast("long").alias("ev_sales"),
                    F.col("total_sales").cast("long").alias("total_sales"),
                    "penetration_rate", "change_points"))


def trend_fit(df: DataFrame, min_years: int = 3) -> DataFrame:
    """Least-squares line of yearly penetration against fiscal year.

    Per category and state, y is the unrounded percentage of each fiscal year
    (years with a zero total are skipped). A group has at most one point per
    fiscal year of the calendar, so its points are gathered into a small
    array, sorted, and fitted with centred two-pass sums by array functions
    (JVM-side). Summing in a fixed order makes the doubles the same on every
    run, which streaming ``regr_*`` aggregates, merged in task order, are
    not. ``r2`` is NULL when every y is equal (no variation to explain).
    """
    yearly = (df.groupBy("vehicle_category", "state", "fiscal_year")
              .agg(F.sum(EV).alias("ev"), F.sum(TOTAL).alias("tot"))
              .where(F.col("tot") != 0)
              .select("vehicle_category", "state",
                      F.struct(F.col("fiscal_year").cast("double").alias("x"),
                               (F.lit(100.0) * F.col("ev").cast("double")
                                / F.col("tot").cast("double")).alias("y")).alias("pt")))

    def total(term) -> Column:
        return F.aggregate(F.col("_p"), F.lit(0.0), lambda acc, p: acc + term(p))

    def dx(p) -> Column:
        return p["x"] - F.col("_xm")

    def dy(p) -> Column:
        return p["y"] - F.col("_ym")

    points = (yearly.groupBy("vehicle_category", "state")
              .agg(F.sort_array(F.collect_list("pt")).alias("_p"))
              .withColumn("years", F.size("_p"))
              .where(F.col("years") >= int(min_years)))
    sums = (points
            .withColumn("_xm", total(lambda p: p["x"]) / F.col("years"))
            .withColumn("_ym", total(lambda p: p["y"]) / F.col("years"))
            .withColumn("_sxx", total(lambda p: dx(p) * dx(p)))
            .withColumn("_sxy", total(lambda p: dx(p) * dy(p)))
            .withColumn("_syy", total(lambda p: dy(p) * dy(p))))
    slope = F.col("_sxy") / F.col("_sxx")
    return sums.select(
        "vehicle_category", "state", F.col("years").cast("int").alias("years"),
        slope.alias("slope"),
        (F.col("_ym") - slope * F.col("_xm")).alias("intercept"),
        F.when(F.array_min(F.col("_p.y")) != F.array_max(F.col("_p.y")),
               F.col("_sxy") * F.col("_sxy") / (F.col("_sxx") * F.col("_syy")))
        .alias("r2"))


def change_drivers(df: DataFrame, start: int = 2022, end: int = 2024) -> DataFrame:
    """What each category and state added to the change of national penetration, in points.

    A state's ``rate_effect`` is its change of penetration times its average share of all
    vehicles sold; its ``mix_effect`` is its change of share times how far its penetration lies
    from the national one, on average over both years. Together they add up to the national change.
    A state without vehicles in one of the years has share 0 and an unchanged rate there.
    Without any vehicles in one of the years there is no national change, and no rows.
    """
    year = F.col("fiscal_year")
    cells = df.where(year.isin(start, end)).groupBy("vehicle_category", "state").agg(*[
        F.coalesce(F.sum(F.when(year == y, F.col(measure))), F.lit(0)).alias(f"{name}_{when}")
        for when, y in (("start", start), ("end", end)) for name, measure in (("ev", EV), ("total", TOTAL))])
    nation = cells.agg(F.struct(*[F.sum(c).alias(c) for c in ("ev_start", "total_start", "ev_end", "total_end")])).scalar()
    known = cells.where("total_start > 0 OR total_end > 0").withColumn("nation", nation).where(
        "nation.total_start > 0 AND nation.total_end > 0")

    def percent(ev: str, total: str) -> Column:
        return F.lit(100.0) * F.col(ev) / F.when(F.col(total) > 0, F.col(total))

    rates = known.select(
        "vehicle_category", "state", *[part for when in ("start", "end") for part in (
            percent(f"ev_{when}", f"total_{when}").alias(f"{when}_rate"),
            (F.col(f"total_{when}") / F.col(f"nation.total_{when}")).alias(f"w_{when}"),
            percent(f"nation.ev_{when}", f"nation.total_{when}").alias(f"nation_{when}"))])
    r_start, r_end = F.coalesce("start_rate", "end_rate"), F.coalesce("end_rate", "start_rate")
    w_start, w_end = F.col("w_start"), F.col("w_end")
    return rates.select(
        "vehicle_category", "state", "start_rate", "end_rate",
        ((r_end - r_start) * (w_start + w_end) / 2).alias("rate_effect"),
        ((w_end - w_start) * (r_start + r_end - F.col("nation_start") - F.col("nation_end")) / 2).alias("mix_effect"))
