"""Analysis jobs over the clean facts, with the study's standard parameters.

Every job takes ``(spark, root)`` where ``root`` is the folder holding the
raw tables, and returns a lazy DataFrame whose columns and types are fixed.
Parameters are keyword arguments with the study's defaults (fiscal years
2022 to 2024, target year 2030, the named categories and k values).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evlens.functions.keys import python_name_key
from evlens.functions.metrics import scaled_label
from evlens.operators import (certainty, forecast, gaps, growth, peers, penetration, ranking, reports,
                              revenue, segments, sketches)
from evlens.operators.cohorts import entry_cohorts
from evlens.operators.ranking import restrict
from evlens.operators.seasonal_adjustment import adjust_for_season
from evlens.operators.turning_points import turning_points
from evlens.plans.inputs import maker_fact, state_fact
from evlens.sources import tables

EV = "electric_vehicles_sold"


# ----------------------------------------------------------------- leaders

def top_makers_by_sales(spark: SparkSession, root: str, category: str = "2-Wheelers",
                        years=(2023, 2024), k: int = 3) -> DataFrame:
    """Makers with the most EV units in a category over fiscal years pooled."""
    out = ranking.top_sellers(maker_fact(spark, root, years=years), "maker", k, [category],
                               years)
    return out.select("vehicle_category", "maker", F.col(EV).cast("long"), "rank")


def bottom_makers_by_sales(spark: SparkSession, root: str, category: str = "2-Wheelers",
                           years=(2023, 2024), k: int = 3) -> DataFrame:
    """Makers with the fewest EV units, shown largest first."""
    out = ranking.bottom_sellers(maker_fact(spark, root, years=years), "maker", k, [category],
                                  years)
    return out.select("vehicle_category", "maker", F.col(EV).cast("long"), "rank")


def maker_lifetime_total(spark: SparkSession, root: str, maker: str = "others") -> DataFrame:
    """All-time EV units of one maker (name normalised like the maker key)."""
    return ranking.entity_total(maker_fact(spark, root, with_calendar=False), "maker",
                                python_name_key(maker))


def category_top_makers(spark: SparkSession, root: str,
                        categories=("4-Wheelers", "2-Wheelers"), k: int = 5) -> DataFrame:
    """All-period top k makers of each category."""
    out = ranking.category_leaders(maker_fact(spark, root), categories, k)
    return out.select("vehicle_category", "maker", F.col(EV).cast("long"), "rank")


def category_top_makers_cross_join(spark: SparkSession, root: str,
                                   categories=("4-Wheelers", "2-Wheelers"),
                                   k: int = 5) -> DataFrame:
    """The keyless-calendar-join variant: sums scaled by the calendar size."""
    out = ranking.category_leaders_calendar_pairing(
        maker_fact(spark, root, with_calendar=False), tables.calendar(spark, root), categories, k)
    return out.select("vehicle_category", "maker", F.col(EV).cast("long"), "rank")


def quarterly_top_makers(spark: SparkSession, root: str, category: str = "4-Wheelers",
                         years=(2022, 2023, 2024), n: int = 5) -> DataFrame:
    """Makers in the top n of a fiscal quarter, summed by quarter across years."""
    return ranking.quarterly_leaders(maker_fact(spark, root, years=years), n, [category],
                                     years).select(
        "quarter", "maker", EV, "best_rank", "years")


def seasonal_peaks_lows(spark: SparkSession, root: str, years=(2022, 2023, 2024),
                        k: int = 3) -> DataFrame:
    """Calendar months with the most and the fewest EV units."""
    out = ranking.peak_low_seasons(maker_fact(spark, root, years=years), k, years)
    return out.select("season", "month", F.col(EV).cast("long"), "rank")


def maker_yearly_rank(spark: SparkSession, root: str) -> DataFrame:
    """Yearly EV units per maker with its dense rank and last year's rank."""
    out = ranking.yearly_dense_rank(maker_fact(spark, root))
    return out.select("fiscal_year", "vehicle_category", "maker", F.col(EV).cast("long"),
                      "rank", "previous_rank")


def maker_market_share(spark: SparkSession, root: str) -> DataFrame:
    """Each maker's percent of EV units within its category and fiscal year."""
    return reports.market_share(maker_fact(spark, root), "maker")


def maker_share_change(spark: SparkSession, root: str) -> DataFrame:
    """Each maker's category share per fiscal year and its change in points
    from the previous fiscal year: who gains and who loses ground."""
    return reports.share_change(maker_fact(spark, root), "maker")


def catch_all_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of EV units filed under the catch-all maker OTHERS."""
    return reports.catch_all_share(maker_fact(spark, root))


def category_quarterly_trend(spark: SparkSession, root: str) -> DataFrame:
    """EV units, makers and months per fiscal year, quarter and category."""
    return reports.category_quarterly_trend(maker_fact(spark, root))


def maker_quarterly_growth(spark: SparkSession, root: str) -> DataFrame:
    """Quarter-on-quarter and year-on-year change of each maker's EV units."""
    out = reports.quarterly_growth(maker_fact(spark, root), "maker")
    return out.select("fiscal_year", "quarter", "vehicle_category", "maker", "sales",
                      "previous_quarter_sales", "same_quarter_last_year_sales",
                      "qoq_percent", "yoy_percent")


def maker_activity_span(spark: SparkSession, root: str) -> DataFrame:
    """First and last month per maker and category, with zero and gap months."""
    return reports.activity_span(maker_fact(spark, root, with_calendar=False),
                                 tables.calendar(spark, root))


# ----------------------------------------------------------------- growth

def maker_cagr(spark: SparkSession, root: str, category: str = "4-Wheelers",
               start: int = 2022, end: int = 2024, k: int = 5) -> DataFrame:
    """Makers with the highest CAGR of EV units, as whole percents."""
    return growth.top_cagr(maker_fact(spark, root, years=(start, end)), "maker", start, end, k,
                           [category]).select(
        "maker", "start_sales", "end_sales", "cagr_percent")


def state_cagr_fraction(spark: SparkSession, root: str, start: int = 2022, end: int = 2024,
                        k: int = 5) -> DataFrame:
    """States with the highest CAGR of EV units, as a two-place fraction."""
    return growth.top_cagr(state_fact(spark, root, years=(start, end)), "state", start, end, k,
                           fraction=True).select("state", "start_sales", "end_sales",
                                                 "cagr_fraction")


def state_market_cagr(spark: SparkSession, root: str, start: int = 2022,
                      end: int = 2024) -> DataFrame:
    """CAGR of all vehicles sold for every state."""
    return growth.top_cagr(state_fact(spark, root, years=(start, end)), "state", start, end, None,
                           measure="total_vehicles_sold",
                           names=("start_total", "end_total")).select(
        "state", "start_total", "end_total", "cagr_percent")


def maker_projection(spark: SparkSession, root: str, start: int = 2022, end: int = 2024,
                     target: int = 2030) -> DataFrame:
    """Each maker's EV units compounded to a target year, per category."""
    return growth.projection(maker_fact(spark, root, years=(start, end)),
                             ["vehicle_category", "maker"],
                             start, end, target).select(
        "vehicle_category", "maker", "start_sales", "end_sales", "cagr_percent",
        "projected_sales")


def state_projection_by_category(spark: SparkSession, root: str, start: int = 2022,
                                 end: int = 2024, target: int = 2030) -> DataFrame:
    """EV units per state and category compounded to a target year."""
    return growth.projection(state_fact(spark, root, years=(start, end)),
                             ["vehicle_category", "state"],
                             start, end, target).select(
        "vehicle_category", "state", "start_sales", "end_sales", "cagr_percent",
        "projected_sales")


def state_projection_report_by_category(spark: SparkSession, root: str, start: int = 2022,
                                        end: int = 2024, target: int = 2030) -> DataFrame:
    """The per-category state projection as dashboard text: end-year units in
    thousands (``" K"``) and projected units in millions (``" M"``), each to
    one place, half away from zero, in plain decimals; NULL stays NULL."""
    projection = state_projection_by_category(spark, root, start, end, target)
    return projection.select(
        "vehicle_category", "state", "cagr_percent",
        scaled_label("end_sales", 1000, " K").alias("end_sales_k"),
        scaled_label("projected_sales", 1_000_000, " M").alias("projected_sales_m"))


def state_sales_projection_frame(spark: SparkSession, root: str, start: int = 2022,
                                 end: int = 2024, target: int = 2030,
                                 k: int = 10) -> DataFrame:
    """The projection rows for the k states with the highest pooled penetration."""
    return growth.penetration_projection(state_fact(spark, root, years=range(start, end + 1)),
                                         start, end, target, k)


def years_to_target_penetration(spark: SparkSession, root: str, start: int = 2022,
                                end: int = 2024, target_rate: float = 30.0,
                                horizon: int = 2050) -> DataFrame:
    """First future fiscal year in which penetration would reach a target."""
    return growth.years_to_target(state_fact(spark, root), start, end,
                                  target_rate, horizon)


# ------------------------------------------------------------ penetration

def top_states_by_penetration(spark: SparkSession, root: str, year: int = 2024,
                              categories=("2-Wheelers", "4-Wheelers"), k: int = 5) -> DataFrame:
    """States with the highest penetration in one fiscal year, per category."""
    return penetration.top_penetration(state_fact(spark, root, years=[year]), year, categories, k)


def penetration_leaders_by_year(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k states with the highest penetration for every year and category."""
    return penetration.penetration_leaders(state_fact(spark, root), k)


def penetration_decline(spark: SparkSession, root: str, category: str = "4-Wheelers",
                        start: int = 2022, end: int = 2024) -> DataFrame:
    """States whose penetration fell between two fiscal years."""
    return penetration.penetration_decline(state_fact(spark, root, years=(start, end)), category,
                                           start, end)


def _leading_states(fact: DataFrame, year: int, n: int) -> DataFrame:
    """Counts of the n states with the largest EV sum in a year (ties by name), n rows."""
    return (restrict(fact, None, [year]).groupBy("state")
            .agg(*[F.sum(c).cast("long").alias(c) for c in (EV, "total_vehicles_sold")])
            .orderBy(F.col(EV).desc(), F.col("state").asc()).limit(int(n)))


def compare_state_sales(spark: SparkSession, root: str, year: int = 2024,
                        names: list[str] | None = None) -> DataFrame:
    """EV units of named states in one fiscal year (default: the two largest)."""
    fact = state_fact(spark, root, years=[year])
    if names is not None:
        return penetration.compare_sales(fact, names, year)
    return _leading_states(fact, year, 2).select("state", EV)


def compare_state_penetration(spark: SparkSession, root: str, year: int = 2024,
                              names: list[str] | None = None) -> DataFrame:
    """Penetration of named states in one fiscal year (default: the two largest)."""
    fact = state_fact(spark, root, years=[year])
    if names is not None:
        return penetration.compare_penetration(fact, names, year)
    return penetration.penetration(_leading_states(fact, year, 2), ["state"], 4).select(
        "state", "penetration_rate")


def state_penetration_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Penetration per state, category and year, with the change from last year."""
    return penetration.penetration_by_year(state_fact(spark, root))


def penetration_trend_fit(spark: SparkSession, root: str) -> DataFrame:
    """Straight-line trend of yearly penetration per state and category."""
    return penetration.trend_fit(state_fact(spark, root))


# ----------------------------------------------------------------- states

def state_category_leaders(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Top states by EV units per category and fiscal year, with their share."""
    return reports.top_share_per_group(state_fact(spark, root), k)


def ev_vs_traditional(spark: SparkSession, root: str) -> DataFrame:
    """EV and non-EV units per state and fiscal year, with ranks."""
    return reports.ev_vs_traditional(state_fact(spark, root)).select(
        "fiscal_year", "state", "ev_sales", "non_ev_sales", "ev_rank", "non_ev_rank")


def category_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """EV units and penetration per category and month, with year-to-date EV."""
    return reports.category_monthly_trend(state_fact(spark, root))


def state_category_mix(spark: SparkSession, root: str) -> DataFrame:
    """EV units per state split by category, with the two-wheeler share."""
    return reports.category_mix(state_fact(spark, root))


def state_scorecard(spark: SparkSession, root: str, start: int = 2022,
                    end: int = 2024) -> DataFrame:
    """One summary row per state over a fiscal-year range."""
    return reports.state_scorecard(state_fact(spark, root, years=range(start, end + 1)),
                                   tables.prices(spark, root),
                                   start, end)


def fiscal_year_summary(spark: SparkSession, root: str) -> DataFrame:
    """National headline figures per fiscal year."""
    return reports.fiscal_year_summary(state_fact(spark, root), tables.prices(spark, root))


def maker_state_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """EV units reported by makers against states per month and category."""
    return reports.reconcile(maker_fact(spark, root, with_calendar=False),
                             state_fact(spark, root, with_calendar=False))


def state_data_quality_flags(spark: SparkSession, root: str) -> DataFrame:
    """Clean state rows with implausible counts."""
    return reports.implausible_rows(state_fact(spark, root, with_calendar=False),
                                    tables.calendar(spark, root))


# ---------------------------------------------------------------- revenue

def category_revenue(spark: SparkSession, root: str, years=(2022, 2023, 2024)) -> DataFrame:
    """Estimated EV revenue per fiscal year and category."""
    return revenue.category_revenue(state_fact(spark, root, years=years), tables.prices(spark, root),
                                    years)


def revenue_growth(spark: SparkSession, root: str, bases=(2022, 2023),
                   target: int = 2024) -> DataFrame:
    """Percent change of revenue from each base year to the target year."""
    rev = category_revenue(spark, root, years=sorted({*bases, target}))
    return revenue.revenue_growth(rev, bases, target)


def revenue_yoy(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year change of estimated revenue per category."""
    rev = revenue.category_revenue(state_fact(spark, root), tables.prices(spark, root))
    return revenue.revenue_year_over_year(rev)


def maker_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Estimated annual EV revenue per maker."""
    return revenue.entity_revenue(maker_fact(spark, root), tables.prices(spark, root), "maker")


def state_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Estimated annual EV revenue per state."""
    return revenue.entity_revenue(state_fact(spark, root), tables.prices(spark, root), "state")


# ------------------------------------------------------------ approximate

def approx_makers_per_period(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct makers per fiscal year and category (HLL sketch)."""
    return sketches.approx_distinct(maker_fact(spark, root),
                                    ["fiscal_year", "vehicle_category"], "maker", "makers")


def approx_heavy_makers(spark: SparkSession, root: str, threshold: float = 0.10) -> DataFrame:
    """Makers holding at least a tenth of a month's EV units."""
    return sketches.heavy_hitters(maker_fact(spark, root, with_calendar=False), "date", "maker",
                                  threshold)


# --------------------------------------------------------------- forecast

def seasonal_sales_forecast(spark: SparkSession, root: str, horizon: int = 12) -> DataFrame:
    """Monthly EV forecast per category for the next twelve months."""
    return forecast.seasonal_forecast(maker_fact(spark, root, with_calendar=False), horizon)


# -------------------------------------------------- what drives adoption

def penetration_change_drivers(spark: SparkSession, root: str, start: int = 2022, end: int = 2024) -> DataFrame:
    """What each category and state added to the change of national EV penetration."""
    return penetration.change_drivers(state_fact(spark, root, years=(start, end)), start, end)


def estimate_missing_state_months(spark: SparkSession, root: str) -> DataFrame:
    """Each state's monthly figures with estimates for missing and for reported months."""
    return gaps.estimate_months(state_fact(spark, root, with_calendar=False), tables.calendar(spark, root)).select(
        "date", "vehicle_category", "state", EV, "total_vehicles_sold", "estimated_ev", "estimated_total")


def state_segments(spark: SparkSession, root: str, start: int = 2022, end: int = 2024) -> DataFrame:
    """States in four segments of similar penetration, its change and market size."""
    fact = state_fact(spark, root, years=(start, end))
    return segments.segment_states(segments.adoption_profiles(fact, start, end))


def rank_certainty(spark: SparkSession, root: str, year: int = 2024, categories=("2-Wheelers", "4-Wheelers"),
                   k: int = 5) -> DataFrame:
    """How certain it is that a state is among the first k by penetration in its category."""
    return certainty.rank_certainty(restrict(state_fact(spark, root, years=(year,)), categories, [year]), k)


def adoption_turning_points(spark: SparkSession, root: str) -> DataFrame:
    """Months in which EV adoption in a state began to rise faster or slower."""
    return turning_points(state_fact(spark, root, with_calendar=False))


def maker_entry_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """How many makers that entered a category in a year still sell later, and their market share."""
    return entry_cohorts(maker_fact(spark, root), tables.calendar(spark, root))


def seasonally_adjusted_sales(spark: SparkSession, root: str) -> DataFrame:
    """Each state's monthly EV units with the usual seasonal swing taken out."""
    return adjust_for_season(state_fact(spark, root, with_calendar=False))


def peer_states(spark: SparkSession, root: str, first: int = 2015, last: int = 2024, k: int = 3) -> DataFrame:
    """For each state, the k states whose EV adoption took the most similar path."""
    return peers.peer_states(peers.adoption_paths(state_fact(spark, root, years=range(first, last + 1)), first, last), k)
