"""Leaders, laggards and rankings.

Every ranking first reduces the fact with an additive ``groupBy().agg(sum)``
(partial aggregation map-side, so a hot key never ships its raw rows), and
only then orders the small per-entity table:

* global top-k uses ``orderBy().limit()``, which Spark plans as
  ``TakeOrderedAndProject`` (a per-partition top-k merged on one task, k rows
  each);
* per-group top-k uses ``row_number() <= k`` over a window, which Spark plans
  with ``WindowGroupLimit`` so each map task forwards at most k rows per group
  before the shuffle.

Ties are broken by the entity name in code-point order so results are
deterministic.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evlens.functions.keys import in_ignoring_case
from evlens.functions.metrics import month_name
from evlens.session import checkpoint_root

EV = "electric_vehicles_sold"


def _years(years: Iterable[int] | None) -> list[int] | None:
    return None if years is None else [int(y) for y in years]


def restrict(df: DataFrame, categories: Iterable[str] | None = None,
             years: Iterable[int] | None = None) -> DataFrame:
    """Filter a calendar-joined fact by category (ignoring case) and fiscal year."""
    if categories is not None:
        df = df.where(in_ignoring_case("vehicle_category", list(categories)))
    ys = _years(years)
    if ys is not None:
        df = df.where(F.col("fiscal_year").isin(ys))
    return df


def _numbered(df: DataFrame, order: list) -> DataFrame:
    """Add a 1-based ``rank`` following ``order`` over an already-limited frame."""
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_sellers(df: DataFrame, by: str = "maker", k: int = 3, categories=None,
                years=None, measure: str = EV) -> DataFrame:
    """Entities with the largest pooled sum of ``measure`` (ties by name).

    Columns: ``vehicle_category`` (stored spelling), ``by``, ``measure``,
    ``rank``. Entities with rows in the window but a zero sum are candidates.
    """
    totals = (restrict(df, categories, years)
              .groupBy(by)
              .agg(F.min("vehicle_category").alias("vehicle_category"),
                   F.sum(measure).alias(measure)))
    order = [F.col(measure).desc(), F.col(by).asc()]
    picked = totals.orderBy(*order).limit(int(k))
    return _numbered(picked, order).select("vehicle_category", by, measure, "rank")


def bottom_sellers(df: DataFrame, by: str = "maker", k: int = 3, categories=None,
                   years=None, measure: str = EV) -> DataFrame:
    """The k smallest pooled sums, numbered from the largest of them down."""
    totals = (restrict(df, categories, years)
              .groupBy(by)
              .agg(F.min("vehicle_category").alias("vehicle_category"),
                   F.sum(measure).alias(measure)))
    picked = totals.orderBy(F.col(measure).asc(), F.col(by).asc()).limit(int(k))
    return _numbered(picked, [F.col(measure).desc(), F.col(by).asc()]).select(
        "vehicle_category", by, measure, "rank")


def entity_total(df: DataFrame, by: str, key: str, measure: str = EV) -> DataFrame:
    """One row: the all-time sum of one entity (NULL when it has no rows)."""
    return (df.where(F.col(by) == F.lit(key))
            .agg(F.sum(measure).alias(measure))
            .select(F.lit(key).alias(by), F.col(measure).cast("long").alias(measure)))


def top_per_group(df: DataFrame, group: list[str], by: str, k: int,
                  measure: str) -> DataFrame:
    """Per group, the first k entities by ``measure`` desc (NULLs last), ties by name."""
    w = Window.partitionBy(*group).orderBy(F.col(measure).desc_nulls_last(), F.col(by).asc())
    return (df.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= int(k)))


def category_leaders(df: DataFrame, categories=("4-Wheelers", "2-Wheelers"), k: int = 5,
                     by: str = "maker", measure: str = EV) -> DataFrame:
    """All-period top k entities of each category."""
    totals = (restrict(df, categories)
              .groupBy("vehicle_category", by)
              .agg(F.sum(measure).alias(measure)))
    return top_per_group(totals, ["vehicle_category"], by, k, measure).select(
        "vehicle_category", by, measure, "rank")


def category_leaders_calendar_pairing(fact: DataFrame, calendar: DataFrame,
                                      categories=("4-Wheelers", "2-Wheelers"), k: int = 5,
                                      by: str = "maker", measure: str = EV) -> DataFrame:
    """The literal form of the leader query whose calendar join has no date key.

    Pairing every fact row with every calendar row whose ``fiscal_year`` is
    non-zero multiplies each sum by the number of such calendar rows. Rather
    than materialise those pairs, the sums are taken first and multiplied by
    that count, a scalar subquery Spark evaluates once, which gives the same
    numbers and ranks without any join.
    """
    pairs = calendar.where(F.col("fiscal_year") != 0).agg(F.count(F.lit(1))).scalar()
    totals = (fact.where(in_ignoring_case("vehicle_category", list(categories)))
              .groupBy("vehicle_category", by)
              .agg(F.sum(measure).alias("_sum")))
    scaled = totals.withColumn(measure, (F.col("_sum") * pairs).cast("long"))
    return top_per_group(scaled, ["vehicle_category"], by, k, measure).select(
        "vehicle_category", by, measure, "rank")


def quarterly_leaders(df: DataFrame, n: int = 5, categories=("4-Wheelers",), years=None,
                      by: str = "maker", measure: str = EV) -> DataFrame:
    """Entities in the top n (dense rank) of a fiscal quarter, summed across years.

    Ranks are per fiscal year and quarter, so a quarter may keep more than n
    entities on ties, and a year in which an entity missed the cut adds
    nothing to its total.
    """
    per_quarter = (restrict(df, categories, years)
                   .groupBy("fiscal_year", "quarter", by)
                   .agg(F.sum(measure).alias(measure)))
    w = Window.partitionBy("fiscal_year", "quarter").orderBy(F.col(measure).desc())
    kept = (per_quarter.withColumn("_rank", F.dense_rank().over(w))
            .where(F.col("_rank") <= int(n)))
    return (kept.groupBy("quarter", by)
            .agg(F.sum(measure).cast("long").alias(measure),
                 F.min("_rank").cast("int").alias("best_rank"),
                 F.count(F.lit(1)).cast("int").alias("years")))


def peak_low_seasons(df: DataFrame, k: int = 3, years=None, measure: str = EV) -> DataFrame:
    """Calendar months with the largest and smallest pooled sums.

    Columns: ``season`` ('peak' or 'low'), ``month`` (full English name),
    ``measure``, ``rank`` within the season. At most twelve month rows exist,
    so both picks are tiny.
    """
    by_month = (restrict(df, None, years)
                .groupBy(month_name("date").alias("month"))
                .agg(F.sum(measure).alias(measure)))
    peak = (top_per_group(by_month.withColumn("season", F.lit("peak")), ["season"],
                          "month", k, measure))
    w_low = Window.partitionBy("season").orderBy(F.col(measure).asc(), F.col("month").asc())
    low = (by_month.withColumn("season", F.lit("low"))
           .withColumn("rank", F.row_number().over(w_low).cast("int"))
           .where(F.col("rank") <= int(k)))
    cols = ["season", "month", measure, "rank"]
    return peak.select(*cols).unionByName(low.select(*cols))


def dense_rank_desc(df: DataFrame, group: list[str], value: str, out: str = "rank",
                    buckets: int = 32) -> DataFrame:
    """Dense rank of ``value`` (largest first, NULLs last) within ``group``.

    Equal to ``dense_rank().over(partitionBy(group).orderBy(desc(value)))``,
    but no group has to fit in one task. Each group's distinct values are cut
    into ``buckets`` ordered ranges at approximate quantiles; every range is
    ranked on its own (a window per group and range), and a value's rank is
    its rank inside the range plus the number of distinct values in the
    higher ranges, taken from a table of one row per group and range. Ranges
    only split the work, so approximate bounds never change the result.
    Group columns must not be NULL.

    The input is read by several branches (bounds, ranges, final join), so it
    is checkpointed into the session's shared folder when the result is first
    computed, and its shuffles serve all branches.
    """
    checkpoint_root(df.sparkSession)
    df = df.checkpoint(eager=False)
    col = F.col(value)
    values = df.select(*group, value).distinct()
    if buckets >= 2:
        probs = [i / buckets for i in range(1, buckets)]
        bounds = values.groupBy(*group).agg(
            F.percentile_approx(value, probs, 100 * buckets).alias("_b"))
        bucket = F.when(col.isNull(), F.lit(buckets)).otherwise(
            F.size(F.filter(F.col("_b"), lambda b: b > col)))
        binned = values.join(bounds, group).withColumn("_bk", bucket).drop("_b")
    else:
        binned = values.withColumn("_bk", F.when(col.isNull(), F.lit(1)).otherwise(F.lit(0)))
    local = binned.withColumn(
        "_local", F.row_number().over(
            Window.partitionBy(*group, "_bk").orderBy(col.desc_nulls_last())))
    sizes = binned.groupBy(*group, "_bk").agg(F.count(F.lit(1)).alias("_n"))
    before = (Window.partitionBy(*group).orderBy("_bk")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    ranked = (local.join(offsets, [*group, "_bk"])
              .select(*group, value, (F.col("_off") + F.col("_local")).cast("int").alias(out)))
    left, right = df.alias("_l"), ranked.alias("_r")
    keys = [F.col(f"_l.{c}").eqNullSafe(F.col(f"_r.{c}")) for c in [*group, value]]
    return left.join(right, keys, "left").select("_l.*", F.col(f"_r.{out}"))


def yearly_dense_rank(df: DataFrame, by: str = "maker", measure: str = EV) -> DataFrame:
    """Per fiscal year and category: the entity's sum, dense rank and last year's rank."""
    yearly = (df.groupBy("fiscal_year", "vehicle_category", by)
              .agg(F.sum(measure).alias(measure)))
    ranked = dense_rank_desc(yearly, ["fiscal_year", "vehicle_category"], measure)
    prev = Window.partitionBy("vehicle_category", by).orderBy("fiscal_year").rangeBetween(-1, -1)
    return ranked.withColumn("previous_rank", F.first("rank").over(prev).cast("int"))
