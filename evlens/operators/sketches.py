"""Approximate answers with small, fixed memory per group.

Sketches are built by aggregate functions that Spark merges map-side and
after the shuffle, so memory per group stays constant however many rows feed
it, and partial sketches can be stored and unioned later (for example, months
rolled up into fiscal years).

* distinct counts: HyperLogLog (``hll_sketch_agg``). In its low-cardinality
  mode the sketch keeps the hashed values themselves, so small counts come
  out exact.
* quantiles: KLL (``kll_sketch_agg_bigint``), whose answers are actual input
  values with a rank error bounded by the sketch size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EV = "electric_vehicles_sold"


def approx_distinct(df: DataFrame, keys: list[str], column: str, alias: str,
                    lg_k: int = 12) -> DataFrame:
    """Estimated distinct ``column`` values per key group (HLL, 2^lg_k buckets)."""
    return (df.groupBy(*keys)
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)).cast("long").alias(alias)))


def approx_quantiles(df: DataFrame, keys: list[str], column: str,
                     probabilities=(0.5, 0.9, 0.99), names=("p50", "p90", "p99"),
                     k: int = 400) -> DataFrame:
    """Exact row count and KLL quantiles (actual values) per key group.

    ``k`` sets the sketch size: the normalised rank error is about
    ``1.65 / k`` (0.4 % for the default), well inside a 1 % budget.
    """
    sketch = F.kll_sketch_agg_bigint(column, F.lit(k)).alias("_sketch")
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias("reports"), sketch)
    cols = [F.kll_sketch_get_quantile_bigint("_sketch", F.lit(float(p))).cast("long").alias(n)
            for p, n in zip(probabilities, names)]
    return grouped.select(*keys, "reports", *cols)


def heavy_hitters(df: DataFrame, period: str = "date", by: str = "maker",
                  threshold: float = 0.10, measure: str = EV) -> DataFrame:
    """Entities holding at least ``threshold`` of a period's total.

    The totals come from a two-level aggregation: per (period, entity) with a
    map-side partial step, then per period. Memory is bounded by the number
    of distinct (period, entity) pairs, not by rows, and the estimate is the
    exact sum (zero error, which meets any error bound). Periods whose total
    is 0 have no rows.
    """
    per_entity = df.groupBy(period, by).agg(F.sum(measure).alias("_sum"))
    totals = per_entity.groupBy(period).agg(F.sum("_sum").alias("_total"))
    return (per_entity.join(totals, period)
            .where((F.col("_total") > 0)
                   & (F.col("_sum").cast("double") >= F.lit(threshold) * F.col("_total")))
            .select(period, by, F.col("_sum").cast("long").alias("estimated_sales")))
