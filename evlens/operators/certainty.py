"""How certain a place among the leaders is."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evlens.functions.metrics import rounded_ratio

EV, TOTAL = "electric_vehicles_sold", "total_vehicles_sold"
WITHIN = ["vehicle_category", "state"]
#: For each place among the leaders, the states that show which rate a leader needs.
STRONG = 20


def poisson(seed: Column) -> Column:
    """A whole number with mean 1, drawn by ``seed`` (a 64-bit hash); the 1 in 16 billion above 12 count as 12."""
    share = F.shiftrightunsigned(seed, 11) / F.lit(float(1 << 53))
    drawn, below = F, 0.0
    for n in range(12):
        below += math.exp(-1) / math.factorial(n)
        drawn = drawn.when(share < below, n)
    return drawn.otherwise(12)


def drawn_rates(fact: DataFrame, draws: int) -> DataFrame:
    """The penetration of each category and state in every draw of weights; null if all of its weights are 0."""
    weight = poisson(F.xxhash64("date", *WITHIN, "draw"))
    drawn = (fact.select("date", *WITHIN, EV, TOTAL, F.explode(F.sequence(F.lit(1), F.lit(draws))).alias("draw"))
             .withColumn("weight", weight).groupBy(*WITHIN, "draw")
             .agg(F.sum(F.col(EV) * F.col("weight")).alias("ev"), F.sum(F.col(TOTAL) * F.col("weight")).alias("total")))
    return drawn.select(*WITHIN, "draw", (F.col("ev") / F.nullif(F.col("total"), F.lit(0))).alias("rate"))


def possible_leaders(fact: DataFrame, states: DataFrame, k: int, draws: int) -> DataFrame:
    """The rows of ``fact`` whose state can be among the first ``k`` of its category in some draw.

    No weights lift a state above its best month. So it never leads if, in every draw, ``k`` of the
    states with the highest penetration stay above that.
    """
    order = Window.partitionBy("vehicle_category").orderBy(F.desc_nulls_last(F.col("ev") / F.nullif("total", F.lit(0))), "state")
    strong = states.withColumn("place", F.row_number().over(order)).where(F.col("place") <= STRONG * k).select(*WITHIN)
    rates = Window.partitionBy("vehicle_category", "draw").orderBy(F.desc_nulls_last("rate"))
    last = (drawn_rates(fact.join(F.broadcast(strong), WITHIN, "left_semi"), draws)
            .withColumn("place", F.row_number().over(rates)).where(F.col("place") == k))
    needed = last.groupBy("vehicle_category").agg(F.min(F.coalesce("rate", F.lit(-1.0))).alias("needed"))
    never = states.join(F.broadcast(needed), "vehicle_category").where(
        F.coalesce("best", F.lit(-1.0)) < F.col("needed")).select(*WITHIN)
    return fact.join(never, WITHIN, "left_anti")


def rank_certainty(fact: DataFrame, k: int = 5, draws: int = 2000) -> DataFrame:
    """Per category and state: penetration, and how often the state is among the first ``k``.

    Each draw weighs every row of the fact by a random number with mean 1, ranks the states
    anew and notes the leaders. A state that leads only through a few unusual months drops out
    whenever these weigh little. The numbers are hashes of the row's key and the draw, so
    all runs agree. Only states that can lead at all are drawn. With 2000 of them, the standard
    error is at most 1.2 points.
    """
    states = fact.groupBy(*WITHIN).agg(F.sum(EV).alias("ev"), F.sum(TOTAL).alias("total"),
                                       F.max(F.col(EV) / F.nullif(TOTAL, F.lit(0))).alias("best"))
    drawn = drawn_rates(possible_leaders(fact, states, k, draws), draws)
    order = Window.partitionBy("vehicle_category", "draw").orderBy(F.desc_nulls_last("rate"), "state")
    leading = (drawn.withColumn("rank", F.row_number().over(order))
               .where(F.col("rank") <= k).groupBy(*WITHIN).agg(F.count(F.lit(1)).alias("times")))
    return states.join(leading, WITHIN, "left").select(
        *WITHIN, rounded_ratio("ev", "total").alias("penetration_rate"),
        (F.lit(100.0) * F.coalesce("times", F.lit(0)) / draws).alias("top_percent"))
