"""Groups of states that are alike in EV adoption, momentum and market size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evlens.session import checkpoint_root

EV, TOTAL = "electric_vehicles_sold", "total_vehicles_sold"
AXES = ["rate_place", "change_place", "size_place"]
#: Positions are whole millionths of a standard deviation: their sums are exact in any order.
UNIT = 1_000_000
MOST_ROUNDS = 200

Centre = tuple[float, ...]


def adoption_profiles(df: DataFrame, start: int, end: int) -> DataFrame:
    """Per state with vehicles sold in both years: penetration, its change and the market's size."""
    def total(measure: str, year: int) -> Column:
        return F.sum(F.when(F.col("fiscal_year") == year, F.col(measure)))

    sums = df.groupBy("state").agg(total(EV, start).alias("ev_0"), total(TOTAL, start).alias("total_0"),
                                   total(EV, end).alias("ev_1"), total(TOTAL, end).alias("total_sales"))
    rate = F.lit(100.0) * F.col("ev_1") / F.col("total_sales")
    return sums.where("total_0 > 0 AND total_sales > 0").select(
        "state", rate.alias("penetration_rate"), (rate - F.lit(100.0) * F.col("ev_0") / F.col("total_0")).alias("change_points"),
        "total_sales")


def segment_states(profiles: DataFrame, segments: int = 4) -> DataFrame:
    """Number the states by segment, 1 to ``segments``, by rising mean penetration.

    States are placed by penetration, change and the logarithm of size, each in standard
    deviations from the mean, and grouped around centres that are the means of their members.
    The search starts from states that lie far apart, so it doesn't depend on row order or
    partitions. Every step is an aggregation over the states: only centres reach the driver.
    """
    measures = [F.col("penetration_rate"), F.col("change_points"), F.log10("total_sales")]
    spread = profiles.agg(F.struct(*[F.avg(m).alias(f"mean_{i}") for i, m in enumerate(measures)],
                                   *[F.stddev_pop(m).alias(f"sd_{i}") for i, m in enumerate(measures)])).scalar()
    places = [F.coalesce(F.round(UNIT * (m - F.col(f"spread.mean_{i}")) / F.nullif(F.col(f"spread.sd_{i}"), F.lit(0.0))),
                         F.lit(0)).cast("long").alias(axis) for i, (m, axis) in enumerate(zip(measures, AXES))]
    checkpoint_root(profiles.sparkSession)
    points = profiles.withColumn("spread", spread).select(*profiles.columns, *places).checkpoint()

    centres = settle(points, far_apart(points, segments))
    if not centres:
        return points.select(*profiles.columns, F.lit(1).alias("segment"))
    placed = points.withColumn("centre", nearest(centres))
    order = placed.groupBy("centre").agg(F.avg("penetration_rate").alias("rate")).orderBy("rate", "centre").collect()
    number = F.create_map(*[F.lit(n) for i, row in enumerate(order, 1) for n in (row["centre"], i)])
    return placed.select(*profiles.columns, number[F.col("centre")].cast("int").alias("segment"))


def distance(centre: Centre) -> Column:
    """Squared distance of a row's place to ``centre``."""
    return reduce(Column.__add__, [(F.col(axis) - F.lit(float(c))) ** 2 for axis, c in zip(AXES, centre)])


def nearest(centres: list[Centre]) -> Column:
    """The number of the nearest centre, the first one of several."""
    distances = F.array(*[distance(c) for c in centres])
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def farthest(centres: list[Centre]) -> Column:
    """As an aggregate: the largest distance to the nearest centre, and the place that has it."""
    return F.max(F.struct(F.array_min(F.array(*[distance(c) for c in centres])).alias("gap"), *AXES))


def far_apart(points: DataFrame, count: int) -> list[Centre]:
    """Up to ``count`` different places, each the farthest from those before it; the first from the mean."""
    found = []
    while len(found) < count:
        row = points.agg(farthest(found or [(0.0, 0.0, 0.0)]).alias("far")).first()["far"]
        if row is None or (found and row["gap"] == 0):
            break
        found.append(tuple(row)[1:])
    return found


def settle(points: DataFrame, centres: list[Centre]) -> list[Centre]:
    """Move each centre to the mean of the states nearest to it until none moves."""
    for _ in range(MOST_ROUNDS if centres else 0):
        rows = points.groupBy(nearest(centres).alias("centre")).agg(*[F.avg(a) for a in AXES], farthest(centres)).collect()
        moved = {row["centre"]: tuple(row)[1:-1] for row in rows}
        # a centre that lost all its states starts anew from the state that fits worst
        worst = tuple(max(row[-1] for row in rows))[1:]
        centres, before = [moved.get(i, worst) for i in range(len(centres))], centres
        if centres == before:
            break
    return centres
