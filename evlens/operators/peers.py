"""States whose adoption took the most similar path, even if somewhat earlier or later."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evlens.session import checkpoint_root

EV, TOTAL = "electric_vehicles_sold", "total_vehicles_sold"
#: Quarters that two aligned quarters may lie apart.
MOST_APART = 4
#: About how many states share a block, and how many pairs are aligned at once.
STATES_AT_ONCE = 1000
COMPARED_AT_ONCE = 4096
#: Lower bounds are worked out for few rows at a time, which stay in the processor's cache.
ROWS_AT_ONCE = 32
#: Rounding may put a lower bound just above the distance itself.
SLACK = 1e-9


def adoption_paths(df: DataFrame, first: int, last: int) -> DataFrame:
    """Per state its quarterly penetration over the fiscal years; only states that sold vehicles in every quarter."""
    quarters = (df.where(F.col("fiscal_year").between(first, last)).groupBy("state", "fiscal_year", "quarter")
                .agg(F.sum(EV).alias("ev"), F.sum(TOTAL).alias("total")).where("total > 0"))
    rate = F.lit(100.0) * F.col("ev") / F.col("total")
    return (quarters.groupBy("state").agg(F.sort_array(F.collect_list(
        F.struct("fiscal_year", "quarter", rate.alias("rate"))))["rate"].alias("path"))
        .where(F.size("path") == 4 * (last - first + 1)))


def warped_distances(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The distance of each row of ``one`` to the same row of ``other`` under the best alignment of their quarters."""
    one, other = np.ascontiguousarray(one.T), np.ascontiguousarray(other.T)
    count = len(one)
    above, here = np.full((2, count + 1, one.shape[1]), np.inf)
    above[0] = 0
    for i in range(count):
        first = max(0, i - MOST_APART)
        here[first] = np.inf
        for j in range(first, min(count, i + MOST_APART + 1)):
            before = np.minimum(np.minimum(above[j + 1], here[j]), above[j])
            here[j + 1] = before + (one[i] - other[j]) ** 2
        above, here = here, above
    return np.sqrt(above[count])


def reach(paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and highest values that each quarter of a path can be aligned with."""
    around = [paths[:, max(0, i - MOST_APART):i + MOST_APART + 1] for i in range(paths.shape[1])]
    return np.stack([part.min(1) for part in around], 1), np.stack([part.max(1) for part in around], 1)


def least_distances(paths: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Lower bounds of the distances of ``paths`` to all paths between ``low`` and ``high``, a column for each of their rows.

    Each quarter meets at best the nearest value within reach.
    """
    least, most = reach(paths)
    low, high = np.ascontiguousarray(low.T), np.ascontiguousarray(high.T)
    total = np.zeros((len(paths), low.shape[1]))
    for at in range(0, len(paths), ROWS_AT_ONCE):
        rows = slice(at, at + ROWS_AT_ONCE)
        for i in range(paths.shape[1]):
            gap = np.maximum(least[rows, i, None] - high[i], low[i] - most[rows, i, None])
            np.maximum(gap, 0, out=gap)
            total[rows] += np.square(gap, out=gap)
    return np.sqrt(total)


def nearest(asking: np.ndarray, held: np.ndarray, names: np.ndarray, k: int, within: np.ndarray | None = None) -> pd.DataFrame:
    """The ``k`` nearest rows of ``held`` for each row of ``asking``: row, distance, peer.

    Rows farther than ``within`` are left out. Without it, the ``k``-th distance among those with the least bounds is the limit.
    """
    def distances(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
        return np.concatenate([np.empty(0), *[
            warped_distances(asking[rows[at:at + COMPARED_AT_ONCE]], held[others[at:at + COMPARED_AT_ONCE]])
            for at in range(0, len(rows), COMPARED_AT_ONCE)]])

    bounds = np.maximum(least_distances(asking, held, held), least_distances(held, asking, asking).T)
    if within is None:
        within = np.full(len(asking), np.inf)
        if len(held) > k:
            likely = np.argpartition(bounds, k, axis=1)[:, :k]
            within = distances(np.repeat(np.arange(len(asking)), k), likely.ravel()).reshape(-1, k).max(1)
    rows, others = np.nonzero(bounds <= within[:, None] + SLACK)
    found = pd.DataFrame({"row": rows, "distance": distances(rows, others), "peer": names[others]})
    return found.sort_values(["row", "distance", "peer"]).groupby("row").head(k)


def in_blocks(paths: DataFrame) -> DataFrame:
    """Add ``block``: states of similar level and growth share one, of about ``STATES_AT_ONCE`` or fewer."""
    def total(part: Column) -> Column:
        return F.aggregate(part, F.lit(0.0), lambda known, rate: known + rate)

    side = math.ceil(math.sqrt(paths.count() / STATES_AT_ONCE)) or 1
    parts = [i / side for i in range(1, side + 1)]

    def place(value: str) -> Column:
        return F.size(F.filter("limits", lambda limit: limit < F.col(value)))

    half = F.floor(F.size("path") / 2).cast("int")
    placed = paths.withColumn("level", total(F.col("path"))).withColumn(
        "growth", F.col("level") - 2 * total(F.slice("path", F.lit(1), half)))
    placed = placed.withColumn("limits", placed.agg(F.percentile_approx("level", parts)).scalar())
    placed = placed.withColumn("strip", place("level")).drop("limits")
    placed = placed.join(placed.groupBy("strip").agg(F.percentile_approx("growth", parts).alias("limits")), "strip")
    placed = placed.withColumn("cell", F.col("strip") * side + place("growth"))
    # many states may have the same level and growth
    crowds = placed.groupBy("cell").agg((F.floor(F.count("*") / (2 * STATES_AT_ONCE)) + 1).alias("crowds"))
    return placed.join(crowds, "cell").select(
        *paths.columns, F.xxhash64("cell", F.pmod(F.xxhash64("state"), "crowds")).alias("block"))


def peer_states(paths: DataFrame, k: int = 3) -> DataFrame:
    """For each state, the ``k`` others with the nearest paths: state, rank, peer, distance.

    States with similar paths share a block. Each is compared with its own block first, and
    then only with blocks that can hold a path nearer than the ``k`` found there. Of states with
    equal paths one asks for all, and no more than can be among the nearest are held to be found.
    The driver gets the outline of each block, the range of its paths in every quarter.
    """
    checkpoint_root(paths.sparkSession)
    equal = Window.partitionBy("path").orderBy("state")
    states = paths.select("state", "path", F.first("state").over(equal).alias("asking"),
                          F.row_number().over(equal).alias("copy")).checkpoint()
    held = in_blocks(states.where(F.col("copy") <= k + 1)).checkpoint()
    ranges = held.select("block", F.posexplode("path").alias("quarter", "rate")).groupBy("block", "quarter").agg(
        F.min("rate").alias("low"), F.max("rate").alias("high"))
    outlines = ranges.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("quarter", "low", "high"))).alias("o")).select(
        "block", "o.low", "o.high").toPandas()

    def at_home(block: pd.DataFrame) -> pd.DataFrame:
        paths, asks = np.stack(block["path"].to_numpy()), (block["copy"] == 1).to_numpy()
        if not asks.any():
            return pd.DataFrame(columns=["asking", "path", "within", "blocks", "distances", "peers"])
        # one more than asked for, since each state finds itself
        found = nearest(paths[asks], paths, block["state"].to_numpy(), k + 1).groupby("row")
        within = found["distance"].max().where(found.size() > k, np.inf).to_numpy()
        away = outlines[outlines["block"] != block["block"].iloc[0]]
        near = np.zeros((len(within), 0), bool)
        if len(away):
            near = least_distances(paths[asks], np.stack(away["low"]), np.stack(away["high"])) <= within[:, None] + SLACK
        return pd.DataFrame({"asking": block["state"][asks].to_numpy(), "path": list(paths[asks]), "within": within,
                             "blocks": [away["block"].to_numpy()[row] for row in near],
                             "distances": found["distance"].apply(list).to_numpy(), "peers": found["peer"].apply(list).to_numpy()})

    def away(asking: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        for at in range(0, len(asking) if len(block) else 0, STATES_AT_ONCE):
            some = asking.iloc[at:at + STATES_AT_ONCE]
            near = nearest(np.stack(some["path"].to_numpy()), np.stack(block["path"].to_numpy()), block["state"].to_numpy(),
                           k + 1, some["within"].to_numpy())
            found.append(near.assign(asking=some["asking"].to_numpy()[near["row"]])[["asking", "distance", "peer"]])
        return pd.concat(found) if found else pd.DataFrame(columns=["asking", "distance", "peer"])

    home = held.groupBy("block").applyInPandas(
        at_home, "asking string, path array<double>, within double, blocks array<long>, distances array<double>, peers array<string>"
    ).checkpoint()
    others = home.select("asking", "path", "within", F.explode("blocks").alias("block"))
    found = home.select("asking", F.inline(F.arrays_zip("distances", "peers")).alias("distance", "peer")).unionByName(
        others.groupBy("block").cogroup(held.groupBy("block")).applyInPandas(away, "asking string, distance double, peer string"))

    def first(rows: DataFrame, name: str, count: int) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(name).orderBy("distance", "peer"))
        return rows.withColumn("rank", rank).where(F.col("rank") <= count)

    best = first(found, "asking", k + 1).drop("rank")
    peers = states.select("state", "asking").join(best, "asking").where("state <> peer")
    return first(peers, "state", k).select("state", "rank", "peer", "distance")
