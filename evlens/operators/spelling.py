"""Maker names that look like typing errors of better-known ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evlens.session import checkpoint_root

EV = "electric_vehicles_sold"
MOST_EDITS = 2


def shortened(name: Column) -> Column:
    """All texts that ``name`` becomes by leaving out one character; none if it is empty."""
    return F.when(F.length(name) > 0, F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.concat(
        F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))).otherwise(
        F.array().cast("array<string>"))


def spelling_keys(name: Column | str) -> Column:
    """Hashes of the name's characters, sorted, with up to ``MOST_EDITS`` of them left out.

    Two names within that many edits of each other have one of them in common: leaving out the
    characters that differ makes them equal. In a sorted name it doesn't matter which of several equal
    characters is left out, so it has far fewer keys. Names with the same characters in another
    order share keys too; whoever compares names has to count the edits.
    """
    name = F.col(name) if isinstance(name, str) else name
    texts = level = F.array(F.array_join(F.sort_array(F.split(name, "")), ""))
    for _ in range(MOST_EDITS):
        level = F.array_distinct(F.flatten(F.transform(level, shortened)))
        texts = F.concat(texts, level)
    return F.array_distinct(F.transform(texts, lambda text: F.xxhash64(text)))


def misspelt_groups(fact: DataFrame, times: int = 10) -> DataFrame:
    """Names with a similar name that has at least ``times`` their reports, and that name.

    Similar means at most ``MOST_EDITS`` characters inserted, left out or replaced. Of several
    such names, ``maker_group`` is the one with the most reports, then the first by name. Names are
    compared only where they share a spelling key.
    """
    spark = fact.sparkSession
    checkpoint_root(spark)
    # names are few bytes but many keys, so they are spread over all cores
    makers = (fact.groupBy("maker").agg(F.sum("reports").alias("reports"), F.sum(EV).alias(EV))
              .repartition(spark.sparkContext.defaultParallelism).checkpoint())
    keyed = makers.select("maker", "reports", F.explode(spelling_keys("maker")).alias("key"))
    known = keyed.where(F.col("reports") >= times).select(
        "key", F.col("maker").alias("maker_group"), F.col("reports").alias("group_reports"))
    # similar names share many keys, and are compared once
    met = (keyed.join(known, "key").where(F.col("group_reports") >= times * F.col("reports"))
           .select("maker", "maker_group", "group_reports").distinct())
    edits = F.levenshtein("maker", "maker_group", MOST_EDITS)
    pairs = met.withColumn("edits", edits).where(F.col("edits") > 0)
    best = F.min(F.struct((-F.col("group_reports")).alias("order"), "maker_group", "edits")).alias("best")
    return pairs.groupBy("maker").agg(best).join(makers, "maker").select(
        "maker", "best.maker_group", F.col("best.edits").cast("int").alias("edits"), "reports", EV)
