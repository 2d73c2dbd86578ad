"""Connected groups of linked nodes, found by rounds of joins.

``linked_groups`` turns buckets of candidates into groups without writing out
all pairs of a bucket: most links of a crowded bucket only repeat what a link to
its first member already says.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evlens.llm.staging import kept


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b), component its smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours over to its smallest one, then does so with its smaller
    neighbours. Each pass costs joins on the edges alone, and the number of
    passes grows with the logarithm of a chain's length. Self-links and repeated
    edges are harmless; an empty table gives no rows.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links, before = kept(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        stars = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = stars.groupBy("a").agg(F.min("b").alias("m"))
        links = kept(stars.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
                     .unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "links")


def within_bits(bits_apart: int) -> Callable[[Column, Column], Column]:
    """Whether two fingerprints differ in at most ``bits_apart`` bits."""
    return lambda one, other: F.bit_count(one.bitwiseXOR(other)) <= bits_apart


def linked_groups(parts: list[DataFrame], near: Callable[[Column, Column], Column], sketches: DataFrame | None = None,
                  verified: Callable[[DataFrame], DataFrame] = lambda pairs: pairs) -> DataFrame:
    """Groups of nodes joined by links between members of a bucket.

    ``parts``: tables (bucket, node) that have no bucket in common; only one at a time is
    shuffled. Nodes that may be linked share a bucket. Two of them are candidates if
    ``near`` holds for their sketches: the nodes themselves, or the column ``sketch`` of
    ``sketches`` (node, sketch). ``verified`` takes candidates (a, b) and returns those
    that are links. Returns (node, component) for all nodes that have a link.

    First every member is tried against the smallest one of its bucket. Then
    only members that lie in different groups so far are compared. This finds the
    same groups as trying all pairs. Sketches are compared inside the join, so that
    pairs which are too far apart are never written out, and others only once.
    """
    whole = Window.partitionBy("bucket")
    shared = reduce(DataFrame.unionByName, [
        kept(members.select("bucket", "node", F.min("node").over(whole).alias("first"), F.max("node").over(whole).alias("last"))
             .where("first < last").drop("last"), "shared_buckets") for members in parts])

    def sketched(table: DataFrame, node: str, name: str) -> DataFrame:
        if sketches is None:
            return table.withColumn(name, F.col(node))
        return table.join(sketches.select(F.col("node").alias(node), F.col("sketch").alias(name)), node)

    to_first = shared.where("node <> first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    to_first = sketched(sketched(to_first, "a", "print_a"), "b", "print_b").where(near(F.col("print_a"), F.col("print_b")))
    to_first = kept(to_first.select("a", "b"), "first_candidates")
    links = kept(verified(to_first).select("a", "b"), "first_links")
    groups = connected_components(links)
    placed = (shared.drop("first").join(groups, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
    members = placed.join(mixed.select("bucket"), "bucket").groupBy("node", "component").agg(F.collect_set("bucket").alias("buckets"))
    members = kept(sketched(members, "node", "print"), "mixed_buckets")
    placed = members.select("*", F.explode("buckets").alias("bucket"))
    left, right = placed.alias("l"), placed.alias("r")
    # two nodes may share many buckets; they meet in the one with the smallest number
    across = left.join(right, (F.col("l.bucket") == F.col("r.bucket")) & (F.col("l.component") < F.col("r.component"))
                       & near(F.col("l.print"), F.col("r.print"))
                       & (F.col("l.bucket") == F.array_min(F.array_intersect("l.buckets", "r.buckets"))))
    across = across.select(F.least("l.node", "r.node").alias("a"), F.greatest("l.node", "r.node").alias("b"))
    more = verified(kept(across.join(to_first, ["a", "b"], "left_anti"), "more_candidates"))
    return connected_components(links.unionByName(more.select("a", "b")))
