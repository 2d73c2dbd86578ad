"""Finds passages of benchmark items in documents by a prefix-filtered set join.

An item is cut into windows of successive words, and a window into the shingles (runs
of three words) that it holds. A document can only hold a window if it holds every
shingle of it, so it is enough to look up one, the rarest in the corpus:

1. all places in the documents where a shingle of any item stands;
2. from these, how often each shingle occurs, and so the rarest one of every window;
3. candidates: where that shingle stands, the window must begin as many words earlier as
   the shingle lies within it, and must fit between the document's first and last word;
4. all words from there on, known from the places around, are compared with the window's.

Documents are read once. After that only places move, and few documents have any.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evlens.llm.exact_dedup import LOWER, UPPER
from evlens.llm.staging import kept

#: A word: digits, a-z and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SHINGLE = 3


def words(text: Column | str) -> Column:
    """The words of a text after lower-casing A-Z; none for null."""
    found = F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0))
    return F.coalesce(found, F.array().cast("array<string>"))


def item_windows(items: DataFrame, size: int, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Every run of ``size`` successive words of each item, as (item_id, words).

    An item of fewer words, but not none, is one window.
    """
    found = items.select(F.col(id_col).alias("item_id"), words(text_col).alias("_all"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("_all") - size + 1, F.lit(1)))
    return (found.where(F.size("_all") > 0).select("item_id", "_all", F.explode(starts).alias("_from"))
            .select("item_id", F.slice("_all", F.col("_from"), size).alias("words")).distinct())


def shingles(df: DataFrame, size: int, *carried: str) -> DataFrame:
    """One row for each run of ``size`` words of ``df.words``: its place ``at`` (from 0), hash and words."""
    runs = F.arrays_zip(*[F.slice("words", i + 1, F.size("words")).alias(f"w{i}") for i in range(size)])
    parts = [f"run.w{i}" for i in range(size)]
    return (df.select(*carried, F.lit(size).alias("size"), F.size("words").alias("n_words"), F.posexplode(runs).alias("at", "run"))
            .where(F.col("at") + size <= F.col("n_words"))
            .select(*carried, "size", "n_words", "at", F.xxhash64("size", *parts).alias("shingle"),
                    F.concat_ws(" ", *parts).alias("said")))


def find_items(docs: DataFrame, items: DataFrame, size: int = 10, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """Where windows of ``items`` (item_id, text) occur in the texts of ``docs``.

    Returns one row per row of ``docs``: doc_id, n_words, ``places`` (the first word, from 0,
    and length of every occurrence, in order), n_hit (words inside any of them) and
    ``item_ids`` (as text, sorted). Null and empty texts have no words. Rows that share an
    identifier or text are treated each on its own; windows of items without identifier count for
    ``places`` but not for ``item_ids``. Items that share an identifier are one item.
    """
    rows = kept(docs.select(F.col(id_col).alias("doc_id"), words(text_col).alias("words"),
                            F.monotonically_increasing_id().alias("row_id"))
                .withColumn("n_words", F.size("words")), "document_words")
    owners = kept(item_windows(items, size), "item_windows")
    windows = kept(owners.select("words").distinct().withColumn("window", F.monotonically_increasing_id()), "windows")
    shingle_size = F.least(F.size("words"), F.lit(SHINGLE))
    sizes = [row[0] for row in windows.select(shingle_size).distinct().collect()] or [SHINGLE]
    parts = kept(union(shingles(windows.where(shingle_size == n), n, "window") for n in sizes), "window_shingles")
    wanted = kept(parts.select("shingle").distinct(), "wanted_shingles")
    hits = kept(union(shingles(rows, n, "row_id") for n in sizes).join(wanted, "shingle"), "shingle_hits")

    counts = hits.groupBy("shingle").agg(F.count(F.lit(1)).alias("times"))
    rarest = F.min(F.struct(F.coalesce("times", F.lit(0)), "shingle", "at")).alias("rarest")
    prefixes = kept(parts.join(counts, "shingle", "left").groupBy("window", F.col("n_words").alias("length")).agg(
        rarest, F.sort_array(F.collect_list(F.struct("at", "said")))["said"].alias("all_said")).select(
        "window", "length", "all_said", "rarest.shingle", F.col("rarest.at").alias("offset")), "window_prefixes")

    around = Window.partitionBy("row_id", "size").orderBy("at").rangeBetween(1 - size, size - 1)
    start = F.col("at") - F.col("offset")
    inside = F.filter("near", lambda hit: hit["at"].between(F.col("start"), F.col("start") + F.size("all_said") - 1))
    places = kept(hits.withColumn("near", F.collect_list(F.struct("at", "said")).over(around))
                  .join(prefixes, "shingle").withColumn("start", start)
                  .where((F.col("start") >= 0) & (F.col("start") + F.col("length") <= F.col("n_words")))
                  .where(F.array_sort(inside)["said"] == F.col("all_said"))
                  .select("row_id", "start", "length", "window"), "window_places")

    found = places.groupBy("row_id").agg(F.sort_array(F.collect_set(F.struct("start", "length"))).alias("places"))
    named = (places.select("row_id", "window").distinct().join(windows, "window").join(owners, "words")
             .groupBy("row_id").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")))
    return rows.join(found, "row_id", "left").join(named, "row_id", "left").select(
        "doc_id", "n_words", F.coalesce("places", F.array().cast("array<struct<start:int,length:int>>")).alias("places"),
        F.coalesce(covered("places"), F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def union(parts: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def covered(places: str) -> Column:
    """How many words lie inside at least one of the places, which are sorted by their start."""
    def add(done: Column, place: Column) -> Column:
        end = place["start"] + place["length"]
        return F.struct((done["n"] + F.greatest(end - F.greatest(done["end"], place["start"]), F.lit(0))).alias("n"),
                        F.greatest(done["end"], end).alias("end"))
    return F.aggregate(places, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), add, lambda done: done["n"])
