"""Best-fit packing of documents into training sequences.

Documents are cut into pieces of at most ``capacity`` tokens. Which pieces go
together depends on their lengths alone, so the plan is made from the number of
pieces of each length: at most ``capacity`` counts, whatever the corpus. For
each length, from the longest, the plan looks up the exact complement among the
lengths left, then among sums of two and of three lengths, and takes as many
such sequences as the counts allow. What fits no exact sum is packed best-fit.
The pieces of each length are then numbered in Spark and take their places.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evlens.llm.bpe import ByteBPE, tokenizer_text
from evlens.llm.staging import kept, map_columns

SALTS = 64


def _exact_parts(gap: int, left: np.ndarray, parts: int) -> tuple[int, ...] | None:
    """``parts`` available lengths that add up to ``gap``, with the longest first part."""
    if parts == 1:
        return (gap,) if left[gap] else None
    if parts == 2:
        longer = np.arange((gap + 1) // 2, gap)
        fits = longer[(left[longer] > 0) & (left[gap - longer] > (longer * 2 == gap))]
        return (int(fits[-1]), gap - int(fits[-1])) if len(fits) else None
    for first in np.flatnonzero(left[:gap - 1])[::-1].tolist():
        if first * parts < gap:
            return None
        left[first] -= 1
        others = _exact_parts(gap - first, left, parts - 1)
        left[first] += 1
        if others:
            return (first, *others)
    return None


def _best_fit(gap: int, left: np.ndarray) -> list[int]:
    """Fill ``gap`` with the longest length that fits, again and again."""
    parts, left = [], left.copy()
    while gap > 0 and len(fits := np.flatnonzero(left[:gap + 1])):
        longest = int(fits[-1])
        times = min(int(left[longest]), gap // longest)
        parts += [longest] * times
        left[longest] -= times
        gap -= longest * times
    return parts


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Which lengths to put together: (lengths, number of such sequences) pairs.

    Uses up all ``counts`` (pieces by length, 1 to ``capacity``).
    """
    left = np.zeros(capacity + 1, dtype="i8")
    for length, count in counts.items():
        left[length] = count
    plan = []

    def take(lengths: list[int]) -> None:
        kinds, uses = np.unique(lengths, return_counts=True)
        times = int((left[kinds] // uses).min())
        left[kinds] -= uses * times
        plan.append((lengths, times))

    for longest in range(capacity, 0, -1):
        for parts in (0, 1, 2, 3):
            while left[longest]:
                left[longest] -= 1
                gap = capacity - longest
                found = ((() if gap == 0 else None) if parts == 0 else
                         _exact_parts(gap, left, parts) if gap >= parts else None)
                left[longest] += 1
                if found is None:
                    break
                take([longest, *found])
        while left[longest]:
            left[longest] -= 1
            found = _best_fit(capacity - longest, left)
            left[longest] += 1
            take([longest, *found])
    return plan


def cut_documents(docs: DataFrame, tokenizer: str | None, capacity: int,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of each document's ids, closed by id 0, with their checksums."""
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_text(tokenizer))

    def make():
        bpe = ByteBPE(spec.value)

        def run(doc_id, text):
            rows = []
            for doc, words in zip(doc_id, text):
                ids = np.append(bpe.encode_at_once(words or ""), 0).astype("<u4")
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                for piece, end in enumerate(ends):
                    start = max(0, end - capacity) if piece else 0
                    rows.append((doc, piece, start, end - start, zlib.crc32(ids[start:end])))
            return dict(zip(("doc_id", "piece", "start", "length", "ids_crc32"),
                            map(list, zip(*rows)))) if rows else dict.fromkeys(
                                ("doc_id", "piece", "start", "length", "ids_crc32"), [])

        return run

    return map_columns(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), make,
                       "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of
    the document before it), ``length``, ``ids_crc32``, ``sequence_id`` (from 0)
    and ``offset`` (its place in the sequence, without gaps). Only documents
    longer than ``capacity`` are cut; then the first piece may be shorter. A null
    or empty text is a piece of one token, the closing id 0. Repeated rows are
    packed each; other columns are not read; an empty table gives no pieces.
    """
    pieces = kept(cut_documents(docs, tokenizer, capacity, id_col, text_col).withColumn(
        "salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SALTS)).cast("int")), "pieces")
    spark = pieces.sparkSession
    # at most capacity * SALTS rows; the salt lets many tasks number one frequent length
    counts = pieces.groupBy("length", "salt").agg(F.count("*").alias("n")).toPandas()
    counts = counts.sort_values(["length", "salt"])
    counts["before"] = counts.groupby("length")["n"].cumsum() - counts["n"]
    totals = counts.groupby("length")["n"].sum().to_dict()

    places, used, sequence = [], dict.fromkeys(totals, 0), 0
    for lengths, times in plan_sequences(totals, capacity):
        offset = 0
        for length in lengths:
            places.append((length, used[length], used[length] + times, sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    places = spark.createDataFrame(places, "length long, first long, last long, sequence long, offset long")
    before = spark.createDataFrame(list(counts[["length", "salt", "before"]].itertuples(index=False, name=None)),
                                   "length long, salt int, before long")
    numbered = pieces.withColumn("nth", F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("doc_id", "piece", "start")) - 1)
    # both tables are bounded by the capacity, so they can go to every task
    ranked = numbered.join(F.broadcast(before), ["length", "salt"]).withColumn("rank", F.col("before") + F.col("nth"))
    return ranked.join(F.broadcast(places), "length").where("rank >= first and rank < last").select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset")
