"""Even shards by sampled splitters.

Rows are put in the order of a hash of their text, so that copies lie together
and the order says nothing about the content. A sample of keys, drawn in
proportion to size, yields splitters that cut this order into many ranges of
similar weight. A text so frequent that several splitters fall on it has its
copies dealt over all the ranges between them. Exact sums per range then place
every row on one line of bytes, which is cut into equal shards.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evlens.llm.staging import kept, map_columns

SAMPLES_PER_RANGE = 30


def _splitters(rows: DataFrame, ranges: int) -> np.ndarray:
    """Sorted keys that cut ``rows`` into about ``ranges`` parts of equal bytes.

    The sample's expected size is ``ranges * SAMPLES_PER_RANGE`` keys, whatever
    the table's size.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    draws = F.col("size") * (ranges * SAMPLES_PER_RANGE / max(1, total))
    chance = F.pmod(F.xxhash64("doc_id", "key", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    sample = (rows.select("key", F.floor(draws + chance).cast("int").alias("n")).where("n > 0")
              .toPandas())
    keys = np.sort(np.repeat(sample["key"].to_numpy(), sample["n"].to_numpy()))
    return keys[np.linspace(0, len(keys), ranges, endpoint=False).astype(int)[1:]] if len(keys) else keys


def shard_by_bytes(docs: DataFrame, shards: int = 16, ranges_per_shard: int = 64,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal all rows into ``shards`` shards of nearly equal bytes.

    Returns one row per input row: ``doc_id``, ``size`` (UTF-8 bytes of the text
    plus one; a null text has none), ``text_crc32``, ``shard`` (from 0) and
    ``slot`` (the row's place in its shard, gapless from 0). Copies of a text
    share a shard unless they are too many for one range. Repeated rows and
    rows without identifier get places of their own. Other columns are not read;
    an empty table gives an empty result.
    """
    text = F.col(text_col)
    rows = kept(docs.select(
        F.col(id_col).alias("doc_id"), (F.coalesce(F.octet_length(text), F.lit(0)) + F.lit(1)).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
        F.xxhash64(F.coalesce(text, F.lit(""))).alias("key")), "sizes")
    splitters = rows.sparkSession.sparkContext.broadcast(_splitters(rows, shards * ranges_per_shard))

    def place():
        cuts = splitters.value

        def run(doc_id, size, text_crc32, key, spread):
            first = np.searchsorted(cuts, np.array(key, "i8"), "left")
            spans = np.searchsorted(cuts, np.array(key, "i8"), "right") - first
            return {"doc_id": doc_id, "size": size, "text_crc32": text_crc32, "key": key,
                    "range": first + np.array(spread, "i8") % np.maximum(spans, 1), "whole": spans < 2}

        return run

    ranged = map_columns(
        rows.withColumn("spread", F.pmod(F.xxhash64("doc_id", F.lit("spread")), F.lit(1 << 30))), place,
        "doc_id long, size long, text_crc32 long, key long, range long, whole boolean")
    ranged = kept(ranged, "ranges")
    # one row per range: a few thousand, whatever the input
    sums = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("range", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                         F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"))
    total = sums.agg(F.sum("bytes")).first()[0] or 1
    line = Window.partitionBy("range").orderBy("key", "doc_id")
    copies = Window.partitionBy("range", "key")
    placed = (ranged.withColumn("end", F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("nth", F.row_number().over(line))
              .withColumn("group_end", F.max("end").over(copies))
              .withColumn("group_size", F.sum("size").over(copies))
              .join(F.broadcast(starts), "range"))
    middle = F.col("bytes_before") + F.when(F.col("whole"), F.col("group_end") - F.col("group_size") / 2) \
        .otherwise(F.col("end") - F.col("size") / 2)
    placed = kept(placed.select(
        "doc_id", "size", "text_crc32", (F.col("rows_before") + F.col("nth")).alias("place"),
        F.least(F.lit(shards - 1), F.floor(middle * shards / F.lit(float(total)))).cast("int").alias("shard")), "places")
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first_place"))
    return placed.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first_place")).alias("slot"))
