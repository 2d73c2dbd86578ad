"""Exact duplicates by a tree merge of digest runs.

Every task first reduces its own rows to a run: one entry per distinct text,
with its digest, the identifier to keep and the number of copies. The runs are
then merged in rounds. In each round, groups of ``fan_in`` runs that agree on
the part of the digest settled so far exchange entries: each of them takes over
the share of digests that the next digest digits assign to it. After the last
round every digest lives in exactly one run, fully merged. No step moves more
than one entry per distinct text and run, so a text with any number of copies
is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evlens.llm.staging import kept

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, UPPER, LOWER)


def merge_runs(entries: DataFrame, fan_in: int = 16, rounds: int = 2) -> DataFrame:
    """Merge (digest, size, keep_id, group_size) entries into one per digest.

    ``fan_in ** rounds`` runs take part. An entry is merged with another only if
    both the 256-bit digest and the text's length agree.
    """
    slots = fan_in ** rounds
    # the run that a task's entries start in, and the one in which a digest ends up
    runs = entries.withColumn("run", F.spark_partition_id() % slots)
    settled = F.pmod(F.xxhash64("digest"), F.lit(slots))
    for level in range(1, rounds + 1):
        step = fan_in ** level
        target = F.col("run") - F.col("run") % step + settled % step
        runs = (runs.groupBy(target.alias("run"), "digest", "size")
                .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
    return runs.select("digest", "size", "keep_id", "group_size")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are equal but for the case of A-Z.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the largest
    identifier of the group), ``group_size`` (rows), ``kept`` and
    ``text_sha256`` (hex digest of the normalised text). A null text counts as
    empty, so null and empty texts form one group. Rows repeated with the same
    identifier are counted each and share their fate. A row without identifier
    is kept only if no row of its group has one. Other columns are not read;
    an empty table gives an empty result.
    """
    text = ascii_lower(F.coalesce(F.col(text_col), F.lit("")))
    digests = kept(docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
                   .select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"),
                           F.octet_length("text").alias("size")), "digests")
    groups = merge_runs(digests.select("digest", "size", F.col("doc_id").alias("keep_id"),
                                       F.lit(1).cast("long").alias("group_size")))
    return digests.join(groups, ["digest", "size"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
