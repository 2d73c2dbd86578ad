"""Exactly-once helpers for ``foreachBatch`` sinks.

Structured Streaming replays a micro-batch with the same id and the same
rows after a failure. The sinks here make that harmless:

* results are committed as versions of a :class:`VersionedTable` whose
  version number *is* the batch id, so a replay rewrites the same folder and
  a batch already in the commit log is skipped;
* an :class:`IdLedger` remembers which record ids earlier batches consumed,
  so a copy of a record that arrives in a later batch is counted once.

The ledger stores ids partitioned by arrival month. Copies of a record are
identical, arrival time included, so a batch only has to look at the months
it contains: the lookup reads a few partitions, never the whole history, and
needs no watermark (which would silently drop late rows).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evlens.sources.store import VersionedTable


class IdLedger:
    """Record ids consumed by committed batches, partitioned by arrival month."""

    def __init__(self, spark: SparkSession, root: str, id_col: str, time_col: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.id_col = id_col
        self.time_col = time_col
        self.schema = T.StructType([
            T.StructField(id_col, T.LongType()),
            T.StructField("batch_id", T.LongType()),
            T.StructField("arrival_month", T.DateType()),
        ])

    def _seen(self, months: DataFrame, batch_id: int) -> DataFrame | None:
        try:
            ids = self.spark.read.schema(self.schema).parquet(self.root)
        except AnalysisException:
            return None
        return (ids.join(F.broadcast(months), "arrival_month", "left_semi")
                .where(F.col("batch_id") < F.lit(batch_id))
                .select(self.id_col).distinct())

    def fresh(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Rows of ``batch`` whose id no earlier batch consumed, one per id
        (copies of a record are identical rows, so ``distinct`` keeps one).

        The months present in a batch are bounded by its time span, so the
        broadcast month list stays small.
        """
        month = F.trunc(F.col(self.time_col), "month")
        distinct = batch.distinct().withColumn("_arrival_month", month)
        months = distinct.select(F.col("_arrival_month").alias("arrival_month")).distinct()
        seen = self._seen(months, batch_id)
        if seen is not None:
            distinct = distinct.join(seen, self.id_col, "left_anti")
        return distinct.drop("_arrival_month")

    def record(self, rows: DataFrame, batch_id: int) -> None:
        """Append the ids of the rows a batch consumed (a replay appends again;
        entries of the current batch are ignored by later lookups of it).

        The rows are rebalanced by month: adaptive execution gives each
        writing task about the advisory partition size, splitting a month
        that holds most of the batch over several tasks and packing quiet
        months together, so files are neither huge nor tiny."""
        (rows.select(F.col(self.id_col).cast("long").alias(self.id_col),
                     F.lit(batch_id).cast("long").alias("batch_id"),
                     F.trunc(F.col(self.time_col), "month").alias("arrival_month"))
         .hint("rebalance", "arrival_month")
         .write.mode("append").partitionBy("arrival_month").parquet(self.root))


def committed_batches(table: VersionedTable) -> set[int]:
    return {c["meta"].get("batch_id") for c in table.commits() if "batch_id" in c["meta"]}
