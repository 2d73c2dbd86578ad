"""Incremental loading of maker reports by arrival time.

Each run takes the reports that arrived after the stored high-water mark
(optionally up to an upper bound, to catch up in bounded slices), applies the
same validation as the full load and adds the run's per-key sums as one
*increment* of the table. A run commits atomically: its increment and the
ids it loaded are written to a run folder first, and only then is the run
recorded, with its new high-water mark, in the table's commit log
(``evlens.sources.store``). A run that stops before that record leaves an
unlisted folder that the next run overwrites, so a restart resumes from the
last commit without loss or double counting.

The table's content is the sum of its committed increments by key, which is
exactly the full load over all reports seen so far: sums and report counts
add, and the latest arrival time is a max. Reports whose id was loaded by an
earlier run are dropped with an anti join against the stored ids; those are
partitioned by arrival year, and a run only reads the years from its
high-water mark on, so the check does not grow with the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evlens.operators.clean import added_up, clean_maker_fact, flag_maker_reports
from evlens.sources.store import BatchTable, VersionedTable
from evlens.sources.tables import CLEAN_MAKER_SCHEMA


def _stamp(value) -> str:
    """A timestamp as sortable text in the session's format."""
    text = str(value)
    return text if "." in text else f"{text}.000000"


class IncrementalMakerTable:
    """The clean maker fact maintained by arrival-time increments."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = VersionedTable(spark, f"{self.root}/increments", schema=CLEAN_MAKER_SCHEMA)
        self.increments = BatchTable(self.log, added_up)

    @property
    def _ids_root(self) -> str:
        return f"{self.root}/loaded_ids"

    def high_water_mark(self):
        last = self.log.latest()
        return None if last is None else last["meta"].get("high_water_mark")

    def runs(self) -> list[int]:
        return [c["version"] for c in self.log.commits()]

    def loaded_ids(self, since=None) -> DataFrame | None:
        """Ids loaded by committed runs, optionally only those that arrived in
        or after the year of ``since`` (the stored ids are partitioned by
        arrival year, so older years are never read)."""
        runs = self.runs()
        if not runs:
            return None
        ids = (self.spark.read.schema("report_id bigint, run long, arrival_year int")
               .parquet(self._ids_root)
               .where(F.col("run").isin(runs)))
        if since is not None:
            ids = ids.where(F.col("arrival_year") >= F.year(F.lit(since).cast("timestamp")))
        return ids.select("report_id")

    def load(self, raw: DataFrame, calendar: DataFrame, upper: str | None = None) -> int | None:
        """Load reports with ``high_water_mark < reported_at <= upper``.

        Returns the committed run number, or ``None`` when nothing arrived.
        """
        hwm = self.high_water_mark()
        batch = raw
        if hwm is not None:
            batch = batch.where(F.col("reported_at") > F.lit(hwm).cast("timestamp"))
        if upper is not None:
            # reports without an arrival time belong to the first run
            batch = batch.where(F.coalesce(F.col("reported_at") <= F.lit(upper).cast("timestamp"),
                                           F.lit(hwm is None)))
        seen = self.loaded_ids(since=hwm)
        if seen is not None:
            batch = batch.join(seen, "report_id", "left_anti")
        # The slice is read three times below (newest arrival, ids, sums);
        # caching it makes that one scan of the raw reports per run.
        batch = batch.persist()
        stamp = F.date_format(F.max("reported_at"), "yyyy-MM-dd HH:mm:ss.SSSSSS")
        newest = batch.agg(stamp.alias("m")).first()["m"]
        if newest is None:
            batch.unpersist()
            return None
        last = self.log.latest()
        run = 0 if last is None else last["version"] + 1
        flagged = flag_maker_reports(batch, calendar)
        # A catch-up run is often mostly one arrival year; rebalancing lets
        # adaptive execution split that year over several writers.
        (batch.select("report_id", F.lit(run).cast("long").alias("run"),
                      F.year("reported_at").alias("arrival_year"))
         .distinct().hint("rebalance", "arrival_year")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run", "arrival_year").parquet(self._ids_root))
        increment = clean_maker_fact(flagged).select(*CLEAN_MAKER_SCHEMA.fieldNames())
        # the latest arrival loaded, not the bound asked for: later reports are still to come
        self.increments.commit(increment, meta={"high_water_mark": newest}, version=run)
        batch.unpersist()
        return run

    def read(self) -> DataFrame:
        """The current table: committed increments summed by key."""
        return added_up(self.increments.read())
