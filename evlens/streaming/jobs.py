"""Structured Streaming jobs over arriving reports and upload lines.

Each job reads a folder of Parquet files as a stream (new files are new
arrivals), processes every micro-batch in ``foreachBatch`` and commits its
result as the batch-numbered version of a table (see
:mod:`evlens.streaming.ledger`). Offsets live in the stream checkpoint, so
a stopped job restarted on the same checkpoint resumes after the last batch
and never applies a batch twice.

A batch only appends what it adds: its sums, its valid reports or its winning
upload lines. These are put together when the table is read, so the result
doesn't depend on how the arrivals were split into batches.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evlens.operators import clean, uploads
from evlens.session import job_folder
from evlens.sources import tables
from evlens.sources.store import BatchTable, VersionedTable
from evlens.streaming.ledger import IdLedger, committed_batches

EV = "electric_vehicles_sold"
#: Most files that the jobs take in at once, so that a first run over a long history stays bounded.
FILES_PER_BATCH = 256


def read_stream(spark: SparkSession, folder: str, schema, file_glob: str | None = None,
                files_per_batch: int | None = None) -> DataFrame:
    """A stream over the Parquet files of ``folder`` (optionally name-filtered)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(folder)


def table_stream(spark: SparkSession, root: str, name: str) -> tuple[str, str | None, str]:
    """Where to read the table ``name`` of ``root`` as a stream, and which input it is.

    Returns the folder, a file-name filter and a digest. A table stored as a
    folder of part files is read from that folder; for a single file, which
    can't be a stream's path, its parent is read with a filter. The digest
    changes when the input is replaced, but not when files are added to it.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(tables.table_path(root, name))
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    status = files.getFileStatus(path)
    parts = [p for p in files.listStatus(path) if p.getPath().getName()[0] not in "._"] or [status]
    first = min((p.getModificationTime(), p.getPath().getName(), p.getLen()) for p in parts)
    digest = hashlib.sha1(repr((str(path), first)).encode()).hexdigest()[:12]
    return (str(path), None, digest) if status.isDirectory() else (root, f"{name}.parquet", digest)


def run_to_end(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now through ``handler`` and stop."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


# ------------------------------------------------- monthly category totals

class MonthlyCategoryTotals:
    """Running EV totals per month, category and maker from maker reports.

    Each batch stores its sums per (date, category, maker key), so the distinct
    maker count per month and category stays exact; ``read`` rolls them up to one
    row per month and category.
    """

    def __init__(self, spark: SparkSession, root: str, calendar: DataFrame):
        self.calendar = calendar
        self.table = VersionedTable(spark, f"{root}/maker_totals", schema=tables.CLEAN_MAKER_SCHEMA)
        self.totals = BatchTable(self.table, clean.added_up)
        self.ledger = IdLedger(spark, f"{root}/report_ids", "report_id", "reported_at")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id in committed_batches(self.table):
            return
        fresh = self.ledger.fresh(batch, batch_id)
        sums = clean.clean_maker_fact(clean.flag_maker_reports(fresh, self.calendar))
        self.ledger.record(fresh, batch_id)
        self.totals.commit(sums.select(*tables.CLEAN_MAKER_SCHEMA.fieldNames()), meta={"batch_id": batch_id},
                           version=batch_id)

    def read(self) -> DataFrame:
        return (clean.added_up(self.totals.read()).groupBy("date", "vehicle_category")
                .agg(F.sum(EV).cast("long").alias(EV),
                     F.sum("reports").cast("long").alias("reports"),
                     F.count(F.lit(1)).cast("long").alias("makers")))


def monthly_category_totals(spark: SparkSession, source: str, calendar: DataFrame,
                            state_root: str, checkpoint: str, file_glob: str | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """Run the totals stream over ``source`` to the end; return the totals."""
    sink = MonthlyCategoryTotals(spark, state_root, calendar)
    stream = read_stream(spark, source, tables.MAKER_REPORT_SCHEMA, file_glob, files_per_batch)
    run_to_end(stream, sink.process, checkpoint)
    return sink.read()


def stream_monthly_category_totals(spark: SparkSession, root: str) -> DataFrame:
    """Maker reports of ``root`` read as a stream into running monthly totals."""
    source, only, digest = table_stream(spark, root, "maker_sales")
    work = job_folder(spark, f"stream_monthly_category_totals/{digest}", fresh=False)
    return monthly_category_totals(spark, source, tables.calendar(spark, root),
                                   f"{work}/state", f"{work}/checkpoint", file_glob=only, files_per_batch=FILES_PER_BATCH)


# ---------------------------------------------------- on-time/late totals

class WatermarkedTotals:
    """Monthly totals that close a month three months after later months appear.

    For a report ``r`` the watermark ``W`` is the latest sales month among
    valid reports that arrived strictly before ``r``. The history needed for
    that is tiny: for every sales month, the earliest arrival of a valid
    report for it (at most one row per calendar month). ``W`` is then the
    largest month whose earliest arrival precedes ``r``; it is looked up
    with a broadcast hash join (see :func:`watermark_intervals`).

    Batches store their valid reports. These are told apart when read, so a
    batch that brings earlier arrivals revises what came before it.
    """

    def __init__(self, spark: SparkSession, root: str, calendar: DataFrame, close_months: int = 3):
        self.calendar = calendar
        self.close_months = close_months
        self.reports = VersionedTable(
            spark, f"{root}/valid_reports",
            schema=f"report_id long, date date, vehicle_category string, {EV} long, reported_at timestamp")
        self.late = VersionedTable(spark, f"{root}/late_reports")
        self.ledger = IdLedger(spark, f"{root}/report_ids", "report_id", "reported_at")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id in committed_batches(self.reports):
            return
        fresh = self.ledger.fresh(batch, batch_id)
        valid = clean.flag_maker_reports(fresh, self.calendar).where(F.col("reason").isNull())
        self.ledger.record(fresh, batch_id)
        self.reports.commit(valid.select("report_id", "date", "vehicle_category", EV, "reported_at"),
                            meta={"batch_id": batch_id}, version=batch_id)

    def classified(self) -> DataFrame:
        """All valid reports with their ``watermark_month`` and whether they missed it."""
        valid = self.reports.read_all()
        seen = valid.groupBy("date").agg(F.min("reported_at").alias("first_arrival"))
        intervals = watermark_intervals(seen, valid.agg(F.max("reported_at")).scalar())
        arrival = F.col("reported_at")
        inside = ((F.col("_arrival_month") == F.col("_bin")) & (arrival > F.col("_lo"))
                  & (F.col("_hi").isNull() | (arrival <= F.col("_hi"))))
        closed = F.col("date") < F.add_months(F.col("_mark"), -self.close_months)
        return (valid.withColumn("_arrival_month", _month_of(arrival))
                .join(F.broadcast(intervals), inside, "left")
                .select(*valid.columns, F.col("_mark").alias("watermark_month"),
                        F.coalesce(closed, F.lit(False)).alias("is_late")))

    def read(self) -> DataFrame:
        late = F.col("is_late")
        return self.classified().groupBy("date", "vehicle_category").agg(
            F.sum(F.when(~late, F.col(EV)).otherwise(0)).cast("long").alias("on_time_sales"),
            F.sum((~late).cast("long")).alias("on_time_reports"),
            F.sum(F.when(late, F.col(EV)).otherwise(0)).cast("long").alias("late_sales"),
            F.sum(late.cast("long")).alias("late_reports"))

    def late_reports(self) -> DataFrame:
        """The side table: every late report with the watermark it missed.

        It is written anew when batches have come in since it was last written.
        """
        batches, last = len(self.reports.commits()), self.late.latest()
        if last is None or last["meta"]["batches"] != batches:
            self.late.commit(self.classified().where("is_late").drop("is_late"), meta={"batches": batches})
        return self.late.read()


def _month_of(ts) -> Column:
    return F.trunc(ts.cast("date"), "month")


def watermark_intervals(first_seen: DataFrame, latest: Column) -> DataFrame:
    """Arrival-time intervals on which the watermark is constant, per arrival month.

    ``first_seen`` holds, per sales month, the earliest arrival of a valid
    report. Sorted by that arrival, the running maximum of the sales month is
    the watermark from just after each arrival up to and including the next
    one (``_lo`` exclusive, ``_hi`` inclusive, open-ended for the last, which
    is cut at ``latest``). Each interval is listed under every arrival month
    it touches (``_bin``), so a report finds its interval by an equality join
    on its arrival month plus a range check, instead of scanning the whole
    history per row. The table has at most one row per calendar month plus
    one per month of the arrival span, so it is safe to broadcast; the
    unpartitioned window runs over that bounded list only.
    """
    steps = (first_seen.where(F.col("first_arrival").isNotNull())
             .groupBy("first_arrival").agg(F.max("date").alias("_d")))
    order = Window.orderBy("first_arrival")
    steps = (steps
             .withColumn("_mark", F.max("_d").over(
                 order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
             .withColumn("_hi", F.lead("first_arrival").over(order)))
    start = _month_of(F.col("first_arrival"))
    stop = _month_of(F.coalesce(F.col("_hi"), latest))
    months = F.sequence(start, F.greatest(start, stop), F.expr("INTERVAL 1 MONTH"))
    return steps.select(F.explode(months).alias("_bin"), F.col("first_arrival").alias("_lo"),
                        "_hi", "_mark")


def watermarked_totals(spark: SparkSession, source: str, calendar: DataFrame, state_root: str,
                       checkpoint: str, file_glob: str | None = None,
                       files_per_batch: int | None = None, close_months: int = 3) -> DataFrame:
    sink = WatermarkedTotals(spark, state_root, calendar, close_months)
    stream = read_stream(spark, source, tables.MAKER_REPORT_SCHEMA, file_glob, files_per_batch)
    run_to_end(stream, sink.process, checkpoint)
    sink.late_reports()
    return sink.read()


def stream_watermarked_totals(spark: SparkSession, root: str) -> DataFrame:
    """Maker reports of ``root`` as a stream, split into on-time and late totals."""
    source, only, digest = table_stream(spark, root, "maker_sales")
    work = job_folder(spark, f"stream_watermarked_totals/{digest}", fresh=False)
    return watermarked_totals(spark, source, tables.calendar(spark, root), f"{work}/state",
                              f"{work}/checkpoint", file_glob=only, files_per_batch=FILES_PER_BATCH)


# ---------------------------------------------------------- state uploads

class StateUploadMerge:
    """Merge streamed upload lines into the stored state figures.

    Each batch sets aside its rejected lines and stores its winning line per key.
    ``merge`` picks the winner among all batches and puts it into the figures of
    ``stored``, so the result doesn't depend on how lines were split into batches. It is kept in
    ``merged``, or in ``stored`` itself if that isn't given.
    """

    def __init__(self, spark: SparkSession, root: str, stored: VersionedTable, calendar: DataFrame,
                 prices: DataFrame, merged: VersionedTable | None = None):
        self.calendar = calendar
        self.prices = prices
        self.stored = stored
        self.merged = merged or stored
        self.quarantine = VersionedTable(spark, f"{root}/quarantine")
        self.winners = VersionedTable(
            spark, f"{root}/winning_lines",
            schema="date date, vehicle_category string, state string, upload_id long, "
                   f"{EV} long, total_vehicles_sold long, uploaded_at timestamp, file_name string, line_no int")
        self.best = BatchTable(self.winners, uploads.winning_lines)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id in committed_batches(self.winners):
            return
        flagged = uploads.flag_upload_lines(batch, self.calendar, self.prices)
        self.quarantine.commit(uploads.rejected_lines(flagged), meta={"batch_id": batch_id}, version=batch_id)
        self.best.commit(uploads.winning_lines(uploads.parsed_lines(flagged)), meta={"batch_id": batch_id},
                         version=batch_id)

    def merge(self) -> DataFrame:
        """The figures with all uploads in them; commits them unless the last version has them."""
        mark = [self.winners.root, len(self.winners.commits())]
        if self.merged is not self.stored:
            mark.append(self.stored.latest()["version"])
        columns = tables.CLEAN_STATE_SCHEMA.fieldNames()
        last = self.merged.latest()
        if last is None or last["meta"].get("merged_uploads") != mark:
            rows = uploads.merge_uploads(self.stored.read(), uploads.winning_lines(self.best.read()))
            self.merged.commit(rows.select(*columns).hint("rebalance", "date"), meta={"merged_uploads": mark})
        return self.merged.read().select(*columns)


def state_upload_stream(spark: SparkSession, source: str, stored: VersionedTable, calendar: DataFrame,
                        prices: DataFrame, state_root: str, checkpoint: str,
                        file_glob: str | None = None, files_per_batch: int | None = None,
                        merged: VersionedTable | None = None) -> DataFrame:
    """Run the upload stream over ``source`` to the end; return the merged table."""
    sink = StateUploadMerge(spark, state_root, stored, calendar, prices, merged)
    stream = read_stream(spark, source, tables.UPLOAD_LINE_SCHEMA, file_glob, files_per_batch)
    run_to_end(stream, sink.process, checkpoint)
    return sink.merge()


def stream_state_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Upload lines of ``root`` streamed into the merged state table.

    The reported figures are loaded first if state reports have arrived since the last load.
    """
    from evlens.plans import loads
    source, only, digest = table_stream(spark, root, "state_upload")
    work = job_folder(spark, f"stream_state_uploads/{digest}", fresh=False)
    return state_upload_stream(spark, source, loads.stored_state_fact(spark, root), tables.calendar(spark, root),
                               tables.prices(spark, root), f"{work}/state", f"{work}/checkpoint", file_glob=only,
                               files_per_batch=FILES_PER_BATCH, merged=loads.merged_state_fact(spark, root))
