"""Load, upload, audit and storage jobs.

Jobs that persist results write below the session's shared checkpoint
folder (``spark.checkpoint.dir``), in a warehouse folder specific to the
input folder, through the versioned store (atomic replace, commit log).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evlens.functions.metrics import scaled_label
from evlens.operators import clean, quality, revisions, sketches, uploads
from evlens.operators.dashboard import dashboard_cube
from evlens.operators.incremental import IncrementalMakerTable
from evlens.plans.analysis import state_sales_projection_frame
from evlens.plans.inputs import maker_fact, state_fact
from evlens.plans.warehouse import table, warehouse
from evlens.session import job_folder
from evlens.sources import tables
from evlens.sources.calendar import calendar_differences, fiscal_calendar
from evlens.sources.catalog import replace_named_table
from evlens.sources.csv_io import read_sales_csv, write_sales_csv
from evlens.sources.store import VersionedTable, save_result
from evlens.streaming.jobs import table_stream

MAKER_COLUMNS = tables.CLEAN_MAKER_SCHEMA.fieldNames()
STATE_COLUMNS = tables.CLEAN_STATE_SCHEMA.fieldNames()


def _table(spark: SparkSession, root: str, name: str, schema=None, partition_by=None):
    return table(spark, root, name, schema, partition_by)


# ------------------------------------------------------------------ loads

def load_maker_reports(spark: SparkSession, root: str) -> DataFrame:
    """Validate maker reports, write the quarantine and the clean fact by month."""
    flagged = clean.flag_maker_reports(tables.maker_reports(spark, root),
                                       tables.calendar(spark, root))
    _table(spark, root, "maker_quarantine").commit(clean.rejected(flagged))
    fact = clean.clean_maker_fact(flagged).select(*MAKER_COLUMNS)
    store = _table(spark, root, "clean_maker_fact", tables.CLEAN_MAKER_SCHEMA, ["date"])
    version = store.commit(fact.hint("rebalance", "date"))
    return store.read(version).select(*MAKER_COLUMNS)


def load_state_reports(spark: SparkSession, root: str) -> DataFrame:
    """Validate state reports, write the quarantine and the clean fact by month."""
    flagged = clean.flag_state_reports(tables.state_reports(spark, root),
                                       tables.calendar(spark, root))
    _table(spark, root, "state_quarantine").commit(clean.rejected(flagged))
    fact = clean.clean_state_fact(flagged).select(*STATE_COLUMNS)
    store = _table(spark, root, "clean_state_fact", tables.CLEAN_STATE_SCHEMA, ["date"])
    version = store.commit(fact.hint("rebalance", "date"), meta={"input": _state_input(spark, root)})
    return store.read(version).select(*STATE_COLUMNS)


def _state_input(spark: SparkSession, root: str) -> str:
    return tables.table_digest(spark, root, "state_sales", "dim_month")


def incremental_maker_load(spark: SparkSession, root: str, reports_per_run: int = 100_000_000,
                           store_root: str | None = None) -> DataFrame:
    """Catch up the clean maker fact with the reports that arrived since the last call.

    They are loaded in order of arrival, about ``reports_per_run`` at a time, each
    time as a committed run. A call after a stop goes on from the last commit; on
    a table that is up to date it loads nothing. By default the table is kept for
    the input folder, and started anew when the input is replaced.
    """
    raw = tables.maker_reports(spark, root)
    calendar = tables.calendar(spark, root)
    _, _, digest = table_stream(spark, root, "maker_sales")
    store = IncrementalMakerTable(spark, store_root or job_folder(spark, f"incremental_maker/{digest}", fresh=False))
    mark = store.high_water_mark()
    waiting = raw if mark is None else raw.where(F.col("reported_at") > F.lit(mark).cast("timestamp"))
    runs = -(-waiting.count() // reports_per_run)
    if runs > 1:
        cuts = F.percentile_approx("reported_at", [i / runs for i in range(1, runs)], 100 * runs)
        texts = F.transform(cuts, lambda cut: F.date_format(cut, "yyyy-MM-dd HH:mm:ss.SSSSSS"))
        for upper in sorted(set(waiting.agg(texts).first()[0] or [])):
            store.load(raw, calendar, upper=upper)
    store.load(raw, calendar)
    return store.read().select(*MAKER_COLUMNS)


def build_fiscal_calendar(spark: SparkSession, root: str, first: str = "2005-04-01",
                          last: str = "2025-03-01", start_month: int = 4) -> DataFrame:
    """Generate the fiscal calendar and fail if it differs from ``dim_month``."""
    generated = fiscal_calendar(spark, first, last, start_month)
    diff = calendar_differences(generated, tables.calendar(spark, root))
    if not diff.isEmpty():
        sample = diff.limit(5).collect()
        raise ValueError(f"generated calendar differs from dim_month, e.g. {sample}")
    return generated


def csv_round_trip(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Export the clean maker fact as dated CSV files and read them back typed."""
    path = folder or job_folder(spark, "csv_export")
    fact = maker_fact(spark, root, with_calendar=False).select(
        "date", "vehicle_category", "maker", "electric_vehicles_sold")
    write_sales_csv(fact, path)
    return read_sales_csv(spark, path)


# ------------------------------------------------------------- projection

def state_sales_projection(spark: SparkSession, root: str, start: int = 2022,
                           end: int = 2024, target: int = 2030, k: int = 10) -> DataFrame:
    """Project the top-penetration states and write the projection table."""
    rows = state_sales_projection_frame(spark, root, start, end, target, k)
    store = _table(spark, root, "state_projection", rows.schema)
    version = store.commit(rows.coalesce(1))
    return store.read(version).select(*rows.columns)


def projection_report(spark: SparkSession, root: str) -> DataFrame:
    """Present the saved projection in thousands and millions as labelled text."""
    store = _table(spark, root, "state_projection")
    projection = (store.read() if store.exists() else state_sales_projection(spark, root))
    return projection.select(
        "state", "penetration_rate", "cagr_percent",
        scaled_label("current_sales", 1000, " K").alias("current_sales_k"),
        scaled_label("projected_sales", 1000000, " M").alias("projected_sales_m"))


def save_and_reload_projection(spark: SparkSession, root: str,
                               name: str = "state_projection") -> DataFrame:
    """Save the projection as a named table, replacing it whole, and read it back."""
    rows = state_sales_projection_frame(spark, root)
    return replace_named_table(spark, name, rows.coalesce(1),
                               f"{warehouse(spark, root)}/named/{name}")


# ---------------------------------------------------------------- uploads

def _flagged_uploads(spark: SparkSession, root: str) -> DataFrame:
    return uploads.flag_upload_lines(tables.upload_lines(spark, root),
                                     tables.calendar(spark, root), tables.prices(spark, root))


def parse_state_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Parse uploaded lines, write the parsed table and the line quarantine."""
    flagged = _flagged_uploads(spark, root)
    _table(spark, root, "upload_quarantine").commit(uploads.rejected_lines(flagged))
    parsed = uploads.parsed_lines(flagged)
    store = _table(spark, root, "parsed_uploads", parsed.schema)
    version = store.commit(parsed)
    return store.read(version).select(*uploads.PARSED_COLUMNS)


def stored_state_fact(spark: SparkSession, root: str) -> VersionedTable:
    """The stored clean state table; loaded anew when reports have arrived since its last load."""
    store = _table(spark, root, "clean_state_fact", tables.CLEAN_STATE_SCHEMA, ["date"])
    last = store.latest()
    if last is None or last["meta"].get("input") != _state_input(spark, root):
        load_state_reports(spark, root)
    return store


def merged_state_fact(spark: SparkSession, root: str) -> VersionedTable:
    """The stored state table with uploads merged in.

    It is kept apart from the clean state fact, which holds what was reported: analyses of
    reports aren't changed by uploads, and a merge always starts from the reports.
    """
    return _table(spark, root, "merged_state_fact", tables.CLEAN_STATE_SCHEMA, ["date"])


def upsert_state_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Merge the winning upload per key into the state figures and store the merged table.

    It starts from the clean state fact, so that reports which came in since the last merge are
    in it, and a rerun gives the same table. Nothing is written if neither reports nor
    uploads have changed.
    """
    merged = merged_state_fact(spark, root)
    mark = tables.table_digest(spark, root, "state_sales", "state_upload", "dim_month", "unit_prices")
    last = merged.latest()
    if last is None or last["meta"].get("input") != mark:
        stored = stored_state_fact(spark, root).read().select(*STATE_COLUMNS)
        winners = uploads.winning_lines(parse_state_uploads(spark, root))
        rows = uploads.merge_uploads(stored, winners).select(*STATE_COLUMNS)
        merged.commit(rows.hint("rebalance", "date"), meta={"input": mark})
    return merged.read().select(*STATE_COLUMNS)


def publish_dashboard_cube(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's measures for every period, category and state, from reports and uploads.

    The cube is stored as a table, which each run replaces whole.
    """
    fact = clean.attach_calendar(upsert_state_uploads(spark, root), tables.calendar(spark, root))
    return save_result(dashboard_cube(fact, tables.prices(spark, root)), f"{warehouse(spark, root)}/dashboard_cube")


def revised_state_figures(spark: SparkSession, root: str, published: datetime = datetime(2024, 6, 30),
                          last_year: int = 2024) -> DataFrame:
    """Yearly state figures that differ from those published, because reports or uploads came later."""
    calendar = tables.calendar(spark, root)
    valid = clean.flag_state_reports(tables.state_reports(spark, root), calendar).where("reason IS NULL")
    figures = revisions.figures_at(valid, uploads.parsed_lines(_flagged_uploads(spark, root)), published)
    return revisions.revised_figures(figures, calendar, last_year)


def superseded_upload_lines(spark: SparkSession, root: str) -> DataFrame:
    """Parsed upload lines that lost to a later line of the same key."""
    parsed = parse_state_uploads(spark, root)
    return uploads.superseded(parsed, uploads.winning_lines(parsed))


def upload_changes_vs_reports(spark: SparkSession, root: str) -> DataFrame:
    """Where winning uploads change the counts held in the clean state fact."""
    winners = uploads.winning_lines(uploads.parsed_lines(_flagged_uploads(spark, root)))
    return uploads.changes_against(state_fact(spark, root, with_calendar=False), winners)


def upload_file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Per uploaded file: lines, parsed, rejected and month mismatches."""
    return uploads.file_manifest(_flagged_uploads(spark, root))


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected records per table and reason."""
    cal = tables.calendar(spark, root)
    quarantines = {
        "maker_sales": clean.rejected(clean.flag_maker_reports(tables.maker_reports(spark, root),
                                                               cal)),
        "state_sales": clean.rejected(clean.flag_state_reports(tables.state_reports(spark, root),
                                                               cal)),
        "state_upload": uploads.rejected_lines(_flagged_uploads(spark, root)),
    }
    ids = {"maker_sales": "report_id", "state_sales": "report_id", "state_upload": "upload_id"}
    return quality.rejection_counts(quarantines, ids)


# ----------------------------------------------------------------- audits

def audit_orphan_dates(spark: SparkSession, root: str) -> DataFrame:
    """Raw fact dates missing from the calendar, with row counts."""
    return quality.orphan_dates({"maker_sales": tables.maker_reports(spark, root),
                                 "state_sales": tables.state_reports(spark, root)},
                                tables.calendar(spark, root))


def audit_orphan_category_months(spark: SparkSession, root: str) -> DataFrame:
    """(month, category) pairs of the clean state fact absent from the maker fact."""
    child = state_fact(spark, root, with_calendar=False)
    parent = maker_fact(spark, root, with_calendar=False)
    return quality.orphan_keys(child, parent, ["date", "vehicle_category"])


def unmatched_categories(spark: SparkSession, root: str) -> DataFrame:
    """State-report categories never used by maker reports (SQL NOT IN)."""
    return quality.unmatched_values(spark, tables.state_reports(spark, root),
                                    tables.maker_reports(spark, root), "vehicle_category")


def column_conformance(spark: SparkSession, root: str) -> DataFrame:
    """Type, longest value and NULL rows of vehicle_category per raw table, as its files have it."""
    return quality.column_conformance({name: tables.stored_table(spark, root, name) for name in (
        "maker_sales", "state_sales", "state_upload")}, "vehicle_category")


def key_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile (date, vehicle_category, maker) as a key of raw maker reports."""
    return quality.key_profile(tables.maker_reports(spark, root),
                               ["date", "vehicle_category", "maker"])


def report_copy_audit(spark: SparkSession, root: str) -> DataFrame:
    """Repeated deliveries and conflicting copies per raw table."""
    parts = [quality.copy_audit("maker_sales", tables.maker_reports(spark, root), "report_id"),
             quality.copy_audit("state_sales", tables.state_reports(spark, root), "report_id"),
             quality.copy_audit("state_upload", tables.upload_lines(spark, root), "upload_id")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def maker_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Raw maker spellings that collapse into one normalised key."""
    reports = clean.distinct_reports(tables.maker_reports(spark, root))
    return quality.name_variants(reports.where(F.col("maker").isNotNull()), "maker")


def report_latency(spark: SparkSession, root: str) -> DataFrame:
    """How late reports arrive after their sales month."""
    return quality.report_latency({
        "maker_sales": clean.distinct_reports(tables.maker_reports(spark, root)),
        "state_sales": clean.distinct_reports(tables.state_reports(spark, root))})


def approx_report_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Quantiles of EV units per valid maker report by category (KLL sketch)."""
    flagged = clean.flag_maker_reports(tables.maker_reports(spark, root),
                                       tables.calendar(spark, root))
    valid = clean.distinct_reports(flagged.where(F.col("reason").isNull()))
    return sketches.approx_quantiles(valid, ["vehicle_category"], "electric_vehicles_sold")
