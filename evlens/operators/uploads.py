"""State uploads: parse raw CSV lines, pick the latest line per key, merge.

Uploaded lines restate monthly state figures. A key (month, category, state)
can be uploaded many times; the *winner* is the line with the latest
``uploaded_at``, then the larger ``file_name``, then the larger ``line_no``.
Choosing it is ``max(struct(order..., payload...))`` per key: an ordinary
aggregation with a map-side partial step, so a key uploaded a million times
is reduced before the shuffle and the choice is the same whatever order or
batch split the lines arrive in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evlens.functions.keys import name_key
from evlens.functions.parse import parse_count, parse_month_date, strip_space
from evlens.operators.clean import distinct_reports

KEYS = ["date", "vehicle_category", "state"]
PARSED_COLUMNS = ["upload_id", "file_name", "line_no", "date", "state", "vehicle_category",
                  "electric_vehicles_sold", "total_vehicles_sold", "uploaded_at"]


def flag_upload_lines(lines: DataFrame, calendar: DataFrame, prices: DataFrame) -> DataFrame:
    """Distinct upload lines with typed fields and a rejection ``reason``.

    Reasons, first failing rule wins: ``date`` (malformed, not day 01, or not
    a calendar month), ``category`` (not a priced category, ignoring case and
    surrounding space), ``state_or_maker`` (empty state), ``count`` (not a
    plain non-negative integer), ``ev_above_total``. The calendar and price
    tables are tiny and broadcast by size.
    """
    distinct = distinct_reports(lines, "upload_id")
    typed = distinct.select(
        "upload_id", "file_name", "line_no", "uploaded_at",
        F.col("date").alias("raw_date"),
        F.col("vehicle_category").alias("raw_category"),
        F.col("state").alias("raw_state"),
        F.col("electric_vehicles_sold").alias("raw_ev"),
        F.col("total_vehicles_sold").alias("raw_total"),
        parse_month_date("date").alias("date"),
        F.lower(strip_space("vehicle_category")).alias("_cat_key"),
        name_key("state").alias("state"),
        parse_count("electric_vehicles_sold").alias("electric_vehicles_sold"),
        parse_count("total_vehicles_sold").alias("total_vehicles_sold"))
    cal = calendar.select("date", F.lit(True).alias("_in_calendar"))
    cats = prices.select(F.lower("vehicle_category").alias("_cat_key"), "vehicle_category")
    joined = typed.join(cal, "date", "left").join(cats, "_cat_key", "left")
    ev, total = F.col("electric_vehicles_sold"), F.col("total_vehicles_sold")
    reason = (F.when(F.col("_in_calendar").isNull(), "date")
              .when(F.col("vehicle_category").isNull(), "category")
              .when(F.col("state").isNull() | (F.col("state") == ""), "state_or_maker")
              .when(ev.isNull() | total.isNull(), "count")
              .when(ev > total, "ev_above_total"))
    return joined.withColumn("reason", reason).drop("_in_calendar", "_cat_key")


def parsed_lines(flagged: DataFrame) -> DataFrame:
    """Lines that parsed, with typed columns."""
    return flagged.where(F.col("reason").isNull()).select(*PARSED_COLUMNS)


def rejected_lines(flagged: DataFrame) -> DataFrame:
    """The quarantine: rejected lines with the raw text and the reason."""
    return flagged.where(F.col("reason").isNotNull()).select(
        "upload_id", "file_name", "line_no", "uploaded_at", "reason",
        F.col("raw_date").alias("date"), F.col("raw_state").alias("state"),
        F.col("raw_category").alias("vehicle_category"),
        F.col("raw_ev").alias("electric_vehicles_sold"),
        F.col("raw_total").alias("total_vehicles_sold"))


def winning_lines(parsed: DataFrame) -> DataFrame:
    """One row per key: the winning line's id, counts and ordering fields."""
    best = F.max(F.struct("uploaded_at", "file_name", "line_no", "upload_id",
                          "electric_vehicles_sold", "total_vehicles_sold")).alias("_w")
    return (parsed.groupBy(*KEYS).agg(best)
            .select(*KEYS,
                    F.col("_w.upload_id").alias("upload_id"),
                    F.col("_w.electric_vehicles_sold").alias("electric_vehicles_sold"),
                    F.col("_w.total_vehicles_sold").alias("total_vehicles_sold"),
                    F.col("_w.uploaded_at").alias("uploaded_at"),
                    F.col("_w.file_name").alias("file_name"),
                    F.col("_w.line_no").alias("line_no")))


def merge_uploads(stored: DataFrame, winners: DataFrame) -> DataFrame:
    """Replace stored counts by the winning upload of each key; insert new keys.

    Keys without uploads keep their row; an uploaded key gets the winner's
    counts, ``reports = 1`` and ``last_reported_at = uploaded_at``. Applying
    the same uploads again gives the same table.
    """
    w = winners.select(*KEYS,
                       F.col("electric_vehicles_sold").alias("_w_ev"),
                       F.col("total_vehicles_sold").alias("_w_total"),
                       F.col("uploaded_at").alias("_w_at"),
                       F.lit(True).alias("_won"))
    j = stored.join(w, KEYS, "full")
    won = F.col("_won").isNotNull()
    return j.select(
        *KEYS,
        F.when(won, F.col("_w_ev")).otherwise(F.col("electric_vehicles_sold"))
        .alias("electric_vehicles_sold"),
        F.when(won, F.col("_w_total")).otherwise(F.col("total_vehicles_sold"))
        .alias("total_vehicles_sold"),
        F.when(won, F.lit(1).cast("long")).otherwise(F.col("reports")).alias("reports"),
        F.when(won, F.col("_w_at")).otherwise(F.col("last_reported_at"))
        .alias("last_reported_at"))


def superseded(parsed: DataFrame, winners: DataFrame) -> DataFrame:
    """Parsed lines that lost to the winner of their key, with the winner's id.

    ``counts_differ`` is true when the line's pair of counts differs from the
    winner's. A hot key is handled by adaptive skew-join splitting.
    """
    w = winners.select(*KEYS, F.col("upload_id").alias("winner_upload_id"),
                       F.col("electric_vehicles_sold").alias("_w_ev"),
                       F.col("total_vehicles_sold").alias("_w_total"))
    j = parsed.join(w, KEYS).where(F.col("upload_id") != F.col("winner_upload_id"))
    differ = ((F.col("electric_vehicles_sold") != F.col("_w_ev"))
              | (F.col("total_vehicles_sold") != F.col("_w_total")))
    return j.select("upload_id", *KEYS, "electric_vehicles_sold", "total_vehicles_sold",
                    "winner_upload_id", differ.alias("counts_differ"))


def changes_against(stored: DataFrame, winners: DataFrame) -> DataFrame:
    """Per uploaded key: insert, update or same, with old and new counts."""
    s = stored.select(*KEYS, F.col("electric_vehicles_sold").alias("old_ev"),
                      F.col("total_vehicles_sold").alias("old_total"))
    j = winners.join(s, KEYS, "left")
    new_ev, new_total = F.col("electric_vehicles_sold"), F.col("total_vehicles_sold")
    action = (F.when(F.col("old_ev").isNull() & F.col("old_total").isNull(), "insert")
              .when(~F.col("old_ev").eqNullSafe(new_ev) | ~F.col("old_total").eqNullSafe(new_total),
                    "update")
              .otherwise("same"))
    return j.select(*KEYS, action.alias("action"), "old_ev", "old_total",
                    new_ev.alias("new_ev"), new_total.alias("new_total"),
                    (new_ev - F.col("old_ev")).alias("ev_change"))


def file_manifest(flagged: DataFrame) -> DataFrame:
    """Per uploaded file: line counts, parse outcome and month mismatches.

    The folder month comes from the path (``.../2023/07/name.csv``).
    """
    pattern = r"([0-9]{4})/([0-9]{2})/[^/]*$"
    year = F.regexp_extract("file_name", pattern, 1).try_cast("int")
    month = F.regexp_extract("file_name", pattern, 2).try_cast("int")
    valid = F.col("file_name").rlike(pattern) & month.between(1, 12) & (year >= 1)
    ok = F.col("reason").isNull()
    with_folder = flagged.withColumn(
        "folder_month", F.when(valid, F.make_date(year, month, F.lit(1))))
    return (with_folder.groupBy("file_name")
            .agg(F.first("folder_month").alias("folder_month"),
                 F.count(F.lit(1)).cast("long").alias("lines"),
                 F.sum(ok.cast("long")).alias("parsed_lines"),
                 F.sum((~ok).cast("long")).alias("rejected_lines"),
                 F.sum((ok & ~F.col("date").eqNullSafe(F.col("folder_month"))).cast("long"))
                 .alias("month_mismatches"),
                 F.min("uploaded_at").alias("first_uploaded_at"),
                 F.max("uploaded_at").alias("last_uploaded_at")))
