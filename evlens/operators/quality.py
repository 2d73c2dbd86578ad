"""Data-quality audits over raw and clean tables.

Audits return the violations as rows (an empty result means the rule
holds); the caller decides whether to stop a pipeline. Every audit is an
aggregation or an anti/semi join, so it scales with the data and never
collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evlens.functions.keys import name_key


def orphan_keys(child: DataFrame, parent: DataFrame, keys: list[str]) -> DataFrame:
    """Child key values (NULL parts exempt) with no parent row, and their row counts."""
    present = child.dropna(subset=keys)
    return (present.join(parent.select(*keys).distinct(), keys, "left_anti")
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")))


def orphan_dates(facts: dict[str, DataFrame], calendar: DataFrame) -> DataFrame:
    """Per fact, non-NULL dates that are not calendar months, with raw row counts."""
    parts = [orphan_keys(df.select("date"), calendar, ["date"])
             .select(F.lit(name).alias("fact"), "date", "rows")
             for name, df in facts.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unmatched_values(spark: SparkSession, left: DataFrame, right: DataFrame,
                     column: str) -> DataFrame:
    """Distinct non-NULL ``left`` values ``NOT IN`` the ``right`` values.

    SQL ``NOT IN`` semantics: a single NULL among the right values empties the
    result. Spark plans it as a null-aware anti join, which broadcasts the right
    side: both sides are made distinct first.
    """
    return spark.sql(
        f"SELECT `{column}` FROM {{l}} WHERE `{column}` IS NOT NULL "
        f"AND `{column}` NOT IN (SELECT `{column}` FROM {{r}})",
        l=left.select(column).distinct(), r=right.select(column).distinct())


def column_conformance(tables: dict[str, DataFrame], column: str) -> DataFrame:
    """Per table: the column's type, longest value and NULL rows."""
    parts = []
    for name, df in tables.items():
        dtype = df.schema[column].dataType.simpleString()
        parts.append(df.agg(
            F.max(F.length(column)).cast("int").alias("max_length"),
            F.sum(F.col(column).isNull().cast("long")).alias("null_rows"))
            .select(F.lit(name).alias("table_name"), F.lit(dtype).alias("data_type"),
                    "max_length", F.coalesce("null_rows", F.lit(0)).cast("long")
                    .alias("null_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_profile(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows, distinct key tuples, repeated tuples, largest group and NULL-key rows.

    Grouping treats a NULL key part as a value of its own, as required to
    count candidate keys honestly.
    """
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).withColumn("_null", any_null)
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_keys"),
        F.coalesce(F.sum((F.col("_n") > 1).cast("long")), F.lit(0)).cast("long")
        .alias("repeated_keys"),
        F.max("_n").cast("long").alias("max_rows_per_key"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n"))), F.lit(0)).cast("long")
        .alias("null_key_rows"))


def copy_audit(name: str, df: DataFrame, id_col: str) -> DataFrame:
    """Repeated deliveries of a record id and ids whose copies disagree.

    Two aggregations: distinct full rows per id (NULL equals NULL when
    grouping), then per-id variant counts. Both reduce map-side, so an id
    copied a million times costs little.
    """
    variants = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_id = variants.groupBy(id_col).agg(F.sum("_n").alias("_rows"),
                                          F.count(F.lit(1)).alias("_variants"))
    return per_id.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_ids"),
        F.coalesce(F.sum((F.col("_rows") > 1).cast("long")), F.lit(0)).cast("long")
        .alias("repeated_ids"),
        F.coalesce(F.sum((F.col("_variants") > 1).cast("long")), F.lit(0)).cast("long")
        .alias("conflicting_ids")
    ).select(F.lit(name).alias("table_name"), "rows", "distinct_ids", "repeated_ids",
             (F.col("rows") - F.col("distinct_ids")).alias("extra_rows"), "conflicting_ids")


def name_variants(reports: DataFrame, column: str = "maker") -> DataFrame:
    """Normalised keys that gather more than one raw spelling.

    ``reports`` should hold one row per report. Columns: the key, the number
    of distinct raw spellings, reports and the longest raw spelling.
    """
    return (reports.withColumn("_key", name_key(column))
            .groupBy("_key")
            .agg(F.countDistinct(column).cast("long").alias("spellings"),
                 F.count(F.lit(1)).cast("long").alias("reports"),
                 F.max(F.length(column)).cast("int").alias("longest"))
            .where(F.col("spellings") > 1)
            .withColumnRenamed("_key", column)
            .select(column, "spellings", "reports", "longest"))


def report_latency(facts: dict[str, DataFrame], late_days: int = 90,
                   very_late_days: int = 365) -> DataFrame:
    """Per fact and sales month: reports, longest lag and late-report counts.

    The lag is measured in whole days from the first day of the month after
    the sales month to the calendar date of arrival; it can be negative.
    """
    parts = []
    for name, df in facts.items():
        lag = F.datediff(F.to_date("reported_at"), F.add_months(F.trunc("date", "month"), 1))
        parts.append(df.where(F.col("date").isNotNull())
                     .withColumn("_lag", lag)
                     .groupBy("date")
                     .agg(F.count(F.lit(1)).cast("long").alias("reports"),
                          F.max("_lag").cast("int").alias("max_lag_days"),
                          F.sum((F.col("_lag") > late_days).cast("long")).alias("late_reports"),
                          F.sum((F.col("_lag") > very_late_days).cast("long"))
                          .alias("very_late_reports"))
                     .select(F.lit(name).alias("fact"), "date", "reports", "max_lag_days",
                             "late_reports", "very_late_reports"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rejection_counts(quarantines: dict[str, DataFrame], id_col_of: dict[str, str]) -> DataFrame:
    """Per table and reason: distinct rejected record ids."""
    parts = [q.groupBy("reason")
             .agg(F.countDistinct(id_col_of[name]).cast("long").alias("records"))
             .select(F.lit(name).alias("table_name"), "reason", "records")
             for name, q in quarantines.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
