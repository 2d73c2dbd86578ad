"""Declared schemas of the raw tables and readers that enforce them.

Every reader takes the folder that holds the tables, so the same job runs
against a laptop sample or a cluster warehouse. Reading with a declared schema
means a drifted file fails loudly instead of silently changing types, and it
lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CALENDAR_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("fiscal_year", T.IntegerType()),
    T.StructField("quarter", T.StringType()),
])

PRICE_SCHEMA = T.StructType([
    T.StructField("vehicle_category", T.StringType()),
    T.StructField("unit_price", T.LongType()),
])

MAKER_REPORT_SCHEMA = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("vehicle_category", T.StringType()),
    T.StructField("maker", T.StringType()),
    T.StructField("electric_vehicles_sold", T.LongType()),
    T.StructField("reported_at", T.TimestampType()),
])

STATE_REPORT_SCHEMA = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("state", T.StringType()),
    T.StructField("vehicle_category", T.StringType()),
    T.StructField("electric_vehicles_sold", T.LongType()),
    T.StructField("total_vehicles_sold", T.LongType()),
    T.StructField("reported_at", T.TimestampType()),
])

UPLOAD_LINE_SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("date", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("vehicle_category", T.StringType()),
    T.StructField("electric_vehicles_sold", T.StringType()),
    T.StructField("total_vehicles_sold", T.StringType()),
    T.StructField("uploaded_at", T.TimestampType()),
])

CLEAN_MAKER_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("vehicle_category", T.StringType()),
    T.StructField("maker", T.StringType()),
    T.StructField("electric_vehicles_sold", T.LongType()),
    T.StructField("reports", T.LongType()),
    T.StructField("last_reported_at", T.TimestampType()),
])

CLEAN_STATE_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("vehicle_category", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("electric_vehicles_sold", T.LongType()),
    T.StructField("total_vehicles_sold", T.LongType()),
    T.StructField("reports", T.LongType()),
    T.StructField("last_reported_at", T.TimestampType()),
])

SCHEMAS = {
    "dim_month": CALENDAR_SCHEMA,
    "unit_prices": PRICE_SCHEMA,
    "maker_sales": MAKER_REPORT_SCHEMA,
    "state_sales": STATE_REPORT_SCHEMA,
    "state_upload": UPLOAD_LINE_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (every row and column)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def stored_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with the types that its files have, whatever is declared."""
    return spark.read.parquet(table_path(root, name))


def calendar(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "dim_month")


def prices(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "unit_prices")


def maker_reports(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "maker_sales")


def state_reports(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "state_sales")


def upload_lines(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "state_upload")


def table_digest(spark: SparkSession, root: str, *names: str) -> str:
    """A digest of the names, sizes and times of the tables' files; it changes when rows arrive."""
    found = []
    for name in names:
        path = spark._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
        files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
        found += [(name, f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files]
    return hashlib.sha1(repr(sorted(found)).encode()).hexdigest()[:16]
