"""CSV export and typed CSV ingest of sales facts.

Files carry a header, comma separators and ``dd-MMM-yy`` dates with English
month abbreviations (``01-Jul-23``). Values holding a comma, a quote or a
line break are quoted, with quotes doubled (RFC 4180). Reading uses an
explicit schema and ``FAILFAST``: a malformed line stops the load instead of
turning into NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DATE_FORMAT = "dd-MMM-yy"

SALES_CSV_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("vehicle_category", T.StringType()),
    T.StructField("maker", T.StringType()),
    T.StructField("electric_vehicles_sold", T.LongType()),
])

_COMMON = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "dateFormat": DATE_FORMAT,
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_sales_csv(df: DataFrame, path: str, month_column: str = "sales_month") -> None:
    """Write a fact as CSV files, one folder per sales month (``sales_month=2023-07``).

    Rows are rebalanced by month: adaptive execution packs a month into one
    file when it is small and splits a large month into several files of
    about the advisory partition size. That matters twice, since quoted
    multi-line CSV files cannot be split on reading: a huge month would
    otherwise be written, and read back, by a single task.
    """
    dated = df.withColumn(month_column, F.date_format("date", "yyyy-MM"))
    (dated.hint("rebalance", month_column)
     .write.mode("overwrite")
     .options(**_COMMON)
     .partitionBy(month_column)
     .csv(path))


def read_sales_csv(spark: SparkSession, path: str,
                   schema: T.StructType = SALES_CSV_SCHEMA) -> DataFrame:
    """Read sales CSV files under an explicit schema, failing on malformed lines.

    ``multiLine`` lets quoted values hold line breaks; folders named
    ``key=value`` are partition columns and are dropped from the result.
    """
    df = (spark.read.schema(schema)
          .options(**_COMMON)
          .option("mode", "FAILFAST")
          .option("enforceSchema", "false")
          .option("multiLine", "true")
          .csv(path))
    return df.select(*schema.fieldNames())
