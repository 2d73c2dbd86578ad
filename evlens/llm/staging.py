"""Reading documents, cutting lineage and running Python over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

import evlens
from evlens.session import job_folder

# functions travel to executors with their code, so the package need not be installed there
cloudpickle.register_pickle_by_value(evlens)

ROWS_AT_ONCE = 1000
REMEMBERED = 400_000


class Remembered(dict):
    """A dict that computes missing values and keeps the first ``REMEMBERED`` of them."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        value = self.compute(key)
        if len(self) < REMEMBERED:
            self[key] = value
        return value


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table of an input folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def kept(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return the stored table.

    Later steps then start from files that every executor can reach: a lost
    executor costs no recomputation of what came before, and a table that is
    used twice is computed once.
    """
    spark = df.sparkSession
    path = job_folder(spark, f"llm/{name}")
    df.write.option("compression", "zstd").parquet(path)  # texts take about 40 % less than with the default
    return spark.read.schema(df.schema).parquet(path)


def keyed_rows(df: DataFrame) -> DataFrame:
    """Store ``df`` as (row, row_id): a struct of all columns, and a number of its own for each row.

    Identifiers in the data may be missing or shared; ``row_id`` never is, and being
    stored it stays the same however often the table is read.
    """
    return kept(df.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("row_id")), "keyed_rows")


def map_columns(df: DataFrame, make: Callable[[], Callable[..., dict]], schema: str) -> DataFrame:
    """Apply Python to the columns of ``df``, a few rows at a time.

    ``make`` runs once per task and returns a function that takes one list for
    each column of ``df`` and returns the new columns as a dict of lists or
    arrays. Memory holds ``ROWS_AT_ONCE`` rows, whatever the partition's size.
    """
    arrow = to_arrow_schema(T._parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                out = apply(*(column.to_pylist() for column in part.columns))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out[field.name], field.type) for field in arrow], schema=arrow)

    return df.mapInArrow(run, schema)


def text_function(make: Callable[[], Callable[[str | None], tuple]], schema: str) -> Callable[[Column | str], Column]:
    """A column function that applies Python to single texts.

    ``make`` runs once per task and returns a function from a text to the values
    of a row of ``schema``. Applied to a column, it gives a struct column; all
    other columns stay with Spark, whatever their names.
    """
    names = T._parse_datatype_string(schema).fieldNames()

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        apply = make()
        for texts in batches:
            yield pd.DataFrame([apply(text) for text in texts], columns=names)

    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(run, schema)
