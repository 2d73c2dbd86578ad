"""Tables that grow by small batches stay cheap to read."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from evlens.sources.store import BatchTable, VersionedTable


def opened(df) -> int:
    """How many stored versions a reader of ``df`` opens."""
    return len({re.sub(r"/[^/]*$", "", name) for name in df.inputFiles()})


def test_readers_open_a_bounded_number_of_batches(spark, scratch):
    def added(rows):
        return rows.groupBy("key").agg(F.sum("n").alias("n"))

    batches = VersionedTable(spark, f"{scratch}/sums", schema="key int, n long")
    table = BatchTable(batches, added, every=4)
    assert table.read().count() == 0
    for i in range(30):
        table.commit(spark.range(1).selectExpr(f"{i % 3} AS key", f"{i}L AS n").coalesce(1), meta={"batch_id": i}, version=i)
        if i % 7 == 0:
            expected = {key: sum(range(key, i + 1, 3)) for key in range(min(i + 1, 3))}
            assert dict(map(tuple, added(table.read()).collect())) == expected
            assert opened(table.read()) <= 4
    assert len(batches.commits()) == 30 and table.read().count() <= 3 + 3


def test_a_stop_before_batches_are_combined_loses_nothing(spark, scratch):
    batches = VersionedTable(spark, f"{scratch}/rows", schema="id long")
    for i in range(6):  # the log names all six, but nothing was combined
        batches.commit(spark.range(i, i + 1), version=i)
    table = BatchTable(batches, lambda rows: rows.distinct(), every=4)
    assert sorted(r[0] for r in table.read().collect()) == list(range(6))
    table.commit(spark.range(6, 7), version=6)
    assert sorted(r[0] for r in table.read().collect()) == list(range(7)) and opened(table.read()) == 1
