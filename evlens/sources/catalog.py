"""Named tables: a catalog name that always points at a committed version.

The rows live in a :class:`~evlens.sources.store.VersionedTable`; the catalog
entry is re-pointed with ``ALTER TABLE ... SET LOCATION`` after a version is
fully written, so readers of the name switch from the old rows to the new
ones in one metadata step and never see a half-written table.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from evlens.sources.store import VersionedTable

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def replace_named_table(spark: SparkSession, name: str, df: DataFrame, root: str) -> DataFrame:
    """Store ``df`` as the new version of ``name`` and return ``spark.table(name)``."""
    if not _NAME.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    table = VersionedTable(spark, root, schema=df.schema)
    version = table.commit(df)
    location = table.version_path(version).replace("'", "\\'")
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.sql(f"REFRESH TABLE {name}")
    else:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet LOCATION '{location}'")
    return spark.table(name).select(*df.columns)
