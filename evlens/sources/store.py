"""A versioned table: atomic replace and commit metadata with plain Spark I/O.

Each commit writes a complete new version into its own folder
(``<root>/v=000000000007``) and only then appends one line to the commit log
(``<root>/_commits``). Readers open the newest version named in the log, so a
writer that dies half-way leaves an unlisted folder that nobody reads, and a
retry simply rewrites that folder. Replacing a table is therefore atomic from
the reader's side, without a metastore or table-format jar.

Each log line can carry a small JSON document (a high-water mark, the ids of
loaded batches, ...), which is how incremental and streaming jobs remember
where they stopped. Old versions are kept for audit and time travel; nothing
here deletes them.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("committed_at", T.StringType()),
    T.StructField("meta", T.StringType()),
])


class VersionedTable:
    """A table stored as numbered versions plus an append-only commit log."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | None = None,
                 partition_by: list[str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by or []

    @property
    def log_path(self) -> str:
        return f"{self.root}/_commits"

    def version_path(self, version: int) -> str:
        return f"{self.root}/v={version:012d}"

    def commits(self) -> list[dict]:
        """All commit records, oldest first (the log is one small row per commit).

        The log is read on every call, so commits made through another object or
        by another process are seen at once.
        """
        try:
            rows = (self.spark.read.schema(_LOG_SCHEMA).json(self.log_path)
                    .orderBy("version").collect())
        except AnalysisException:
            rows = []
        out, seen = [], set()
        for r in rows:
            if r.version in seen:
                continue
            seen.add(r.version)
            out.append({"version": r.version, "committed_at": r.committed_at,
                        "meta": json.loads(r.meta) if r.meta else {}})
        return out

    def latest(self) -> dict | None:
        c = self.commits()
        return c[-1] if c else None

    def exists(self) -> bool:
        return self.latest() is not None

    def read(self, version: int | None = None) -> DataFrame:
        """The rows of a committed version (the newest by default)."""
        if version is None:
            last = self.latest()
            if last is None:
                raise FileNotFoundError(f"no committed version under {self.root}")
            version = last["version"]
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(self.version_path(version))

    def read_all(self) -> DataFrame:
        """The rows of all committed versions, for a table whose versions are batches (none: an empty table)."""
        return self._rows([self.version_path(c["version"]) for c in self.commits()])

    def _rows(self, paths: list[str]) -> DataFrame:
        return (self.spark.read.schema(self.schema).parquet(*paths) if paths
                else self.spark.createDataFrame([], self.schema))

    def commit(self, df: DataFrame, meta: dict | None = None,
               version: int | None = None) -> int:
        """Write ``df`` as the next version, then record it in the log.

        ``version`` may be given to make a retried step idempotent (a stream
        batch id, say); the same number always maps to the same folder.
        """
        if version is None:
            last = self.latest()
            version = 0 if last is None else last["version"] + 1
        writer = df.write.mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(self.version_path(version))
        stamp = datetime.now(timezone.utc).isoformat()
        record = self.spark.createDataFrame(
            [(int(version), stamp, json.dumps(meta or {}, sort_keys=True))], _LOG_SCHEMA)
        record.coalesce(1).write.mode("append").json(self.log_path)
        return version


class BatchTable:
    """A table that grows by batches, of which readers open a bounded number.

    Each batch is a version of its own. Whenever ``every`` batches have come in since the last time,
    they are combined with all before them into one stored table, so a reader opens that
    table and fewer than ``every`` batches. ``combine`` turns the rows of several batches into fewer rows
    that mean the same, such as one sum per key. The combined table is then as large as its keys are
    many; rows that can't be put together should stay in a plain table, or each turn would copy them all.
    """

    def __init__(self, batches: VersionedTable, combine: Callable[[DataFrame], DataFrame], every: int = 16):
        self.batches = batches
        self.combine = combine
        self.every = every
        self.combined = VersionedTable(batches.spark, f"{batches.root}/combined", schema=batches.schema)

    def _waiting(self) -> tuple[dict | None, list[int]]:
        """The last combined table's commit, and the batches that aren't in it."""
        last = self.combined.latest()
        through = -1 if last is None else last["meta"]["through"]
        return last, [c["version"] for c in self.batches.commits() if c["version"] > through]

    def commit(self, df: DataFrame, meta: dict | None = None, version: int | None = None) -> int:
        """Add a batch; a batch number must be higher than those before it."""
        version = self.batches.commit(df, meta=meta, version=version)
        if len(self._waiting()[1]) >= self.every:
            rows = self.combine(self.read())
            self.combined.commit(rows.select(*df.columns), meta={"through": version})
        return version

    def read(self) -> DataFrame:
        """The rows of all committed batches (none: an empty table)."""
        last, waiting = self._waiting()
        paths = [self.batches.version_path(v) for v in waiting]
        if last is not None:
            paths.append(self.combined.version_path(last["version"]))
        return self.batches._rows(paths)


def save_result(df: DataFrame, root: str, partition_by: list[str] | None = None,
                meta: dict | None = None) -> DataFrame:
    """Store a result as the new version of the table at ``root`` and read it back.

    Replacing is atomic for readers and never duplicates rows, however often it
    runs.
    """
    table = VersionedTable(df.sparkSession, root, schema=df.schema, partition_by=partition_by)
    version = table.commit(df, meta=meta)
    return table.read(version).select(*df.columns)
