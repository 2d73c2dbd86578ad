"""Where jobs keep the tables they write for one input folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from evlens.session import job_folder
from evlens.sources.store import VersionedTable


def warehouse(spark: SparkSession, root: str) -> str:
    """The folder holding the tables written for the input folder ``root``.

    It lies below the session's shared checkpoint folder and is named by a
    digest of ``root``, so two input folders never share tables.
    """
    digest = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return job_folder(spark, f"warehouse/{digest}", fresh=False)


def table(spark: SparkSession, root: str, name: str, schema=None,
          partition_by=None) -> VersionedTable:
    """A named versioned table in the warehouse of ``root``."""
    return VersionedTable(spark, f"{warehouse(spark, root)}/{name}", schema=schema,
                          partition_by=partition_by)
