"""Session helpers: building a session and locating shared scratch space."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "evlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    The session time zone is pinned to UTC so timestamps read from Parquet keep
    their wall-clock values. On a cluster pass ``master=None`` and let the
    launcher decide; shuffle partitions are then left to the cluster's config.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


SCRATCH_SETTING = "spark.evlens.scratchDir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their tables, stream checkpoints and lineage cuts below it.
    Without that setting, ``spark.evlens.scratchDir`` or a checkpoint folder
    set on the context is used. There is no default: a folder chosen here would
    lie on one machine, where executors on other hosts can't see it.
    """
    sc = spark.sparkContext
    root = (spark.conf.get("spark.checkpoint.dir", None)
            or spark.conf.get(SCRATCH_SETTING, None)
            or sc.getCheckpointDir())
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder "
                           "(HDFS, object store) that every executor can reach")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder for one job's outputs below the checkpoint root.

    ``fresh=True`` adds a unique run id so concurrent or repeated runs never
    share files; ``fresh=False`` returns the stable folder for a named table
    that later runs must find again.
    """
    base = f"{checkpoint_root(spark)}/evlens/{name}"
    if fresh:
        base = f"{base}/run-{uuid.uuid4().hex[:12]}"
    return base
