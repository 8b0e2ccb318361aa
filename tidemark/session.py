"""Session settings shared by all jobs.

All jobs reason in UTC: hourly and daily buckets, report texts and epoch
conversions. ``use_utc`` pins the session zone so that results do not depend
on the machine the driver runs on.

Jobs that cut lineage or keep streaming state write below the cluster's shared
checkpoint folder (``spark.checkpoint.dir``). ``work_dir`` reads that setting
from the session and never falls back to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session.

    Looks at ``spark.checkpoint.dir`` and at the SparkContext's checkpoint
    directory. Raises when neither is set: a job must not silently write
    state to a folder that other executors cannot see.
    """
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_CONF} is not set; point it at a folder shared by the "
            "whole cluster before running jobs that keep state or cut lineage"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder below the shared checkpoint root for one job's tables.

    With ``fresh`` a unique suffix is added so that each run writes its own
    folder and never overwrites another run's output.
    """
    suffix = f"-{uuid.uuid4().hex[:12]}" if fresh else ""
    return f"{checkpoint_root(spark)}/tidemark/{name}{suffix}"
