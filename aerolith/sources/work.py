"""Where jobs keep their own files: the shared checkpoint folder the cluster names.

Jobs that write tables (curated zones, serving copies, stream checkpoints)
write under ``spark.checkpoint.dir``. On a cluster this must be a shared
file system; a session without it may get a scratch folder only when it runs
in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="aerolith-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs and stream checkpoints")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
