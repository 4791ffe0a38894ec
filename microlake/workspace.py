"""Where jobs keep their intermediate zones, staged tables and outputs.

Everything a job writes goes below the shared folder the cluster names in
``spark.checkpoint.dir``, so that every executor sees the same files and a lost executor's
work can be redone from them. A folder of its own is chosen only when the setting is missing
and Spark runs in local mode (tests, a laptop); on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

_WORK_SUBDIR = "microlake"


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set to a local folder only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="microlake-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return join(shared_dir(spark), _WORK_SUBDIR, job, f"{stamp}-{uuid.uuid4().hex[:8]}")


def join(base: str, *parts: str) -> str:
    """Join path parts, keeping URI schemes such as ``file:`` or ``hdfs://`` intact."""
    path = base.rstrip("/")
    for part in parts:
        path = f"{path}/{part.strip('/')}"
    return path


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python's own file functions can open the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local_master(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
