"""Where runs keep their tables and checkpoints: the cluster's shared checkpoint folder.

The folder comes from the session (``spark.checkpoint.dir``, or the one set on the
SparkContext). Only a local-mode session with neither set gets a fresh
temporary folder; a cluster session without one is refused, because a
machine-local folder would not survive the loss of that machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[int, str] = {}


def _context_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:  # sessions without a SparkContext (Spark Connect)
        return None


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or _context_dir(spark)
    if root:
        return root.rstrip("/")
    if id(spark) in _LOCAL_ROOTS:
        return _LOCAL_ROOTS[id(spark)]
    master = spark.conf.get("spark.master", "") or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder (e.g. on HDFS or an object store)")
    root = tempfile.mkdtemp(prefix="barriopulse-")
    try:
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    except Exception:
        pass
    _LOCAL_ROOTS[id(spark)] = root.rstrip("/")
    return _LOCAL_ROOTS[id(spark)]


def fresh_name(label: str) -> str:
    """A name for a table or folder that was never used before."""
    return f"{label}-{uuid.uuid4().hex[:12]}"


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder for one run's tables under the shared root."""
    return f"{shared_root(spark)}/runs/{fresh_name(label)}"
