"""Session helpers: where jobs keep the tables they write.

Jobs that store tables (landing tables, the fact, laid-out copies) write them
below the shared folder named by ``spark.checkpoint.dir``, the same folder the
cluster uses to cut lineage. On a cluster that setting must point at shared
storage; only a local session without it gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, creating a local one only when unset."""
    folder = spark.conf.get(_CHECKPOINT_KEY, None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{_CHECKPOINT_KEY} is not set; point it at storage that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="tripyard-")
        spark.conf.set(_CHECKPOINT_KEY, folder)
    if "://" not in folder and not folder.startswith("file:"):
        os.makedirs(folder, exist_ok=True)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of a job, below the shared folder."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/tripyard-{name}-{uuid.uuid4().hex[:12]}"
