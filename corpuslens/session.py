"""Session helpers: where shared scratch output goes.

Jobs that must write intermediate tables or reports take their paths as
arguments. When a caller gives none, output goes below the session's
checkpoint folder (``spark.checkpoint.dir``), which on a cluster is a shared
file system that every executor can reach. A machine-local temporary folder
is used only in local mode, where driver and executors share one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, or None if none is configured."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    return None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, making sure ``SparkContext`` uses it.

    A configured ``spark.checkpoint.dir`` is always honoured. Only in local
    mode, where nothing is shared across machines, is a fresh temporary
    folder created when none is configured.
    """
    sc = spark.sparkContext
    jdir = sc._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS, S3, ...) that all executors can reach"
            )
        value = tempfile.mkdtemp(prefix="corpuslens-checkpoints-")
    sc.setCheckpointDir(value)
    return sc._jsc.sc().getCheckpointDir().get()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below the checkpoint folder for one run."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/corpuslens/{name}-{uuid.uuid4().hex}"
