"""Session helpers: where jobs keep their stored tables and checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage that every executor can reach;
    jobs keep their tables and streaming checkpoints below it.  A session that
    runs on one machine may leave it out and gets a folder of its own; a
    cluster without it is an error, since executors could not read each
    other's files.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="jamcast-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def use_checkpoints(spark: SparkSession) -> None:
    """Makes sure that ``DataFrame.checkpoint`` has a shared folder to write to."""
    shared_root(spark)


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` below the shared root."""
    return f"{shared_root(spark)}/jamcast/{job}/{uuid.uuid4().hex}"
