"""Shared scratch storage for jobs that materialise intermediate tables.

Jobs that write (CSV ingest, stream checkpoints and their output tables) put
their files under the folder the cluster names in ``spark.checkpoint.dir``.
That folder is shared by all executors and survives executor loss, unlike a
machine-local temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, also registered for ``DataFrame.checkpoint``.

    On a cluster it must be configured (``spark.checkpoint.dir``). A
    single-machine ``local`` session without one gets a fresh temporary folder,
    since there every task runs on the machine that holds it.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="cohortlens-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    if root.startswith("file:"):
        root = root[len("file:") :]
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared checkpoint folder for this run's files."""
    return os.path.join(checkpoint_root(spark), "cohortlens", f"{name}-{uuid.uuid4().hex[:12]}")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    Later passes neither repeat the steps before nor depend on executors that
    held their result, and Spark knows the table's real size.
    """
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
