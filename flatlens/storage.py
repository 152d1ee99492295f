"""Where jobs keep their own tables and checkpoints.

Jobs that need a scratch table or a streaming checkpoint put it under the
cluster's shared checkpoint folder, read from the session
(``spark.checkpoint.dir``, or the SparkContext's checkpoint directory). Only
when neither is set and Spark runs in local mode does flatlens fall back to a
fresh temporary folder on this machine; on a cluster an unset checkpoint
folder is an error, never a silent machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up if needed in local mode."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="flatlens-checkpoints-")
        sc.setCheckpointDir(root)
        return root
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/flatlens/{name}-{uuid.uuid4().hex[:12]}"


def join_path(root: str, *parts: str) -> str:
    """Join path segments with one slash, whether or not ``root`` ends in one."""
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts]])
