"""Scratch space for jobs that write: warehouses, topics, archives, checkpoints.

Everything lives under the session's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster must be shared storage that
every executor reaches. Only when a session has none (a local run or a test)
is a private temporary folder created and set as the checkpoint folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a temporary one only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif not re.fullmatch(r"local(\[[^]]*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to storage that all executors share")
        else:
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickhouse-checkpoints-"))
        current = sc.getCheckpointDir()
    return current


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name under the checkpoint folder (not created yet)."""
    return f"{checkpoint_root(spark).rstrip('/')}/tickhouse/{label}-{uuid.uuid4().hex[:12]}"
