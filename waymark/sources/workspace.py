"""Where jobs keep the tables and files they write.

Everything is placed under the shared folder the cluster names in
``spark.checkpoint.dir``, so that any executor can read what another wrote and
``DataFrame.checkpoint()`` cuts lineage to reliable storage. Only a local master
may fall back to a fresh folder of its own when that setting is absent.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up if a local session lacks one."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    context = spark.sparkContext
    if not folder:
        folder = context.getCheckpointDir()
        if folder:
            # The context appends a unique child folder; use its parent.
            folder = folder.rstrip("/").rsplit("/", 1)[0]
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        folder = tempfile.mkdtemp(prefix="waymark-checkpoints-")
    if context.getCheckpointDir() is None:
        # Later calls find the folder again through the context.
        context.setCheckpointDir(folder)
    return folder


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one job run."""
    return os.path.join(shared_folder(spark), f"{label}-{uuid.uuid4().hex[:12]}")
