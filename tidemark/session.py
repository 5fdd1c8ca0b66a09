"""Session helpers: where jobs keep the tables they write, and unique names.

Jobs write their tables under the shared folder the cluster names in
``spark.checkpoint.dir``. A local session without that setting gets
a fresh private folder, which is then also used as the checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output; set one up only when the session has none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tidemark-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of one job, under the shared root."""
    path = f"{shared_root(spark)}/tidemark/{job}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


def fresh_path(parent: str, label: str) -> str:
    """A new folder name under ``parent`` that no earlier write used."""
    return f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog name that no other run of the same job will take."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"
