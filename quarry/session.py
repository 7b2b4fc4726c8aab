"""Session-level helpers: where jobs may write intermediate and output data."""

from __future__ import annotations

import tempfile
import uuid
from pathlib import Path

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by the whole cluster, taken from ``spark.checkpoint.dir``.

    On a local master (one machine) an unset setting is filled with a fresh
    temporary folder; on a cluster the setting is required, because a
    machine-local folder is not visible to other executors.
    """
    conf = spark.sparkContext.getConf()
    folder = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    master = conf.get("spark.master", "")
    if master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="quarry-")
        spark.sparkContext.setCheckpointDir(folder)
        spark.conf.set("spark.checkpoint.dir", folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing path under the shared folder, unique per call."""
    root = shared_dir(spark)
    name = f"{label}-{uuid.uuid4().hex[:12]}"
    if "://" in root and not root.startswith("file:"):
        return root.rstrip("/") + "/" + name
    return str(Path(root.removeprefix("file:")) / name)
