"""Where jobs keep the data they write.

Outputs, state tables and checkpoints live in the shared folder the cluster
names in ``spark.checkpoint.dir``. Only a local session without that setting
gets a fresh private folder, so nothing on a cluster lands on a machine-local
disk.
"""

from __future__ import annotations

import hashlib
import posixpath
import tempfile

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """Base folder for job outputs, taken from the session's checkpoint setting."""
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return posixpath.dirname(current.rstrip("/"))
    if not sc.master.startswith("local"):
        raise ValueError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for their outputs"
        )
    folder = tempfile.mkdtemp(prefix="wayfarer-")
    sc.setCheckpointDir(folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable, reusing the session's setting when present."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_root(spark))


def output_path(spark: SparkSession, *parts: str) -> str:
    """A stable output location under the shared root, e.g. ``<root>/wayfarer/panel``."""
    return posixpath.join(shared_root(spark), "wayfarer", *parts)


def source_output_path(spark: SparkSession, folder: str, *parts: str) -> str:
    """An output location of its own for each folder of source tables."""
    tag = hashlib.sha1(folder.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return output_path(spark, *parts, tag)
