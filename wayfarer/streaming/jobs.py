"""Streaming jobs over a folder of landed tables.

Each job reads ``<folder>/observation_log.parquet`` as a stream, processes
everything available, and returns the maintained table. State and the
stream checkpoint live under the shared output root, in a folder named after
the source, so running the job again resumes where it stopped and picks up
only new log files.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.config import PANEL_COLUMNS
from wayfarer.session import output_path
from wayfarer.sources.tables import scan_economies, table_path
from wayfarer.streaming.vintages import CellStream, PanelStream, await_all, read_log_stream, run_stream


# Version of the state layout; a new layout starts from fresh state instead of misreading old files.
STATE_LAYOUT = "v8"


def _root(spark: SparkSession, kind: str, folder: str) -> str:
    """Where a stream keeps its state: a log that is one file gets fresh state when it is replaced."""
    path = table_path(folder, "observation_log")
    files = spark.read.format("binaryFile").load(path).select("path", "modificationTime", "length")
    whole = files.where(F.col("path").endswith("/" + path.rstrip("/").rsplit("/", 1)[-1])).first()
    stamp = f"{whole.modificationTime.timestamp()}-{whole.length}" if whole else ""
    tag = hashlib.sha1((folder.rstrip("/") + stamp).encode("utf-8")).hexdigest()[:16]
    return output_path(spark, "streams", STATE_LAYOUT, kind, tag)


def stream_latest_vintages(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the current value of every cell as the observation log streams in."""
    root = _root(spark, "cells", folder)
    handler = CellStream(spark, root)
    await_all(
        run_stream(read_log_stream(spark, table_path(folder, "observation_log")), handler, f"{root}/_checkpoint")
    )
    return handler.current()


def refresh_panel_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the panel current by upserting the economies each log batch touches."""
    root = _root(spark, "panel", folder)
    handler = PanelStream(spark, root, scan_economies(spark, folder))
    await_all(
        run_stream(read_log_stream(spark, table_path(folder, "observation_log")), handler, f"{root}/_checkpoint")
    )
    return handler.current().select(*PANEL_COLUMNS)
