"""Headed CSV interchange of panels.

CSV has one missing marker, the empty field, so NULL and the empty string
both read back as NULL. Quotes are doubled (RFC 4180) and blanks around
values are kept on write, so names with commas, quotes, leading or trailing
blanks and non-ASCII letters survive a round trip. Doubles are written with
their shortest exact representation and read back equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wayfarer.config import PANEL_SCHEMA

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_panel_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV at ``path``, replacing any earlier output there.

    The output is a folder of part files, each with the header, written in
    parallel; it has no row-number column. Any failure raises, so a scheduler
    sees the job fail and can retry it.
    """
    df.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)


def read_panel_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read headed CSV with an explicit schema (the panel's unless given).

    No schema inference pass runs; a malformed record fails the read.
    """
    return spark.read.schema(schema or PANEL_SCHEMA).options(**_READ_OPTIONS).csv(path)
