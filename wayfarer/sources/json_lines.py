"""Records as JSON lines, the form in which hosted models take batches of requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write one JSON object per row at ``path``, replacing earlier output; NULL is written as null."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON lines with an explicit schema; a malformed line fails the read."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
