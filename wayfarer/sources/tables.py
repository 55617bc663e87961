"""Readers for the landed indicator tables, always with explicit schemas.

Each table is one Parquet dataset ``<folder>/<name>.parquet``. Reading with
the declared schema avoids an inference pass and keeps column types stable;
``select`` right after the read lets Catalyst prune the scan to the columns a
job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.config import (
    FIRST_YEAR,
    LAST_YEAR,
    PANEL_SERIES,
    TABLE_SCHEMAS,
    extract_schema,
    year_columns,
)
from wayfarer.functions.arithmetic import normalize_missing


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def read_extract(
    spark: SparkSession, folder: str, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """The wide extract with an inclusive range of years; a year it does not hold is an error."""
    path = table_path(folder, "indicator_extract")
    held = set(spark.read.parquet(path).columns)
    absent = [c for c in year_columns(first_year, last_year) if c not in held]
    if absent:
        raise ValueError(f"{path} holds no {', '.join(absent)}")
    return spark.read.schema(extract_schema(first_year, last_year)).parquet(path)


def scan_indicators(
    spark: SparkSession,
    folder: str,
    series: list[str] | None = None,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """The wide extract restricted to chosen series and an inclusive year range.

    Rows whose series equals one of the codes exactly are kept, repeats
    included; each kept year column holds the stored value with NaN as NULL. A year
    that the extract does not hold is an error.
    """
    codes = list(series or PANEL_SERIES)
    cols = [normalize_missing(c).alias(c) for c in year_columns(first_year, last_year)]
    return (
        read_extract(spark, folder, first_year, last_year)
        .where(F.col("series").isin(codes))
        .select("economy", "series", *cols)
    )


def scan_economies(spark: SparkSession, folder: str) -> DataFrame:
    """The economy dimension with the three columns a panel build uses, unchanged."""
    return read_table(spark, folder, "economies").select("id", "name", "incomeLevel")


def read_observations(spark: SparkSession, folder: str) -> DataFrame:
    """The long observation log as landed, every row and column."""
    return read_table(spark, folder, "observation_log")


def read_published_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The panel as an earlier build published it."""
    return read_table(spark, folder, "published_panel")
