"""Selections a report is made of: one entity, one period, or both, and the report extract.

Filters compare with literals, so Spark pushes them into the Parquet scan;
a NULL parameter matches nothing, as an unset selection shows no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_entity(df: DataFrame, name: str | None, entity: str = "country_name") -> DataFrame:
    """One entity's rows, all periods; names compare exactly (case, blanks, Unicode as stored)."""
    return df.where(F.col(entity) == F.lit(name))


def filter_period(df: DataFrame, period_value: int | None, period: str = "year") -> DataFrame:
    """One period's cross-section."""
    return df.where(F.col(period) == F.lit(period_value))


def filter_entity_period(
    df: DataFrame,
    name: str | None,
    period_value: int | None,
    entity: str = "country_name",
    period: str = "year",
) -> DataFrame:
    """One entity in one period; a name carried by two codes gives two rows."""
    return filter_period(filter_entity(df, name, entity), period_value, period)


def report_extract(panel: DataFrame) -> DataFrame:
    """The eight-column report extract: code, name, year, GDP, GDP share, arrivals, receipts, spend.

    Each column holds the row's value (``receipt`` is the receipts column);
    no row number is added.
    """
    return panel.select(
        "country_code",
        "country_name",
        "year",
        "gdp",
        "rcpt_per_gdp",
        "arrivals",
        F.col("receipts").alias("receipt"),
        "rcpt_per_arvl",
    )
