"""Economy attributes and the reporting filter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def enrich_entities(
    facts: DataFrame,
    economies: DataFrame,
    entity: str = "economy",
    key: str = "id",
    attributes: tuple[str, ...] = ("name", "incomeLevel"),
) -> DataFrame:
    """Left join of the facts to the economy dimension on an exact key match.

    Every fact row appears once (the dimension key is unique); attributes are
    NULL where no dimension row matches. The dimension is not hinted: the
    planner broadcasts it while its measured size stays under
    ``spark.sql.autoBroadcastJoinThreshold`` and falls back to a sort-merge
    join (with AQE skew handling) beyond it.
    """
    dim = economies.select(F.col(key).alias("__key"), *attributes)
    joined = facts.join(dim, F.col(entity) == F.col("__key"), "left")
    return joined.drop("__key")


def is_classified(income_level: str = "income_level") -> Column:
    """True for rows carrying an income class: neither NULL nor the empty string."""
    c = F.col(income_level)
    return c.isNotNull() & (c != F.lit(""))


def drop_unclassified(panel: DataFrame, income_level: str = "income_level") -> DataFrame:
    """Remove rows without an income class, such as aggregates.

    Only NULL and the exact empty string count as unclassified; blank or
    lower-case classes stay.
    """
    return panel.where(is_classified(income_level))


reporting_rows = drop_unclassified
