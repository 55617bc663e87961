"""Derived panel ratios."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wayfarer.functions.arithmetic import safe_divide, safe_percent


def derive_metrics(panel: DataFrame) -> DataFrame:
    """Add (or recompute) the three derived ratios of the panel.

    ``rcpt_per_arvl`` is receipts per arrival, ``rcpt_per_gdp`` receipts as a
    percent of GDP and ``arvl_per_pop`` arrivals per resident; each is NULL
    for a NULL part or a zero divisor.
    """
    return panel.withColumns(
        {
            "rcpt_per_arvl": safe_divide("receipts", "arrivals"),
            "rcpt_per_gdp": safe_percent("receipts", "gdp"),
            "arvl_per_pop": safe_divide("arrivals", "population"),
        }
    )
