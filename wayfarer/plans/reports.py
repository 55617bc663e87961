"""Dashboard tables for every selection at once.

The reporting rows are read once and totalled once per (name, year); that
table, bounded by names x years, is persisted and feeds the KPI, trend,
growth and ranking tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.config import GROWTH_METRICS, REPORT_METRICS
from wayfarer.functions.labels import arrivals_card, gdp_card, receipts_card, spend_card
from wayfarer.operators.enrich import reporting_rows
from wayfarer.operators.ranking import top_boards
from wayfarer.operators.summary import to_long
from wayfarer.operators.trend import growth_summary, trend_table

KPI_COLUMNS = [
    "country_name",
    "year",
    "receipts",
    "gdp",
    "arrivals",
    "spend",
    "gdp_share",
    "receipts_label",
    "gdp_label",
    "arrivals_label",
    "spend_label",
]


def selection_totals(panel: DataFrame) -> DataFrame:
    """One row per (country_name, year): measure totals, 0 when missing, and the mean GDP share."""
    rep = reporting_rows(panel)
    return rep.groupBy("country_name", "year").agg(
        F.coalesce(F.sum("receipts"), F.lit(0.0)).alias("receipts"),
        F.coalesce(F.sum("gdp"), F.lit(0.0)).alias("gdp"),
        F.coalesce(F.sum("arrivals"), F.lit(0.0)).alias("arrivals"),
        F.coalesce(F.sum("rcpt_per_arvl"), F.lit(0.0)).alias("spend"),
        F.coalesce(F.sum("rcpt_per_gdp"), F.lit(0.0)).alias("gdp_share_total"),
        F.avg("rcpt_per_gdp").alias("gdp_share"),
    )


def report_tables(panel: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """The four dashboard tables from one persisted totals table.

    Returns the tables by name and the persisted totals (unpersist when done).
    """
    totals = selection_totals(panel).persist(StorageLevel.MEMORY_AND_DISK)
    kpi = totals.select(
        "country_name",
        "year",
        "receipts",
        "gdp",
        "arrivals",
        "spend",
        "gdp_share",
        receipts_card("receipts", "gdp_share").alias("receipts_label"),
        gdp_card("gdp").alias("gdp_label"),
        arrivals_card("arrivals").alias("arrivals_label"),
        spend_card("spend").alias("spend_label"),
    )
    long = to_long(
        totals.select(
            "country_name",
            "year",
            "receipts",
            "arrivals",
            "spend",
            F.col("gdp_share_total").alias("gdp_share"),
        ),
        list(REPORT_METRICS),
        ["country_name", "year"],
    )
    tables = {
        "kpi": kpi,
        "trend": trend_table(long, change_metrics=GROWTH_METRICS),
        "growth": growth_summary(long.where(F.col("metric").isin(GROWTH_METRICS))),
        "ranking": top_boards(long),
    }
    return tables, totals


def build_report_tables(panel: DataFrame, folder: str) -> dict[str, str]:
    """Write the KPI, trend, growth and ranking tables as Parquet under ``folder``.

    Each table replaces its previous output. The totals are materialised
    once, then the four writes run as concurrent Spark jobs, so small tables
    do not wait on each other and the cluster stays busy. Any failed write
    fails the call. Returns the path of each table.
    """
    tables, totals = report_tables(panel)
    paths = {name: f"{folder.rstrip('/')}/{name}" for name in tables}
    try:
        totals.count()
        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            writes = [
                pool.submit(df.write.mode("overwrite").parquet, paths[name]) for name, df in tables.items()
            ]
            for w in writes:
                w.result()
    finally:
        totals.unpersist()
    return paths

