"""Per-selection totals of the reported measures.

A dashboard selection is one entity name and one period. All selections are
computed at once by one aggregation over (entity, period), so every figure of
every selection costs a single shuffle with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.config import REPORT_METRICS
from wayfarer.functions import labels


def _total(column: str, missing: str) -> F.Column:
    s = F.sum(column)
    if missing == "zero":
        return F.coalesce(s, F.lit(0.0))
    if missing == "null":
        return s
    raise ValueError(f"missing must be 'zero' or 'null', not {missing!r}")


def measure_totals_wide(
    reporting: DataFrame,
    entity: str = "country_name",
    period: str = "year",
    metrics: dict[str, str] | None = None,
    missing: str = "zero",
) -> DataFrame:
    """One row per (entity, period): the sum of each metric's source column.

    ``missing="zero"`` reports a selection without values as 0, as the
    dashboard does; ``missing="null"`` keeps it missing. Ratios are summed
    too, which is meaningful when a name has one row per period.
    """
    metrics = metrics or REPORT_METRICS
    return reporting.groupBy(entity, period).agg(
        *[_total(src, missing).alias(m) for m, src in metrics.items()]
    )


def to_long(
    wide: DataFrame,
    metrics: list[str],
    keys: list[str] | None = None,
    metric: str = "metric",
    value: str = "value",
) -> DataFrame:
    """Stack metric columns into ``metric, value`` rows."""
    keys = keys or [c for c in wide.columns if c not in metrics]
    return wide.unpivot(keys, metrics, metric, value)


def measure_totals(
    reporting: DataFrame,
    entity: str = "country_name",
    period: str = "year",
    metrics: dict[str, str] | None = None,
    missing: str = "zero",
) -> DataFrame:
    """Long form of :func:`measure_totals_wide`: ``entity, period, metric, value``."""
    metrics = metrics or REPORT_METRICS
    wide = measure_totals_wide(reporting, entity, period, metrics, missing)
    return to_long(wide, list(metrics), [entity, period])


def kpi_table(reporting: DataFrame, entity: str = "country_name", period: str = "year") -> DataFrame:
    """KPI figures of every selection: totals, mean GDP share and the card labels.

    gdp, receipts, arrivals and spend (receipts per arrival) are sums, 0 when
    no value; gdp_share is the mean of the non-NULL receipts share of GDP,
    NULL when none.
    """
    agg = reporting.groupBy(entity, period).agg(
        _total("receipts", "zero").alias("receipts"),
        _total("gdp", "zero").alias("gdp"),
        _total("arrivals", "zero").alias("arrivals"),
        _total("rcpt_per_arvl", "zero").alias("spend"),
        F.avg("rcpt_per_gdp").alias("gdp_share"),
    )
    return agg.withColumns(
        {
            "receipts_label": labels.receipts_card("receipts", "gdp_share"),
            "gdp_label": labels.gdp_card("gdp"),
            "arrivals_label": labels.arrivals_card("arrivals"),
            "spend_label": labels.spend_card("spend"),
        }
    )


def kpi_totals(reporting: DataFrame, entity: str = "country_name", period: str = "year") -> DataFrame:
    """Sums of GDP, receipts, arrivals and spend per selection, 0 when no value."""
    return reporting.groupBy(entity, period).agg(
        _total("gdp", "zero").alias("gdp"),
        _total("receipts", "zero").alias("receipts"),
        _total("arrivals", "zero").alias("arrivals"),
        _total("rcpt_per_arvl", "zero").alias("spend"),
    )


def kpi_mean(reporting: DataFrame, entity: str = "country_name", period: str = "year") -> DataFrame:
    """Mean receipts share of GDP (a percent) per selection, NULL when none."""
    return reporting.groupBy(entity, period).agg(F.avg("rcpt_per_gdp").alias("gdp_share"))


def distinct_entities(
    reporting: DataFrame, entity: str = "country_name", code: str = "country_code"
) -> DataFrame:
    """The names a report can be selected for, with how many codes carry each."""
    return reporting.groupBy(entity).agg(F.count_distinct(code).alias("codes"))


def distinct_periods(reporting: DataFrame, period: str = "year") -> DataFrame:
    """Reportable periods newest first, with their position and a latest flag.

    The window runs over the distinct periods only, whose number is bounded
    by the period range, not by the data.
    """
    periods = reporting.select(period).distinct()
    newest = Window.orderBy(F.col(period).desc())
    return periods.select(
        period,
        F.row_number().over(newest).cast("int").alias("position"),
    ).withColumn("is_latest", F.col("position") == 1)


def series_extent(
    long: DataFrame,
    entity: str = "country_name",
    period: str = "year",
    metric: str = "metric",
    value: str = "value",
) -> DataFrame:
    """First period, last period and peak value of each entity's metric series."""
    return long.groupBy(entity, metric).agg(
        F.min(period).alias("first_year"),
        F.max(period).alias("last_year"),
        F.max(value).alias("peak"),
    )


def group_report(reporting: DataFrame, economies: DataFrame) -> DataFrame:
    """Yearly totals and ratios per region, income class, both together and the world.

    ``level`` names the grouping, which tells a region that is NULL from a total over
    all regions. Sums are NULL without any value. ``spend`` (receipts per arrival)
    and ``gdp_share`` (receipts in percent of GDP) divide totals over the rows that have
    both parts, and are never sums or means of ratios. The four levels are one
    aggregation over grouping sets with partial sums before its shuffle.
    """
    rows = reporting.join(economies.select(F.col("id").alias("country_code"), "region"), "country_code", "left")
    both = lambda part, other: F.sum(F.when(F.col(other).isNotNull(), F.col(part)))
    levels = {3: "world", 1: "region", 2: "income", 0: "region_income"}
    sets = [["year"], ["year", "region"], ["year", "income_level"], ["year", "region", "income_level"]]
    grouped = rows.groupingSets(sets, "year", "region", "income_level").agg(
        F.grouping("region").alias("__no_region"),
        F.grouping("income_level").alias("__no_income"),
        F.count_distinct("country_code").alias("economies"),
        F.sum("receipts").alias("receipts"),
        F.sum("arrivals").alias("arrivals"),
        F.sum("gdp").alias("gdp"),
        F.try_divide(both("receipts", "arrivals"), both("arrivals", "receipts")).alias("spend"),
        (F.try_divide(both("receipts", "gdp"), both("gdp", "receipts")) * 100).alias("gdp_share"),
    )
    place = F.col("__no_region") * 2 + F.col("__no_income")
    level = F.create_map(*[F.lit(x) for pair in levels.items() for x in pair])[place.cast("int")]
    return grouped.select(
        level.alias("level"), "region", "income_level", "year", "economies", "receipts", "arrivals", "gdp", "spend", "gdp_share"
    )
