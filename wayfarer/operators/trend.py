"""Trends and growth of metric series, for every entity at once.

A series is the rows of one (entity, metric), ordered by period. "Previous"
means the preceding row present, however many periods back. Windows are
partitioned by (entity, metric), so a partition holds at most one row per
period and stays small however large the table grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _series_window(entity: str, metric: str | None, period: str) -> Window:
    """Rows of one series in period order; ``metric=None`` when the table holds one metric."""
    return Window.partitionBy(*[c for c in (entity, metric) if c]).orderBy(period)


def previous_value(
    long: DataFrame,
    entity: str = "country_name",
    metric: str | None = "metric",
    period: str = "year",
    value: str = "value",
) -> DataFrame:
    """Add ``previous_value``: the value of the preceding period present, NULL first."""
    t = _series_window(entity, metric, period)
    return long.withColumn("previous_value", F.lag(value).over(t))


def period_ratio(
    long: DataFrame,
    entity: str = "country_name",
    metric: str | None = "metric",
    period: str = "year",
    value: str = "value",
) -> DataFrame:
    """Add ``previous_value`` and ``ratio`` = value / previous (1.1 means ten percent up).

    The ratio is NULL when the previous value is NULL or 0. With
    ``metric=None`` the series are partitioned by entity alone, which lets a
    following per-entity aggregation reuse the same shuffle.
    """
    withprev = previous_value(long, entity, metric, period, value)
    return withprev.withColumn("ratio", F.try_divide(F.col(value), F.col("previous_value")))


def trend_series(
    long: DataFrame,
    entity: str = "country_name",
    metric: str = "metric",
    period: str = "year",
) -> DataFrame:
    """Chronological series with ``position`` 1 for the earliest period present."""
    t = _series_window(entity, metric, period)
    return long.withColumn("position", F.row_number().over(t).cast("int"))


def trend_table(
    long: DataFrame,
    entity: str = "country_name",
    metric: str = "metric",
    period: str = "year",
    value: str = "value",
    change_metrics: list[str] | None = None,
) -> DataFrame:
    """Position, previous value and change factor of every series row.

    Metrics outside ``change_metrics`` get NULL previous value and ratio,
    as the dashboard reports changes only for receipts, arrivals and spend.
    """
    change_metrics = change_metrics or ["receipts", "arrivals", "spend"]
    t = _series_window(entity, metric, period)
    has_change = F.col(metric).isin(change_metrics)
    prev = F.when(has_change, F.lag(value).over(t))
    return long.select(
        entity,
        metric,
        period,
        value,
        F.row_number().over(t).cast("int").alias("position"),
        prev.alias("previous_value"),
        F.when(has_change, F.try_divide(F.col(value), prev)).alias("ratio"),
    )


def trim_endpoints(
    long: DataFrame,
    entity: str = "country_name",
    metric: str = "metric",
    period: str = "year",
) -> DataFrame:
    """Drop the first and the last row of every series, by position."""
    t = _series_window(entity, metric, period)
    whole = Window.partitionBy(entity, metric)
    return (
        long.withColumn("__rn", F.row_number().over(t))
        .withColumn("__n", F.count(F.lit(1)).over(whole))
        .where((F.col("__rn") > 1) & (F.col("__rn") < F.col("__n")))
        .drop("__rn", "__n")
    )


def _growth_from_parts(n: Column, kept: Column, bad: Column, zero: Column, mean_log: Column) -> Column:
    return (
        F.when(n < 3, F.lit(None).cast("double"))
        .when(bad > 0, F.lit(None).cast("double"))
        .when(zero > 0, F.lit(-100.0))
        .otherwise((F.exp(mean_log) - F.lit(1.0)) * F.lit(100.0))
    )


def _growth_parts(
    long: DataFrame, entity: str, metric: str, period: str, value: str
) -> DataFrame:
    """Series rows tagged with the period ratio and whether it is a kept ratio."""
    t = _series_window(entity, metric, period)
    whole = Window.partitionBy(entity, metric)
    rn = F.row_number().over(t)
    n = F.count(F.lit(1)).over(whole)
    prev = F.lag(value).over(t)
    tagged = long.select(
        entity,
        metric,
        period,
        value,
        F.try_divide(F.col(value), prev).alias("__ratio"),
        ((rn > 1) & (rn < n)).alias("__kept"),
    )
    # The mean of the logs adds them in period order, so reruns give identical numbers.
    in_order = t.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    r = F.col("__ratio")
    return tagged.withColumn("__series_mean_log", F.avg(F.when(F.col("__kept") & (r > 0), F.ln(r))).over(in_order))


def _growth_aggregates(value: str, period: str) -> list[Column]:
    kept = F.col("__kept")
    r = F.col("__ratio")
    return [
        F.count(F.lit(1)).alias("__n"),
        F.sum(F.when(kept, 1).otherwise(0)).alias("__kept_n"),
        F.sum(F.when(kept & (r.isNull() | (r < 0)), 1).otherwise(0)).alias("__bad"),
        F.sum(F.when(kept & (r == 0), 1).otherwise(0)).alias("__zero"),
        F.max("__series_mean_log").alias("__mean_log"),
    ]


def _growth_column() -> Column:
    return _growth_from_parts(
        F.col("__n"), F.col("__kept_n"), F.col("__bad"), F.col("__zero"), F.col("__mean_log")
    ).alias("growth_pct")


def geometric_growth(
    long: DataFrame,
    entity: str = "country_name",
    metric: str = "metric",
    period: str = "year",
    value: str = "value",
) -> DataFrame:
    """Geometric-mean growth in percent per series, leaving out the final period.

    For values v1..vn the kept ratios are v2/v1 .. v(n-1)/v(n-2). Fewer than
    three rows, a kept ratio with a zero or missing divisor, or a negative
    one give NULL; a zero ratio gives -100; otherwise the result is
    (geometric mean of the kept ratios - 1) x 100. Short series keep their row.
    """
    parts = _growth_parts(long, entity, metric, period, value)
    return parts.groupBy(entity, metric).agg(*_growth_aggregates(value, period)).select(
        entity, metric, _growth_column()
    )


def growth_summary(
    long: DataFrame,
    entity: str = "country_name",
    metric: str = "metric",
    period: str = "year",
    value: str = "value",
) -> DataFrame:
    """Extent, peak and geometric growth of every series in one aggregation."""
    parts = _growth_parts(long, entity, metric, period, value)
    return parts.groupBy(entity, metric).agg(
        F.min(period).alias("first_year"),
        F.max(period).alias("last_year"),
        F.max(value).alias("peak"),
        *_growth_aggregates(value, period),
    ).select(entity, metric, "first_year", "last_year", "peak", _growth_column())


def cagr(
    long: DataFrame,
    entity: str = "country_code",
    metric: str = "metric",
    period: str = "year",
    value: str = "value",
) -> DataFrame:
    """Compound growth in percent from the first to the last non-NULL value.

    ``((last / first) ^ (1 / (count - 1)) - 1) x 100`` with ``count`` the
    number of non-NULL values, not elapsed periods. Fewer than two values, a
    first value of 0 or a negative ratio give NULL. The last period counts.
    """
    present = F.col(value).isNotNull()
    point = F.when(present, F.struct(F.col(period).alias("p"), F.col(value).alias("v")))
    agg = long.groupBy(entity, metric).agg(
        F.count(value).alias("__count"),
        F.min(point).getField("v").alias("__first"),
        F.max(point).getField("v").alias("__last"),
    )
    ratio = F.try_divide(F.col("__last"), F.col("__first"))
    growth = (
        F.when(F.col("__count") < 2, F.lit(None).cast("double"))
        .when(F.col("__first") == 0, F.lit(None).cast("double"))
        .when(ratio < 0, F.lit(None).cast("double"))
        .otherwise(
            (F.pow(ratio, F.lit(1.0) / (F.col("__count") - 1).cast("double")) - F.lit(1.0))
            * F.lit(100.0)
        )
    )
    return agg.select(entity, metric, growth.alias("cagr_pct"))


def shock_impact(
    long: DataFrame,
    end_period: int,
    shock_period: int,
    entity: str = "country_name",
    metric: str = "metric",
    period: str = "year",
    value: str = "value",
) -> DataFrame:
    """Growth up to an explicit last normal period, and the gap of an abnormal one after it.

    Periods without a value are left out; a genuine 0 stays. ``growth_pct`` is the
    geometric mean of each value's ratio to the one before it, up to and
    including ``end_period``: NULL without a ratio, with a zero divisor or a negative
    ratio, otherwise -100 with a zero ratio. ``expected_value`` carries the end period's value one
    growth step on, and ``gap_pct`` is how far the shock period's value lies from it.
    Every series keeps its row.
    """
    t = _series_window(entity, metric, period)
    previous = F.last(value, ignorenulls=True).over(t.rowsBetween(Window.unboundedPreceding, -1))
    counts = F.col(value).isNotNull() & (F.col(period) <= end_period)
    steps = long.select(
        entity,
        metric,
        period,
        value,
        (counts & previous.isNotNull()).alias("__step"),
        F.when(counts, F.try_divide(F.col(value), previous)).alias("__ratio"),
    )
    ratio, step = F.col("__ratio"), F.col("__step")
    in_order = t.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    logs = steps.withColumn("__mean_log", F.avg(F.when(ratio > 0, F.ln(ratio))).over(in_order))
    at = lambda p: F.max(F.when(F.col(period) == p, F.col(value)))
    growth = (
        F.when(F.count_if(step) == 0, F.lit(None).cast("double"))
        .when(F.count_if(step & (ratio.isNull() | (ratio < 0))) > 0, F.lit(None).cast("double"))
        .when(F.count_if(ratio == 0) > 0, F.lit(-100.0))
        .otherwise((F.exp(F.max("__mean_log")) - 1) * 100)
    )
    found = logs.groupBy(entity, metric).agg(
        growth.alias("growth_pct"), at(end_period).alias("base_value"), at(shock_period).alias("shock_value")
    )
    expected = F.col("base_value") * (1 + F.col("growth_pct") / 100)
    return found.withColumn("expected_value", expected).withColumn(
        "gap_pct", (F.try_divide("shock_value", "expected_value") - 1) * 100
    )
