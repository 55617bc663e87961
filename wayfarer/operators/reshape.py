"""Reshaping between the wide extract, long observations and the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.config import PANEL_SERIES
from wayfarer.functions.arithmetic import normalize_missing
from wayfarer.functions.periods import parse_period


def unpivot_periods(
    wide: DataFrame,
    keys: list[str] | None = None,
    period_columns: list[str] | None = None,
    period: str = "year",
    value: str = "value",
) -> DataFrame:
    """Turn ``YR<year>`` columns into rows of ``keys, year, value``.

    Every input row yields one row per period column, NULL cells included,
    so repeated input rows stay repeated. The integer year is read from the
    column name; NaN becomes NULL. The rows come from a generator (``inline``
    of an array of structs), which keeps the input's partitioning, so a
    following aggregation or window on the same keys needs no new shuffle.
    """
    keys = keys or ["economy", "series"]
    period_columns = period_columns or [c for c in wide.columns if c not in keys]
    cells = F.array(
        *[
            F.struct(
                parse_period(F.lit(c)).alias(period),
                normalize_missing(c).alias(value),
            )
            for c in period_columns
        ]
    )
    return wide.select(*keys, F.inline(cells))


def pivot_indicators(
    long: DataFrame,
    series: dict[str, str] | None = None,
    entity: str = "economy",
    period: str = "year",
    series_col: str = "series",
    value: str = "value",
) -> DataFrame:
    """One row per entity and period, one column per indicator.

    Repeated observations of a cell are averaged over their non-NULL values;
    entity-periods without any non-NULL value among the chosen series are
    absent, while a series missing everywhere still gets its (NULL) column,
    so the schema never depends on the data. The values are fixed, so no job
    runs to discover pivot columns.
    """
    series = series or PANEL_SERIES
    present = long.where(F.col(value).isNotNull() & F.col(series_col).isin(list(series)))
    return present.groupBy(entity, period).agg(
        *[
            F.avg(F.when(F.col(series_col) == code, F.col(value))).alias(name)
            for code, name in series.items()
        ]
    )


def standardize_columns(
    joined: DataFrame,
    renames: dict[str, str] | None = None,
    drop: list[str] | None = None,
) -> DataFrame:
    """Drop the duplicate join key and give the panel its published names."""
    renames = renames or {
        "economy": "country_code",
        "name": "country_name",
        "incomeLevel": "income_level",
    }
    drop = ["id"] if drop is None else drop
    return joined.drop(*drop).withColumnsRenamed(renames)
