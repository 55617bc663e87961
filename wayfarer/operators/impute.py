"""Gap filling of one series from a companion series of the same entity.

A missing target value becomes ``companion x mean(target) / mean(companion)``,
each mean over that series' own non-NULL periods of the entity. The means are
window aggregates over the entity, so all entities are filled at once in one
pass, without loops or joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ratio_factor(
    target: str, companion: str, entity: str | list[str], order: str | None = None
) -> Column:
    """mean(target) / mean(companion) over the entity; NULL for a NULL mean or a zero divisor.

    With ``order`` (the period column) the means add the entity's values in
    period order, so the floating-point result does not depend on the order
    rows arrive in after a shuffle and a rerun gives identical numbers.
    """
    e = Window.partitionBy(*([entity] if isinstance(entity, str) else entity))
    if order:
        e = e.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return F.try_divide(F.avg(target).over(e), F.avg(companion).over(e))


def ratio_impute(
    df: DataFrame,
    target: str,
    companion: str,
    entity: str | list[str] = "economy",
    output: str | None = None,
    flag: str | None = None,
    order: str | None = None,
) -> DataFrame:
    """Fill NULL ``target`` values from ``companion`` scaled by the ratio of means.

    Present values, zeros included, are kept. A period missing in both stays
    NULL. ``flag``, when given, names a boolean column that is true exactly
    where a NULL became a number. ``order`` names the period column that
    makes the means' summation order fixed.
    """
    output = output or target
    filled = F.coalesce(F.col(target), F.col(companion) * ratio_factor(target, companion, entity, order))
    out = df
    if flag:
        out = out.withColumn("__was_missing", F.col(target).isNull())
    out = out.withColumn(output, filled)
    if flag:
        out = out.withColumn(flag, F.col("__was_missing") & F.col(output).isNotNull()).drop(
            "__was_missing"
        )
    return out


def mutual_impute(
    df: DataFrame,
    arrivals: str = "arrivals",
    receipts: str = "receipts",
    entity: str | list[str] = "economy",
    flags: bool = False,
    order: str | None = "year",
) -> DataFrame:
    """Fill arrivals from receipts, then receipts from the filled arrivals.

    The second pass sees the arrivals of the first, so its factor is
    ``mean(receipts) / mean(filled arrivals)``. Both passes are windows over
    the same entity partitioning and share one shuffle. With ``flags``,
    ``<arrivals>_imputed`` and ``<receipts>_imputed`` tell which values were filled.
    """
    if order and order not in df.columns:
        order = None
    first = ratio_impute(df, arrivals, receipts, entity, flag=f"{arrivals}_imputed" if flags else None, order=order)
    return ratio_impute(
        first, receipts, arrivals, entity, flag=f"{receipts}_imputed" if flags else None, order=order
    )


def imputation_backtest(cells: DataFrame, arrivals: str = "arrivals", receipts: str = "receipts") -> DataFrame:
    """How far filled values lie from observed ones, by hiding each observed value in turn.

    ``cells`` holds one row per ``economy`` and ``year``. For each observed value
    the estimate is what :func:`mutual_impute` would put in its place. The
    means without the hidden value come from window sums over the economy's
    other years, so nothing is refitted. Hiding a receipt also changes the
    arrivals that are filled from receipts, and they count in the estimate's own
    factor. Returns ``economy, series`` (the column's name), ``observed``,
    ``scored`` (observed values other than 0 with an estimate) and ``error_pct``, the
    mean absolute error in percent over the scored values.
    """
    in_order = Window.partitionBy("economy").orderBy("year")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    after = in_order.rowsBetween(1, Window.unboundedFollowing)
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    a, r = F.col(arrivals), F.col(receipts)
    lone = F.when(a.isNull(), r)

    def others(c: Column, fold=F.sum) -> Column:
        """The sum or count over the economy's other years; adding two sides loses no digits."""
        return F.coalesce(fold(c).over(before), F.lit(0)) + F.coalesce(fold(c).over(after), F.lit(0))

    sums = cells.select(
        "economy",
        a.alias("a"),
        r.alias("r"),
        F.avg(a).over(whole).alias("mean_a"),
        F.avg(r).over(whole).alias("mean_r"),
        F.try_divide(others(a), others(a, F.count)).alias("other_a"),
        F.try_divide(others(r), others(r, F.count)).alias("other_r"),
        F.sum(a).over(whole).alias("sum_a"),
        F.count(a).over(whole).alias("n_a"),
        others(lone).alias("sum_lone"),
        others(lone, F.count).alias("n_lone"),
    )
    fill = F.try_divide("mean_a", "other_r")
    filled_mean = F.when(fill.isNull(), F.col("mean_a")).otherwise(
        (F.col("sum_a") + F.col("sum_lone") * fill) / (F.col("n_a") + F.col("n_lone"))
    )
    trials = F.array(
        F.struct(
            F.lit(arrivals).alias("series"),
            F.col("a").alias("value"),
            (F.col("r") * F.try_divide("other_a", "mean_r")).alias("estimate"),
        ),
        F.struct(
            F.lit(receipts).alias("series"),
            F.col("r").alias("value"),
            (F.col("a") * F.try_divide(F.col("other_r"), filled_mean)).alias("estimate"),
        ),
    )
    tried = sums.select("economy", F.inline(trials)).where("value is not null")
    error = F.when(F.col("value") != 0, 100 * F.abs(F.col("estimate") - F.col("value")) / F.abs("value"))
    return tried.groupBy("economy", "series").agg(
        F.count("*").alias("observed"), F.count(error).alias("scored"), F.avg(error).alias("error_pct")
    )
