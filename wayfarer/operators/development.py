"""How tourism develops from year to year: what drives a change, and indexes that coverage doesn't distort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.config import FIRST_YEAR, LAST_YEAR
from wayfarer.functions.arithmetic import normalize_missing


def _yearly(reporting: DataFrame, *more: str) -> DataFrame:
    """One row per economy and year; copies of a key collapse before the shuffle."""
    measures = [F.max(normalize_missing(m)).alias(m) for m in ("arrivals", "receipts")]
    return reporting.groupBy("country_code", "year", *more).agg(*measures)


def receipts_drivers(reporting: DataFrame) -> DataFrame:
    """Each yearly change in receipts, split into visitor numbers and spending per visitor.

    Economies count where both the year and the calendar year before have receipts and
    arrivals above 0. Each effect weighs its own change by the mean level of the other, so the two add up to
    the change. ``growth_points`` is the economy's share in the growth, in percent, of all that count in the year.
    """
    rows = _yearly(reporting).where("receipts is not null and arrivals > 0")
    t = Window.partitionBy("country_code").orderBy("year")
    rows = rows.select(
        "country_code",
        "year",
        *[c for m in ("receipts", "arrivals") for c in (m, F.lag(m).over(t).alias(f"{m}_before"))],
        F.lag("year").over(t).alias("year_before"),
    ).where("year_before = year - 1")
    spend, before = F.col("receipts") / F.col("arrivals"), F.col("receipts_before") / F.col("arrivals_before")
    totals = rows.groupBy("year").agg(F.sum("receipts_before").alias("total_before"))
    change = F.col("receipts") - F.col("receipts_before")
    return rows.join(totals, "year").select(
        "country_code",
        "year",
        change.alias("change"),
        ((F.col("arrivals") - F.col("arrivals_before")) * (spend + before) / 2).alias("visitor_effect"),
        ((spend - before) * (F.col("arrivals") + F.col("arrivals_before")) / 2).alias("spend_effect"),
        F.try_divide(100 * change, F.col("total_before")).alias("growth_points"),
    )


def tourism_index(
    reporting: DataFrame, economies: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Chained indexes of receipts and arrivals for the world and each region, 100 in the first year.

    Growth between two years counts only economies with a value in both, so one that starts or
    stops reporting doesn't move the index. A year without such economies, or after a total of 0, has no growth,
    and from then on there is no index. Every group has a row for each year.
    """
    regions = economies.select(F.col("id").alias("country_code"), "region")
    rows = _yearly(reporting.where(F.col("year").between(first_year, last_year))).join(regions, "country_code", "left")
    levels = F.array(
        F.struct(F.lit("world").alias("level"), F.lit(None).cast("string").alias("region")),
        F.struct(F.lit("region").alias("level"), F.col("region")),
    )
    metrics = ["receipts", "arrivals"]
    t = Window.partitionBy("country_code", "metric").orderBy("year")
    long = rows.unpivot(["country_code", "region", "year"], metrics, "metric", "value").where("value is not null")
    matched = long.withColumns({"before": F.lag("value").over(t), "year_before": F.lag("year").over(t)})
    matched = matched.where("year_before = year - 1").select("metric", "year", "value", "before", F.inline(levels))
    growth = matched.groupBy("level", F.col("region").alias("group_region"), "metric", "year").agg(
        F.count("*").alias("matched"), F.try_divide(F.sum("value"), F.sum("before")).alias("ratio")
    )
    years = F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year")
    groups = rows.select("region").distinct().select(F.inline(levels)).distinct()
    groups = groups.select("*", F.explode(F.array(*map(F.lit, metrics))).alias("metric")).select("*", years)
    found = groups.join(
        growth.withColumnRenamed("level", "group_level").withColumnsRenamed({"metric": "group_metric", "year": "group_year"}),
        (F.col("level") == F.col("group_level")) & F.col("region").eqNullSafe(F.col("group_region"))
        & (F.col("metric") == F.col("group_metric")) & (F.col("year") == F.col("group_year")),
        "left",
    )
    so_far = Window.partitionBy("level", "region", "metric").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    later = F.col("year") > first_year
    broken = F.max(later & F.col("ratio").isNull()).over(so_far)
    return found.select(
        "level",
        "region",
        "metric",
        "year",
        F.coalesce("matched", F.lit(0)).alias("economies"),
        ((F.col("ratio") - 1) * 100).alias("growth_pct"),
        F.when(~broken, 100 * F.coalesce(F.product("ratio").over(so_far), F.lit(1.0))).alias("index"),
    )


def tourism_forecast(reporting: DataFrame, last_year: int, least_years: int = 4) -> DataFrame:
    """Arrivals and receipts of the year after ``last_year``, forecast from the years up to it.

    An economy's values follow a line in logarithms, a constant yearly growth, and single years scatter around it;
    the line's next point forecasts better than the last value. Series with fewer than ``least_years`` positive values,
    or that ended at 0 or below, keep their last value, and none falls below 0. ``actual`` is what the forecast year
    really had, NULL if nothing is stored. Later years have no part in the forecast.
    """
    rows = _yearly(reporting).unpivot(["country_code", "year"], ["arrivals", "receipts"], "metric", "value")
    rows = rows.where(F.col("value").isNotNull())
    # Years count from the forecast year, so that the line's height there is its intercept.
    ahead = F.col("year") - F.lit(last_year + 1)
    known = ahead < 0
    log = F.when(known & (F.col("value") > 0), F.ln("value"))
    series = rows.groupBy("country_code", "metric").agg(
        F.max(F.when(known, F.struct("year", "value"))).getField("value").alias("last_value"),
        F.regr_intercept(log, ahead.cast("double")).alias("line"),
        F.count(log).alias("years"),
        F.max(F.when(ahead == 0, F.col("value"))).alias("actual"),
    )
    on_line = (F.col("years") >= least_years) & (F.col("last_value") > 0)
    forecast = F.when(on_line, F.exp("line")).otherwise(F.greatest("last_value", F.lit(0.0)))
    return series.where("last_value is not null").select("country_code", "metric", "last_value", forecast.alias("forecast"), "actual")
