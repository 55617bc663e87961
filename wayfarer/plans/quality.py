"""Data-quality reports over the landed tables and the built panel.

They answer what a data team asks before publishing a refresh: how complete
is each source series, what did each release revise, and how does a fresh
build differ from what is published.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.config import FIRST_YEAR, LAST_YEAR, MEASURES, PANEL_COLUMNS, PANEL_SERIES
from wayfarer.functions.arithmetic import differs, normalize_missing, safe_divide, safe_percent
from wayfarer.operators.enrich import is_classified
from wayfarer.operators.ranking import group_medians
from wayfarer.operators.reshape import unpivot_periods
from wayfarer.operators.vintages import vintage_struct, with_year
from wayfarer.session import ensure_checkpoint_dir


def series_coverage(
    extract: DataFrame,
    series: dict[str, str] | None = None,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Per (economy, series): how many years hold a value, and the first and last of them.

    A year counts as observed when any row of the key has a non-NULL,
    non-NaN value in it (repeated rows are copies or revisions of one cell).
    One aggregation with a count per year column, partially aggregated
    before its shuffle, so repeated keys never gather in one task.
    """
    series = series or PANEL_SERIES
    years = list(range(first_year, last_year + 1))
    rows = extract.where(F.col("series").isin(list(series)))
    counts = rows.groupBy("economy", "series").agg(
        *[F.count(normalize_missing(f"YR{y}")).alias(f"n{y}") for y in years]
    )
    observed = F.filter(
        F.array(*[F.when(F.col(f"n{y}") > 0, F.lit(y)) for y in years]), lambda y: y.isNotNull()
    )
    return counts.select(
        "economy",
        "series",
        F.size(observed).cast("int").alias("observed_years"),
        F.array_min(observed).alias("first_year"),
        F.array_max(observed).alias("last_year"),
        (F.lit(len(years)) - F.size(observed)).cast("int").alias("missing_years"),
    )


def release_date(ts: str = "released_at") -> F.Column:
    """The UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / F.lit(86400)).cast("int"))


def revision_report(log: DataFrame) -> DataFrame:
    """Per release day: cells published, and how many were new, changed or unchanged.

    Releases come out on a day (``released_at``'s UTC date). A cell's value
    in a release is its latest message of that day by (released_at,
    landed_at, msg_id); redeliveries do not matter as a copy never changes a
    maximum. Each cell's releases are then compared in order: the first is
    new, a later one changed when its value differs from the previous
    release's (NULL-safe). The per-cell window holds one row per release of
    the cell, bounded by the number of releases, not by how often a release
    repeats a cell.
    """
    cells = with_year(log).where(F.col("year").isNotNull()).withColumn("release", release_date())
    per_release = cells.groupBy("economy", "series", "year", "release").agg(
        F.max(
            F.struct("released_at", "landed_at", "msg_id", normalize_missing("value").alias("value"))
        ).getField("value").alias("value")
    )
    order = Window.partitionBy("economy", "series", "year").orderBy("release")
    prev = F.lag("value").over(order)
    first = F.row_number().over(order) == 1
    flagged = per_release.select(
        "release",
        first.alias("is_new"),
        (~first & ~prev.eqNullSafe(F.col("value"))).alias("is_changed"),
    )
    return flagged.groupBy("release").agg(
        F.count(F.lit(1)).alias("cells"),
        F.sum(F.col("is_new").cast("long")).alias("new_cells"),
        F.sum(F.col("is_changed").cast("long")).alias("changed_cells"),
        F.sum((~F.col("is_new") & ~F.col("is_changed")).cast("long")).alias("unchanged_cells"),
    )


def first_release_error(log: DataFrame) -> DataFrame:
    """Per economy and series, how far first published figures lie from the current ones.

    A cell's first figure is its earliest vintage with a value. ``withdrawn`` counts cells whose current
    value is NULL; ``compared`` those with a first figure other than 0 that a later message has replaced.
    ``bias_pct`` and ``error_pct`` are the mean signed and absolute deviation over them, in percent of the first figure.
    First and current vintage come from one aggregation with partial results before its shuffle.
    """
    cells = with_year(log).where(F.col("year").isNotNull()).groupBy("economy", "series", "year").agg(
        F.min(F.when(normalize_missing("value").isNotNull(), vintage_struct())).alias("first"),
        F.max(vintage_struct()).alias("now"),
    )
    first, now = F.col("first.value"), F.col("now.value")
    replaced = (first != 0) & (F.col("now.msg_id") != F.col("first.msg_id"))
    deviation = F.when(replaced, 100 * (now - first) / F.abs(first))
    return cells.groupBy("economy", "series").agg(
        F.count(deviation).alias("compared"),
        F.count_if(first.isNotNull() & now.isNull()).alias("withdrawn"),
        F.avg(deviation).alias("bias_pct"),
        F.avg(F.abs(deviation)).alias("error_pct"),
    )


def suspect_changes(
    extract: DataFrame,
    series: dict[str, str] | None = None,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    least_score: float = 6.0,
) -> DataFrame:
    """Yearly changes of the source's figures that stand far out from all other economies' changes.

    A change is the difference of two neighbouring years' values over their sum, so a drop to 0 counts
    like any other and scale doesn't matter. Its score is the distance from the median change of the series and
    year, in median distances. Changes that all economies share are typical and not listed.

    Repeated rows are averaged while they still hold all years, so one shuffle serves the comparison of years too.
    The changes are checkpointed, as both medians and the result read them. Medians go to every task: there is
    one per series and year asked for, however many economies report.
    """
    keys, columns = ["series", "year"], [f"YR{y}" for y in range(first_year, last_year + 1)]
    rows = extract.where(F.col("series").isin(list(series or PANEL_SERIES)))
    means = rows.groupBy("economy", "series").agg(*[F.avg(normalize_missing(c)).alias(c) for c in columns])
    cells = unpivot_periods(means, ["economy", "series"], columns)
    t = Window.partitionBy("economy", "series").orderBy("year")
    pairs = cells.where("value is not null").withColumns(
        {"previous_value": F.lag("value").over(t), "year_before": F.lag("year").over(t)}
    )
    total = F.col("value") + F.col("previous_value")
    changes = pairs.where("year_before = year - 1 and value >= 0 and previous_value >= 0").where(total > 0)
    changes = changes.withColumn("change", (F.col("value") - F.col("previous_value")) / total).drop("year_before")
    ensure_checkpoint_dir(extract.sparkSession)
    changes = changes.checkpoint()
    typical = group_medians(changes, keys, "change", "typical_change")
    apart = changes.join(F.broadcast(typical), keys).withColumn("apart", F.abs(F.col("change") - F.col("typical_change")))
    spread = group_medians(apart, keys, "apart", "spread").where("spread >= 1e-9")
    score = (F.col("change") - F.col("typical_change")) / F.col("spread")
    scored = apart.join(F.broadcast(spread), keys).withColumn("score", score).where(F.abs("score") > least_score)
    return scored.select("economy", *keys, "previous_value", "value", "change", "typical_change", "score")


def panel_diff(published: DataFrame, fresh: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Keys added, removed or changed by a fresh build, with the columns that changed.

    ``changed_columns`` lists, comma-separated in panel order, the columns
    whose values differ (NULL-safe, exact). Unchanged keys are left out.
    """
    keys = keys or ["country_code", "year"]
    values = [c for c in PANEL_COLUMNS if c not in keys]
    old = published.select(*keys, *[F.col(c).alias(f"old_{c}") for c in values], F.lit(True).alias("__old"))
    new = fresh.select(*keys, *[F.col(c).alias(f"new_{c}") for c in values], F.lit(True).alias("__new"))
    joined = old.join(new, keys, "full_outer")
    differing = F.filter(
        F.array(*[F.when(~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")), F.lit(c)) for c in values]),
        lambda c: c.isNotNull(),
    )
    status = (
        F.when(F.col("__old").isNull(), F.lit("added"))
        .when(F.col("__new").isNull(), F.lit("removed"))
        .when(F.size(differing) > 0, F.lit("changed"))
    )
    out = joined.select(
        *keys,
        status.alias("status"),
        F.when(status == "changed", F.array_join(differing, ",")).alias("changed_columns"),
    )
    return out.where(F.col("status").isNotNull())


def panel_rules(tolerance: float = 1e-6) -> dict[str, Column]:
    """The data dictionary as conditions that are true for a row that breaks the rule.

    The stored ratios must be what the row's indicators give, indicators must not
    be negative and an income class must be present. NULL indicators alone break
    no rule. Expects NaN to be NULL already.
    """
    negative = F.lit(False)
    for measure in MEASURES:
        negative = negative | F.coalesce(F.col(measure) < 0, F.lit(False))
    return {
        "rcpt_per_arvl": differs("rcpt_per_arvl", safe_divide("receipts", "arrivals"), tolerance),
        "rcpt_per_gdp": differs("rcpt_per_gdp", safe_percent("receipts", "gdp"), tolerance),
        "arvl_per_pop": differs("arvl_per_pop", safe_divide("arrivals", "population"), tolerance),
        "negative": negative,
        "unclassified": ~is_classified(),
    }


def check_panel(panel: DataFrame) -> DataFrame:
    """Every panel row with ``rules``, the names of the rules that it breaks; empty for a clean row.

    Besides :func:`panel_rules`, ``shared_name`` marks classified rows whose name stands on
    another classified code in the same year, as reports by name would pool them. Such names
    are found by comparing the smallest and the largest code per name and year, which
    aggregates partially before the shuffle, and only they are joined back.
    """
    numbers = [f.name for f in panel.schema.fields if f.dataType.typeName() == "double"]
    clean = panel.withColumns({c: normalize_missing(c) for c in numbers})
    shared = (
        panel.where(is_classified())
        .groupBy("country_name", "year")
        .agg(F.min("country_code").alias("low"), F.max("country_code").alias("high"))
        .where("low != high")
        .select("country_name", "year", F.lit(True).alias("__shared"))
    )
    rules = panel_rules() | {"shared_name": F.col("__shared").isNotNull() & is_classified()}
    broken = F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules.items()]))
    return clean.join(shared, ["country_name", "year"], "left").select(*panel.columns, broken.alias("rules"))
