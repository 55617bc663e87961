"""The observation log: period labels, redeliveries, vintages and quarantine.

The log is an append log of releases. Each release republishes the cells it
revises, a redelivered message repeats its whole row, and some period labels
do not read. Current cell values are the latest vintage by
(released_at, landed_at, msg_id). Taking the latest vintage is a ``max`` over
a struct, which Spark aggregates partially on the map side, so a hot economy
republished in every release never lands in one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.config import FIRST_YEAR, LAST_YEAR, PANEL_SERIES
from wayfarer.functions.arithmetic import normalize_missing
from wayfarer.functions.periods import parse_period


def vintage_struct(value: Column | None = None) -> Column:
    """Struct ordered like vintages: released_at, then landed_at, then msg_id."""
    v = normalize_missing("value") if value is None else value
    return F.struct(
        F.col("released_at").alias("released_at"),
        F.col("landed_at").alias("landed_at"),
        F.col("msg_id").alias("msg_id"),
        v.alias("value"),
    )


def with_year(log: DataFrame, period: str = "period", year: str = "year") -> DataFrame:
    """Add the integer year read from the period label (NULL when it does not read)."""
    return log.withColumn(year, parse_period(period))


def period_labels(log: DataFrame, period: str = "period") -> DataFrame:
    """Each distinct period label with its parsed year and its row count.

    The label is parsed once per distinct value, after the aggregation.
    """
    counts = log.groupBy(period).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(period, parse_period(period).alias("year"), "rows")


def latest_vintages(log: DataFrame, busy_rows: int = 100_000) -> DataFrame:
    """One row per (economy, series, year): the winning vintage and the vintage count.

    Redelivered messages count once: ``vintages`` counts distinct msg_id
    values. The winning value is kept even when NULL.

    Cells are dealt out whole, so each message is shuffled once. Only busy
    cells, which would crowd a task, are spread by message before they are
    counted, at the price of a second shuffle. They are found by counting
    rows per bucket of cells; a bucket with over ``busy_rows`` rows is busy.
    The number of buckets is fixed, so their list fits every task.
    """
    cell = ["economy", "series", "year"]
    rows = with_year(log).where(F.col("year").isNotNull()).withColumn("bucket", F.pmod(F.hash(*cell), F.lit(10_000)))
    busy = F.broadcast(rows.groupBy("bucket").count().where(F.col("count") > busy_rows).select("bucket"))
    whole = rows.join(busy, "bucket", "left_anti").drop("bucket").repartition(*cell)
    return _winners(whole).union(_winners(rows.join(busy, "bucket", "left_semi")))


def _winners(rows: DataFrame) -> DataFrame:
    agg = rows.groupBy("economy", "series", "year").agg(
        F.max(vintage_struct()).alias("w"),
        F.count_distinct("msg_id").alias("vintages"),
    )
    return agg.select(
        "economy",
        "series",
        "year",
        F.col("w.value").alias("value"),
        F.col("w.released_at").alias("released_at"),
        F.col("w.landed_at").alias("landed_at"),
        F.col("w.msg_id").alias("msg_id"),
        "vintages",
    )


def vintage_history(log: DataFrame) -> DataFrame:
    """Every value a cell ever had as its current one, with the time it was current.

    At any instant a cell's current message is the latest vintage among those
    landed by then. One row per message that was ever current: ``valid_from``
    is when it landed and ``valid_to`` when the next current message did, NULL
    for the present one, so a cell's periods neither overlap nor leave gaps.
    Older releases that land late never become current and are absent.

    Messages are first reduced to the best per cell and landing time, with
    partial aggregation before the shuffle. A message is then kept if it beats
    the running maximum of the earlier ones; both windows share one sort.
    """
    cells = with_year(log).where(F.col("year").isNotNull())
    landings = cells.groupBy("economy", "series", "year", "landed_at").agg(F.max(vintage_struct()).alias("w"))
    in_order = Window.partitionBy("economy", "series", "year").orderBy("landed_at")
    best_before = F.max("w").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    records = landings.withColumn("before", best_before).where(F.col("before").isNull() | (F.col("w") > F.col("before")))
    return records.select(
        "economy",
        "series",
        "year",
        F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(in_order).alias("valid_to"),
        F.col("w.value").alias("value"),
        F.col("w.released_at").alias("released_at"),
        F.col("w.msg_id").alias("msg_id"),
    )


def cells_at_instants(
    log: DataFrame,
    instants: list[int],
    series: dict[str, str] | None = None,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """The log as it stood at each of several instants, one row per instant, economy and year.

    ``instants`` are seconds since 1970 in ascending order; ``instant`` counts
    them from 0. The log is read once: each message is reduced to the latest
    vintage per cell and first instant that knows it, and only these few rows
    move, by economy. There the best vintage so far is carried forward and its
    bare values are spread over the instants, so work per economy that
    follows needs no further shuffle. Messages that land after the last
    instant are left out.
    """
    series = series or PANEL_SERIES
    known_from = F.lit(None).cast("int")
    for place, instant in reversed(list(enumerate(instants))):
        known_from = F.when(F.col("landed_at") <= F.timestamp_seconds(F.lit(instant)), F.lit(place)).otherwise(known_from)
    rows = (
        with_year(log)
        .where(F.col("series").isin(list(series)) & F.col("year").between(first_year, last_year))
        .withColumn("known_from", known_from)
        .where(F.col("known_from").isNotNull())
    )
    steps = rows.groupBy("economy", "year", "known_from").agg(
        *[F.max(F.when(F.col("series") == code, vintage_struct())).alias(name) for code, name in series.items()]
    )
    in_order = Window.partitionBy("economy", "year").orderBy("known_from")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = steps.repartition("economy").select(
        "economy",
        "year",
        "known_from",
        (F.lead("known_from", 1, len(instants)).over(in_order) - 1).alias("known_to"),
        *[F.max(name).over(so_far).getField("value").alias(name) for name in series.values()],
    )
    return states.select(
        F.explode(F.sequence("known_from", "known_to")).alias("instant"), "economy", "year", *series.values()
    )


def latest_cells_wide(
    log: DataFrame,
    series: dict[str, str] | None = None,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Latest vintages of the panel series, pivoted to one row per economy and year.

    Latest-vintage selection and the pivot are one aggregation: per
    (economy, year) each series column is the ``max`` of its vintage structs.
    Redeliveries need no separate pass, as a copy never changes a maximum.
    Rows whose period does not read or lies outside the range are left out.
    """
    series = series or PANEL_SERIES
    rows = (
        with_year(log)
        .where(F.col("series").isin(list(series)))
        .where(F.col("year").between(first_year, last_year))
    )
    agg = rows.groupBy("economy", "year").agg(
        *[
            F.max(F.when(F.col("series") == code, vintage_struct())).getField("value").alias(name)
            for code, name in series.items()
        ]
    )
    return agg


def quarantine_observations(
    log: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Messages whose period gives no usable year, once per msg_id, with the reason.

    ``unparsed`` when the label does not read as an integer, ``out_of_range``
    when the year lies outside the range. The filter runs before the
    per-message deduplication, so only the few bad rows are shuffled.
    """
    y = parse_period("period")
    bad = log.select(
        "msg_id",
        "economy",
        "series",
        "period",
        "value",
        "landed_at",
        F.when(y.isNull(), F.lit("unparsed"))
        .when(~y.between(first_year, last_year), F.lit("out_of_range"))
        .alias("reason"),
    ).where(F.col("reason").isNotNull())
    return bad.dropDuplicates(["msg_id"])


def extract_key_conflicts(extract: DataFrame, period_columns: list[str]) -> DataFrame:
    """Extract keys that arrive more than once, and whether their copies agree.

    Copies agree when every period column is missing in all of them or holds
    one value in all of them; NULL and NaN both count as missing. This is one
    partial aggregation of min, max and count per column instead of a
    distinct count per column.
    """
    aggs = [F.count(F.lit(1)).alias("copies")]
    for c in period_columns:
        v = normalize_missing(c)
        aggs += [F.min(v).alias(f"__min_{c}"), F.max(v).alias(f"__max_{c}"), F.count(v).alias(f"__n_{c}")]
    grouped = extract.groupBy("economy", "series").agg(*aggs).where(F.col("copies") > 1)
    agree = F.lit(True)
    for c in period_columns:
        same = (F.col(f"__n_{c}") == F.col("copies")) & (F.col(f"__min_{c}") == F.col(f"__max_{c}"))
        agree = agree & ((F.col(f"__n_{c}") == 0) | same)
    return grouped.select("economy", "series", "copies", agree.alias("identical"))
