"""Rankings: per-group top-k boards and global positions.

Top-k keeps the ``row_number() <= k`` filter right next to the window so the
planner applies ``WindowGroupLimit``: each map task keeps only its local
top k per group before the shuffle, so a ranking over few, huge groups (one
per year) moves k rows per group and task instead of the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.functions.labels import metric_label
from wayfarer.session import ensure_checkpoint_dir


def top_k(
    df: DataFrame,
    group: list[str],
    measure: str,
    k: int = 5,
    tie_breakers: list[str] | None = None,
    rank: str = "rank",
) -> DataFrame:
    """The ``k`` rows with the largest ``measure`` in each group, rank 1 the largest.

    Ties are broken by ``tie_breakers`` ascending (byte order, which is code
    point order for UTF-8 strings); a group with fewer rows lists them all.
    """
    tie_breakers = tie_breakers or []
    w = Window.partitionBy(*group).orderBy(
        F.col(measure).desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in tie_breakers]
    )
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k).withColumn(
        rank, F.col(rank).cast("int")
    )


def top_boards(
    long: DataFrame,
    k: int = 5,
    entity: str = "country_name",
    period: str = "year",
    metric: str = "metric",
    value: str = "value",
) -> DataFrame:
    """Each metric's and period's top ``k`` entities with their display labels."""
    ranked = top_k(long, [metric, period], value, k, [entity])
    return ranked.select(
        metric, period, "rank", entity, value, metric_label(F.col(metric), F.col(value)).alias("label")
    )


def global_positions(
    df: DataFrame,
    group: list[str],
    order: list,
    position: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Number the rows of each group 1, 2, ... in ``order``, without a per-group window.

    A window partitioned by a handful of groups would sort each group in one
    task. Instead the rows are range-partitioned on (group, order) and sorted
    within partitions; every row's position is its partition's offset for the
    group plus its index inside the partition. The offsets come from a table
    of one row per (partition, group), whose size is bounded by the partition
    count plus the group count, not by the data. It is sent to every task, so
    the ranked rows stay where they are; groups must be few. The sorted data is
    checkpointed first, so both passes see the same partitioning even after a
    lost executor. ``order`` must make the order total (end with a key).
    """
    ensure_checkpoint_dir(df.sparkSession)
    n = partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    sorted_df = (
        df.repartitionByRange(int(n), *[F.col(g) for g in group], *order)
        .sortWithinPartitions(*[F.col(g) for g in group], *order)
        .withColumn("__id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # The id holds the partition index in its upper bits and the row index within
    # the partition in its lower 33 bits.
    part = F.shiftright(F.col("__id"), 33)
    counts = sorted_df.groupBy(part.alias("__part"), *group).agg(
        F.min("__id").alias("__first_id"), F.count(F.lit(1)).alias("__rows")
    )
    before = Window.partitionBy(*group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__offset", F.coalesce(F.sum("__rows").over(before), F.lit(0)))
    joined = sorted_df.withColumn("__part", part).join(
        F.broadcast(offsets.select("__part", *group, "__first_id", "__offset")),
        ["__part", *group],
    )
    return joined.withColumn(
        position, F.col("__offset") + (F.col("__id") - F.col("__first_id")) + F.lit(1)
    ).drop("__part", "__first_id", "__offset", "__id")


def sort_by_measure(
    long: DataFrame,
    entity: str = "country_name",
    period: str = "year",
    metric: str = "metric",
    value: str = "value",
) -> DataFrame:
    """Every (entity, period) of each metric, positioned by value descending.

    Ties go to the entity ascending, then the period ascending, so positions
    are consecutive and unique within a metric.
    """
    order = [F.col(value).desc_nulls_last(), F.col(entity).asc(), F.col(period).asc()]
    ranked = global_positions(long, [metric], order)
    return ranked.select(metric, "position", entity, period, value)


def group_medians(df: DataFrame, group: list[str], value: str, median: str = "median") -> DataFrame:
    """The exact median of each group's non-NULL values, one row per group.

    It is read off the values' global positions, so that a few huge groups are spread over
    all tasks; the groups' sizes go to every task. The median of an even number of values is the mean of the middle two.
    """
    placed = global_positions(df.where(F.col(value).isNotNull()).select(*group, value), group, [F.col(value).asc()])
    sizes = placed.groupBy(*group).agg(F.count("*").alias("__n"))
    low, high = F.floor((F.col("__n") + 1) / 2), F.floor(F.col("__n") / 2) + 1
    middle = placed.join(F.broadcast(sizes), group).where((F.col("position") == low) | (F.col("position") == high))
    return middle.groupBy(*group).agg(F.avg(value).alias(median))
