"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.session import ensure_checkpoint_dir


def _smallest_neighbour(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))


def _star(pairs: DataFrame, keep_larger: bool) -> DataFrame:
    """Hang each node's larger (or smaller) neighbours on the smallest node it touches."""
    if keep_larger:
        pairs = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        pairs = pairs.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    low = _smallest_neighbour(pairs)
    joined = pairs.join(low, "u")
    if keep_larger:
        joined = joined.where(F.col("v") > F.col("u"))
        moved = joined.select(F.col("v").alias("u"), F.col("low").alias("v"))
    else:
        moved = joined.select(F.col("v").alias("u"), F.col("low").alias("v")).union(
            low.select("u", F.col("low").alias("v"))
        )
    return moved.where(F.col("u") != F.col("v")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of a two-column link table.

    The component is its smallest node. The stars converge in a number of steps that
    grows with the logarithm of a component's size. Each step is written to the shared
    checkpoint folder, so a lost executor repeats one step only. Self-links and null
    ends are ignored; an empty table gives an empty result.
    """
    ensure_checkpoint_dir(links.sparkSession)
    first, second = links.columns[:2]
    pairs = (
        links.select(F.col(first).alias("u"), F.col(second).alias("v"))
        .where(F.col("u") != F.col("v"))
        .distinct()
        .checkpoint()
    )
    seen = None
    while True:
        pairs = _star(_star(pairs, True), False).checkpoint()
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = pairs.select("v").distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        roots.select("v", "v")
    )
