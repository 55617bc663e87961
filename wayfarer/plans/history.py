"""Past states of the panel, replayed from the observation log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.operators.ranking import top_k
from wayfarer.operators.vintages import cells_at_instants
from wayfarer.plans.panel import panel_from_cells


def ranking_history(log: DataFrame, economies: DataFrame, instants: list[int], k: int = 5) -> DataFrame:
    """Each year's ``k`` highest earners as a refresh at each instant would have shown them.

    ``instants`` are seconds since 1970 in ascending order. One pass over the log gives the
    cells of all instants, and gaps are filled per instant and economy, so the panels of a year of
    refreshes cost one plan instead of one build each. Totals move as one row per name and year
    that holds all instants. ``previous_rank`` is the name's rank
    for the same year at the preceding instant, NULL where it wasn't listed. That window runs
    over the lists only, ``k`` rows per instant and year.
    """
    panel = panel_from_cells(cells_at_instants(log, instants), economies, per=("instant",))
    receipts = F.coalesce("receipts", F.lit(0.0))
    sums = [F.sum(F.when(F.col("instant") == k, receipts)) for k in range(len(instants))]
    totals = panel.groupBy("country_name", "year").agg(F.array(*sums).alias("sums"))
    totals = totals.select("country_name", "year", F.posexplode("sums").alias("instant", "receipts")).where("receipts is not null")
    listed = top_k(totals, ["instant", "year"], "receipts", k, ["country_name"])
    same = Window.partitionBy("year", "country_name").orderBy("instant")
    stayed = F.lag("instant").over(same) == F.col("instant") - 1
    times = F.array(*[F.timestamp_seconds(F.lit(i)) for i in instants])
    return listed.select(
        F.get(times, F.col("instant")).alias("refreshed_at"),
        "year",
        "rank",
        "country_name",
        "receipts",
        F.when(stayed, F.lag("rank").over(same)).alias("previous_rank"),
    )
