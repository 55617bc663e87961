"""Panel builds: from the wide extract, from the observation log, and merges.

Every build is one lazy plan of two shuffles. Cells are first aggregated
per (economy, year) with map-side partial aggregation, so repeated rows and
economies republished many times never gather in one task; then only those
cells, bounded by economies x years, move by economy, where both imputation
passes share that one partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.config import FIRST_YEAR, LAST_YEAR, MEASURES, PANEL_COLUMNS, PANEL_SERIES
from wayfarer.functions.arithmetic import differs
from wayfarer.operators.enrich import drop_unclassified, enrich_entities
from wayfarer.operators.impute import mutual_impute
from wayfarer.operators.metrics import derive_metrics
from wayfarer.operators.reshape import pivot_indicators, standardize_columns, unpivot_periods
from wayfarer.operators.vintages import latest_cells_wide


def any_measure_present(measures: list[str] | None = None) -> F.Column:
    """True for rows holding at least one of the measures."""
    cols = measures or MEASURES
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNotNull()
    return cond


def panel_from_cells(
    cells: DataFrame, economies: DataFrame, flags: bool = False, per: tuple[str, ...] = ()
) -> DataFrame:
    """Finish a panel from one row per (economy, year) holding the five measures.

    Fills arrivals and receipts from each other per economy, drops
    economy-years with no measure, derives the ratios, attaches name and
    income class, and keeps classified economies only. With ``flags`` the
    panel also tells which arrivals and receipts were filled. ``per`` names
    columns that tell several panels in ``cells`` apart; each is filled on its
    own and the columns are kept.
    """
    filled = mutual_impute(cells, "arrivals", "receipts", ["economy", *per], flags=flags)
    return publish_filled(filled, economies, flags, per)


def publish_filled(
    filled: DataFrame, economies: DataFrame, flags: bool = False, per: tuple[str, ...] = ()
) -> DataFrame:
    """The panel from measures that are filled already: everything that looks at single rows only."""
    kept = filled.where(any_measure_present())
    derived = derive_metrics(kept)
    joined = enrich_entities(derived, economies, "economy")
    panel = drop_unclassified(standardize_columns(joined, drop=[]), "income_level")
    extra = ["arrivals_imputed", "receipts_imputed"] if flags else []
    return panel.select(*per, *PANEL_COLUMNS, *extra)


def pivot_extract(
    extract: DataFrame,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    series: dict[str, str] | None = None,
    keep_empty: bool = False,
) -> DataFrame:
    """The wide extract as one row per (economy, year) with a column per series.

    The wide rows are turned into cells by a generator, then one aggregation
    per (economy, year) averages repeated rows; its map-side partial
    aggregation collapses copies before the shuffle, however many copies a
    key has. Economy-years without any value are dropped unless
    ``keep_empty``. The imputation windows downstream then shuffle only these
    cells, bounded by economies x years, by economy.
    """
    series = series or PANEL_SERIES
    cols = [f"YR{y}" for y in range(first_year, last_year + 1)]
    wide = extract.where(F.col("series").isin(list(series))).select("economy", "series", *cols)
    long = unpivot_periods(wide, ["economy", "series"], cols)
    if not keep_empty:
        return pivot_indicators(long, series)
    return long.groupBy("economy", "year").agg(
        *[F.avg(F.when(F.col("series") == code, F.col("value"))).alias(name) for code, name in series.items()]
    )


def build_panel(
    extract: DataFrame,
    economies: DataFrame,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """The published economy-year panel from the wide extract and the dimension."""
    return panel_from_cells(pivot_extract(extract, first_year, last_year), economies)


def panels_before_and_after(
    extract: DataFrame, economies: DataFrame, first_year: int, last_year: int, new_last_year: int
) -> DataFrame:
    """The panel up to ``last_year`` and the one up to ``new_last_year``, told apart by ``extended``.

    The extract is read and pivoted once. Each cell then joins the panels whose
    years include it, so that every panel's means cover its own years only.
    """
    cells = pivot_extract(extract, first_year, new_last_year)
    ranges = F.when(F.col("year") <= last_year, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(True)))
    return panel_from_cells(cells.withColumn("extended", F.explode(ranges)), economies, per=("extended",))


def restated_values(panels: DataFrame, last_year: int, tolerance: float = 1e-9) -> DataFrame:
    """Arrivals and receipts up to ``last_year`` that differ between the two panels.

    Values differ when exactly one is NULL, or by more than ``tolerance`` of
    the larger magnitude. Only filled values can differ, as both panels keep
    what was observed.
    """
    pick = lambda measure, extended: F.max(F.when(F.col("extended") == extended, F.col(measure)))
    both = panels.where(F.col("year") <= last_year).groupBy("country_code", "year").agg(
        *[pick(m, e).alias(f"{n}_{m}") for m in ("arrivals", "receipts") for n, e in (("old", False), ("new", True))]
    )
    pairs = [
        F.struct(F.lit(m).alias("measure"), F.col(f"old_{m}").alias("old_value"), F.col(f"new_{m}").alias("new_value"))
        for m in ("arrivals", "receipts")
    ]
    changes = both.select("country_code", "year", F.inline(F.array(*pairs)))
    return changes.where(differs("old_value", "new_value", tolerance))


def constant_price_panel(
    extract: DataFrame,
    economies: DataFrame,
    base_year: int = 2010,
    price_series: str = "EC.CPI.TOTL",
    exchange_series: str = "EC.FX.USD",
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """The panel's money at the prices and exchange rates of one year.

    ``price_factor`` turns a year's US dollars into local money, takes out the rise in prices since the
    base year and turns the result back at the base year's rate. It is NULL, as are the restated values, where a
    price index or rate is missing or 0. Prices and rates are pivoted with the panel's series in one pass and never filled.
    """
    series = PANEL_SERIES | {price_series: "price", exchange_series: "rate"}
    cells = pivot_extract(extract, first_year, last_year, series)
    economy = Window.partitionBy("economy")
    known = lambda name: F.nullif(F.col(name), F.lit(0.0))
    base = lambda name: F.max(F.when(F.col("year") == base_year, known(name))).over(economy)
    factor = known("rate") / base("rate") * (base("price") / known("price"))
    filled = mutual_impute(cells.withColumn("price_factor", factor), "arrivals", "receipts", "economy")
    panel = publish_filled(filled, economies, per=("price_factor",))
    money = {"real_receipts": "receipts", "real_gdp": "gdp", "real_spend": "rcpt_per_arvl"}
    restated = [(F.col(column) * F.col("price_factor")).alias(name) for name, column in money.items()]
    return panel.select("country_code", "year", "price_factor", *restated)


def imputation_audit(
    extract: DataFrame,
    economies: DataFrame,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Which arrivals and receipts of the rebuilt panel were observed and which filled.

    Same rows as :func:`build_panel`; consumers use it to tell reported
    figures from estimates, and data teams to watch how much of a release is
    imputed.
    """
    cells = pivot_extract(extract, first_year, last_year)
    panel = panel_from_cells(cells, economies, flags=True)
    return panel.select(
        "country_code", "year", "arrivals", "receipts", "arrivals_imputed", "receipts_imputed"
    )


def build_panel_from_log(
    log: DataFrame,
    economies: DataFrame,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """The same panel from the observation log, each cell at its latest vintage.

    The latest-vintage pivot aggregates partially on the map side, which
    keeps hot economies (aggregates republished in every release) spread
    out; only its output, bounded by economies x years, is then
    repartitioned by economy for the imputation windows.
    """
    cells = latest_cells_wide(log, PANEL_SERIES, first_year, last_year)
    return panel_from_cells(cells.repartition("economy"), economies)


def merge_panels(target: DataFrame, source: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Upsert ``source`` into ``target`` by key: source rows win, others stay, nothing is deleted."""
    keys = keys or ["country_code", "year"]
    kept = target.join(source.select(*keys), keys, "left_anti")
    return kept.select(*PANEL_COLUMNS).unionByName(source.select(*PANEL_COLUMNS))
