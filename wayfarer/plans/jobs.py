"""Runnable jobs over a folder of landed tables.

Each job takes a ``SparkSession`` and the folder that holds the tables
(``<folder>/<table>.parquet``) and returns a DataFrame. Jobs that publish
something write it under the session's shared output root (see
:mod:`wayfarer.session`) and return what reads back. Selection parameters
(a country name, a year) can be passed; when omitted, a job picks them from
the data the way the dashboard opens: the first name and the latest year.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.config import (
    FIRST_YEAR,
    LAST_YEAR,
    PANEL_COLUMNS,
    PANEL_SCHEMA,
    PANEL_SERIES,
    REPORT_EXTRACT_SCHEMA,
    REPORT_METRICS,
    year_columns,
)
from wayfarer.functions import labels
from wayfarer.functions.arithmetic import normalize_missing as _normalize
from wayfarer.functions.arithmetic import safe_divide as _safe_divide
from wayfarer.functions.arithmetic import safe_percent as _safe_percent
from wayfarer.operators import development, narrative, ranking, select, summary, trend, vintages
from wayfarer.operators.enrich import drop_unclassified as drop_unclassified_rows
from wayfarer.operators.enrich import enrich_entities as join_entities
from wayfarer.operators.enrich import reporting_rows
from wayfarer.operators.impute import imputation_backtest as backtest_fill
from wayfarer.operators.impute import mutual_impute as fill_mutually
from wayfarer.operators.impute import ratio_impute as fill_from_companion
from wayfarer.operators.metrics import derive_metrics as add_ratios
from wayfarer.operators.reshape import standardize_columns as rename_panel_columns
from wayfarer.operators.reshape import unpivot_periods as unpivot_wide
from wayfarer.plans import panel as panels
from wayfarer.plans import history, quality, reports
from wayfarer.session import ensure_checkpoint_dir, source_output_path
from wayfarer.sources import csv as csv_io
from wayfarer.sources import json_lines
from wayfarer.sources import sql as sql_io
from wayfarer.sources.tables import (
    read_extract,
    read_observations,
    read_published_panel,
    read_table,
)
from wayfarer.sources.tables import scan_economies as load_economies
from wayfarer.sources.tables import scan_indicators as load_indicators

# ---------------------------------------------------------------- helpers


def _together(*writes) -> None:
    """Run independent writes as concurrent Spark jobs; any failure fails the call."""
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for done in [pool.submit(w) for w in writes]:
            done.result()



def _reporting(spark: SparkSession, folder: str) -> DataFrame:
    return reporting_rows(read_published_panel(spark, folder))


def _totals_long(spark: SparkSession, folder: str, missing: str = "zero") -> DataFrame:
    return summary.measure_totals(_reporting(spark, folder), missing=missing)


def _first_name(reporting: DataFrame) -> str | None:
    return reporting.agg(F.min("country_name")).first()[0]


def _latest_year(reporting: DataFrame, name: str | None = None) -> int | None:
    rows = reporting if name is None else reporting.where(F.col("country_name") == F.lit(name))
    return rows.agg(F.max("year")).first()[0]


def _panel_series(spark: SparkSession, folder: str) -> DataFrame:
    return load_indicators(spark, folder, list(PANEL_SERIES), FIRST_YEAR, LAST_YEAR)


# ---------------------------------------------------------------- KPI cards


def kpi_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sums of GDP, receipts, arrivals and spend for every name and year."""
    return summary.kpi_totals(_reporting(spark, folder))


def kpi_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean receipts share of GDP for every name and year."""
    return summary.kpi_mean(_reporting(spark, folder))


def kpi_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The four KPI card strings for every name and year."""
    return summary.kpi_table(_reporting(spark, folder)).select(
        "country_name", "year", "receipts_label", "gdp_label", "arrivals_label", "spend_label"
    )


# ---------------------------------------------------------------- totals and selections


def measure_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The four reported measures per name and year in long form, missing as 0."""
    return _totals_long(spark, folder, "zero")


def measure_totals_keep_missing(spark: SparkSession, folder: str) -> DataFrame:
    """The four reported measures per name and year, a selection without values NULL."""
    return _totals_long(spark, folder, "null")


def distinct_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Selectable names with the number of codes carrying each."""
    return summary.distinct_entities(_reporting(spark, folder))


def distinct_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Reportable years newest first, the latest marked."""
    return summary.distinct_periods(_reporting(spark, folder))


def drop_unclassified(spark: SparkSession, folder: str) -> DataFrame:
    """Published panel rows that carry an income class."""
    return drop_unclassified_rows(read_published_panel(spark, folder))


def report_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The eight-column report extract of every published row."""
    return select.report_extract(read_published_panel(spark, folder))


#: Stands for "pick it from the data"; ``None`` is a missing name or year and matches nothing.
FROM_DATA = "<from data>"


def filter_entity_period(
    spark: SparkSession, folder: str, name: str | None = FROM_DATA, year: int | str | None = FROM_DATA
) -> DataFrame:
    """Reporting rows of one name in one year (default: first name, its latest year)."""
    rep = _reporting(spark, folder)
    if name == FROM_DATA:
        # One pass finds the first name and, ordered after it, that name's latest year.
        first = rep.agg(F.min(F.struct("country_name", (-F.col("year")).alias("neg_year")))).first()[0]
        name, latest = (first["country_name"], -first["neg_year"]) if first else (None, None)
        year = latest if year == FROM_DATA else year
    elif year == FROM_DATA:
        year = _latest_year(rep, name)
    return select.filter_entity_period(rep, name, year)


def filter_entity(spark: SparkSession, folder: str, name: str | None = FROM_DATA) -> DataFrame:
    """One name's whole reporting history (default: the first name)."""
    rep = _reporting(spark, folder)
    return select.filter_entity(rep, _first_name(rep) if name == FROM_DATA else name)


def filter_period(spark: SparkSession, folder: str, year: int | str | None = FROM_DATA) -> DataFrame:
    """One year's cross-section of reporting rows (default: the latest year)."""
    rep = _reporting(spark, folder)
    return select.filter_period(rep, _latest_year(rep) if year == FROM_DATA else year)


# ---------------------------------------------------------------- scalar functions


def safe_divide(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts per arrival of every published row, NULL for a zero or missing divisor."""
    p = read_published_panel(spark, folder)
    return p.select("country_code", "year", _safe_divide("receipts", "arrivals").alias("value"))


def safe_percent(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts as a percent of GDP of every published row."""
    p = read_published_panel(spark, folder)
    return p.select("country_code", "year", _safe_percent("receipts", "gdp").alias("value"))


def derive_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The three derived ratios recomputed from the stored indicators."""
    p = add_ratios(read_published_panel(spark, folder))
    return p.select("country_code", "year", "rcpt_per_arvl", "rcpt_per_gdp", "arvl_per_pop")


def parse_period(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct period label of the log with its year and row count."""
    return vintages.period_labels(read_observations(spark, folder).select("period"))


def normalize_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Every log row's msg_id and value, NaN turned into NULL."""
    log = read_observations(spark, folder)
    return log.select("msg_id", _normalize("value").alias("value"))


# ---------------------------------------------------------------- imputation


def ratio_impute(spark: SparkSession, folder: str) -> DataFrame:
    """Arrivals of every published row filled from receipts by the ratio of means."""
    p = read_published_panel(spark, folder).select("country_code", "year", "arrivals", "receipts")
    filled = fill_from_companion(p, "arrivals", "receipts", "country_code", flag="imputed", order="year")
    return filled.select("country_code", "year", "arrivals", "imputed")


def mutual_impute(spark: SparkSession, folder: str) -> DataFrame:
    """Arrivals and receipts of the extract filled from each other, per economy and year.

    Every economy with an arrivals or receipts row gets all years of the
    range, including years missing in both series.
    """
    series = {"ST.INT.ARVL": "arrivals", "ST.INT.RCPT.CD": "receipts"}
    wide = read_table(spark, folder, "indicator_extract")
    cells = panels.pivot_extract(wide, FIRST_YEAR, LAST_YEAR, series, keep_empty=True)
    return fill_mutually(cells, "arrivals", "receipts", "economy").select(
        "economy", "year", "arrivals", "receipts"
    )


# ---------------------------------------------------------------- scans and reshaping


def scan_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """The wide extract for the panel series, years 2000-2020."""
    return _panel_series(spark, folder)


def scan_economies(spark: SparkSession, folder: str) -> DataFrame:
    """The economy dimension's id, name and income level."""
    return load_economies(spark, folder)


def unpivot_periods(spark: SparkSession, folder: str) -> DataFrame:
    """The panel series of the extract as one row per economy, series and year."""
    return unpivot_wide(_panel_series(spark, folder), ["economy", "series"], year_columns())


def pivot_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """One row per economy and year with a column per panel series, repeats averaged."""
    return panels.pivot_extract(read_table(spark, folder, "indicator_extract")).select(
        "economy", "year", "gdp", "gdp_per_capita", "population", "arrivals", "receipts"
    )


def enrich_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Pivoted indicators with each economy's name and income level."""
    cells = pivot_indicators(spark, folder)
    return join_entities(cells, load_economies(spark, folder), "economy")


def standardize_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The joined, pivoted indicators under the published column names."""
    joined = enrich_entities(spark, folder)
    return rename_panel_columns(joined, drop=[]).select(
        "country_code",
        "year",
        "gdp",
        "gdp_per_capita",
        "population",
        "arrivals",
        "receipts",
        "country_name",
        "income_level",
    )


def extract_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract keys that arrive more than once and whether their copies agree."""
    extract = read_table(spark, folder, "indicator_extract")
    return vintages.extract_key_conflicts(extract, year_columns())


# ---------------------------------------------------------------- panel builds


def build_panel(
    spark: SparkSession, folder: str, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Rebuild the panel from the extract and the dimension; write it and read it back."""
    extract = read_extract(spark, folder, first_year, last_year)
    built = panels.build_panel(extract, load_economies(spark, folder), first_year, last_year)
    path = source_output_path(spark, folder, "panel")
    built.write.mode("overwrite").parquet(path)
    return spark.read.schema(PANEL_SCHEMA).parquet(path)


def extend_panel(
    spark: SparkSession,
    folder: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR - 1,
    new_last_year: int = LAST_YEAR,
) -> DataFrame:
    """Extend the panel by newer years and list the earlier figures that they restate.

    Writes the extended panel, replacing the previous one. A year that the extract lacks is an
    error. Both panels are computed once and checkpointed.
    """
    ensure_checkpoint_dir(spark)
    extract = read_extract(spark, folder, first_year, new_last_year)
    both = panels.panels_before_and_after(
        extract, load_economies(spark, folder), first_year, last_year, new_last_year
    ).checkpoint()
    both.where("extended").select(*PANEL_COLUMNS).write.mode("overwrite").parquet(
        source_output_path(spark, folder, "extended_panel")
    )
    return panels.restated_values(both, last_year)


def validate_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Check the panel before publication; return each broken rule of each row.

    Clean rows are written as the publishable panel, the others with their rules to a
    quarantine table. Rows are checked once for both.
    """
    checked = quality.check_panel(read_published_panel(spark, folder)).persist()
    bad_path = source_output_path(spark, folder, "validation", "quarantine")
    clean = checked.where(F.size("rules") == 0).select(*PANEL_COLUMNS)
    try:
        checked.count()
        _together(
            lambda: clean.write.mode("overwrite").parquet(source_output_path(spark, folder, "validation", "publishable")),
            lambda: checked.where(F.size("rules") > 0).write.mode("overwrite").parquet(bad_path),
        )
    finally:
        checked.unpersist()
    return spark.read.parquet(bad_path).select("country_code", "year", F.explode("rules").alias("rule"), "country_name")


def imputation_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Mean error of filled arrivals and receipts per economy, each observed value hidden in turn."""
    series = {"ST.INT.ARVL": "arrivals", "ST.INT.RCPT.CD": "receipts"}
    wide = read_table(spark, folder, "indicator_extract")
    errors = backtest_fill(panels.pivot_extract(wide, FIRST_YEAR, LAST_YEAR, series, keep_empty=True))
    code = F.create_map(*[F.lit(x) for c, name in series.items() for x in (name, c)])[F.col("series")]
    return errors.withColumn("series", code)


def imputation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per panel row, whether arrivals and receipts were observed or filled."""
    return panels.imputation_audit(read_table(spark, folder, "indicator_extract"), load_economies(spark, folder))


def series_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Years observed, first and last, per economy and panel series of the extract."""
    return quality.series_coverage(read_table(spark, folder, "indicator_extract"))


def revision_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per release of the observation log: cells published, new, changed and unchanged."""
    return quality.revision_report(read_observations(spark, folder))


def constant_price_panel(spark: SparkSession, folder: str, base_year: int = 2010) -> DataFrame:
    """Receipts, GDP and spend per visitor at the prices and exchange rates of the base year."""
    extract = read_table(spark, folder, "indicator_extract")
    return panels.constant_price_panel(extract, load_economies(spark, folder), base_year)


def suspect_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly changes in the extract that stand far out from all other economies' changes."""
    return quality.suspect_changes(read_table(spark, folder, "indicator_extract"))


def first_release_error(spark: SparkSession, folder: str) -> DataFrame:
    """How far first published figures lie from the current ones, per economy and series."""
    return quality.first_release_error(read_observations(spark, folder))


def panel_diff(spark: SparkSession, folder: str) -> DataFrame:
    """How a fresh build from the extract differs from the published panel, key by key."""
    fresh = panels.build_panel(read_table(spark, folder, "indicator_extract"), load_economies(spark, folder))
    return quality.panel_diff(read_published_panel(spark, folder), fresh)


def build_panel_from_log(spark: SparkSession, folder: str) -> DataFrame:
    """Build the panel from the observation log's latest vintages; quarantine bad periods."""
    log = read_observations(spark, folder)
    built = panels.build_panel_from_log(log, load_economies(spark, folder))
    quarantine = vintages.quarantine_observations(log)
    path = source_output_path(spark, folder, "panel_from_log", "panel")
    _together(
        lambda: quarantine.write.mode("overwrite").parquet(source_output_path(spark, folder, "panel_from_log", "quarantine")),
        lambda: built.write.mode("overwrite").parquet(path),
    )
    return spark.read.schema(PANEL_SCHEMA).parquet(path)


def latest_vintages(spark: SparkSession, folder: str) -> DataFrame:
    """One current value per economy, series and year of the log."""
    return vintages.latest_vintages(read_observations(spark, folder))


def vintage_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which value of each cell was current from when until when."""
    return vintages.vintage_history(read_observations(spark, folder))


#: Refreshes run every 30 days; a year of them is replayed, from 2025-08-01 00:00 UTC on.
REFRESHES = [1754006400 + 30 * 86400 * k for k in range(13)]


def ranking_history(spark: SparkSession, folder: str, instants: list[int] | None = None) -> DataFrame:
    """Each year's five highest earners as every refresh of a year would have shown them."""
    log = read_observations(spark, folder)
    return history.ranking_history(log, load_economies(spark, folder), instants or REFRESHES)


def quarantine_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Log messages without a usable year; written next to the clean cells, which have none of them."""
    log = read_observations(spark, folder)
    clean_path = source_output_path(spark, folder, "cells", "clean")
    bad_path = source_output_path(spark, folder, "cells", "quarantine")
    _together(
        lambda: vintages.latest_vintages(log)
        .where(F.col("year").between(FIRST_YEAR, LAST_YEAR))
        .write.mode("overwrite")
        .parquet(clean_path),
        lambda: vintages.quarantine_observations(log).write.mode("overwrite").parquet(bad_path),
    )
    return spark.read.parquet(bad_path)


def upsert_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Merge a freshly built panel into the panel table by code and year.

    The table starts as the published panel; later runs merge into what is stored.
    """
    path = source_output_path(spark, folder, "tables", "merged_panel")
    table = f"wayfarer_merged_panel_{path.rsplit('/', 1)[-1]}"
    if not spark.catalog.tableExists(table):
        sql_io.write_panel_table(read_published_panel(spark, folder), table, path)
    fresh = panels.build_panel(read_table(spark, folder, "indicator_extract"), load_economies(spark, folder))
    return merge_into_table(spark, table, fresh)


def merge_into_table(spark: SparkSession, table: str, source: DataFrame) -> DataFrame:
    """Upsert ``source`` into the catalog table ``table`` by (country_code, year), in place.

    The table is partitioned by year, and only the year partitions the source
    touches are rewritten; other years are not read or written. The source is
    computed once. The merged rows are checkpointed to the shared folder
    first, so the overwrite never reads the files it replaces. Merging the same
    source again leaves the table unchanged.
    """
    ensure_checkpoint_dir(spark)
    source = source.checkpoint()
    years = source.select("year").distinct()
    target = spark.table(table).join(years, "year", "left_semi")
    merged = panels.merge_panels(target, source).checkpoint()
    sql_io.replace_partitions(merged.select(*spark.table(table).columns), table)
    return sql_io.read_panel_table(spark, table)


# ---------------------------------------------------------------- trends and growth


def previous_value(spark: SparkSession, folder: str) -> DataFrame:
    """Every yearly total with the total of the preceding year present."""
    t = trend.previous_value(_totals_long(spark, folder))
    return t.select("country_name", "metric", "year", "value", "previous_value")


def period_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Every yearly total as a factor of the preceding year present."""
    t = trend.period_ratio(_totals_long(spark, folder))
    return t.select("country_name", "metric", "year", "value", "previous_value", "ratio")


def trim_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Every series without its first and last year."""
    return trend.trim_endpoints(_totals_long(spark, folder)).select(
        "country_name", "metric", "year", "value"
    )


def trend_series(spark: SparkSession, folder: str) -> DataFrame:
    """Chronological series of the four measures with their positions."""
    return trend.trend_series(_totals_long(spark, folder)).select(
        "country_name", "metric", "year", "value", "position"
    )


def trend_table(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's trend table for every name."""
    return trend.trend_table(_totals_long(spark, folder))


def series_extent(spark: SparkSession, folder: str) -> DataFrame:
    """First year, last year and peak of every name's measure series."""
    return summary.series_extent(_totals_long(spark, folder))


def _growth_series(spark: SparkSession, folder: str) -> DataFrame:
    growth_metrics = {m: REPORT_METRICS[m] for m in ("receipts", "arrivals", "spend")}
    return summary.measure_totals(_reporting(spark, folder), metrics=growth_metrics)


def geometric_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Geometric-mean yearly growth per name for receipts, arrivals and spend."""
    return trend.geometric_growth(_growth_series(spark, folder))


def growth_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Extent, peak and geometric growth per name and measure."""
    return trend.growth_summary(_growth_series(spark, folder))


def cagr(spark: SparkSession, folder: str) -> DataFrame:
    """Compound growth per economy code for receipts, arrivals and spend."""
    rep = _reporting(spark, folder)
    metrics = ["receipts", "arrivals", "spend"]
    long = rep.select(
        "country_code", "year", "receipts", "arrivals", F.col("rcpt_per_arvl").alias("spend")
    ).unpivot(["country_code", "year"], metrics, "metric", "value")
    return trend.cagr(long, entity="country_code")


def shock_impact(spark: SparkSession, folder: str, end_year: int = LAST_YEAR - 1, shock_year: int = LAST_YEAR) -> DataFrame:
    """Growth up to the last normal year, and how far the abnormal year fell from that path."""
    metrics = {m: REPORT_METRICS[m] for m in ("receipts", "arrivals", "spend")}
    totals = summary.measure_totals(_reporting(spark, folder), metrics=metrics, missing="null")
    return trend.shock_impact(totals, end_year, shock_year)


def receipts_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Each yearly change in receipts by visitor numbers and spending, and its share in overall growth."""
    return development.receipts_drivers(_reporting(spark, folder))


def tourism_index(spark: SparkSession, folder: str) -> DataFrame:
    """Indexes of receipts and arrivals per region and for the world, free of changes in coverage."""
    return development.tourism_index(_reporting(spark, folder), read_table(spark, folder, "economies"))


def tourism_forecast(spark: SparkSession, folder: str, last_year: int = LAST_YEAR - 2) -> DataFrame:
    """Arrivals and receipts of every economy forecast one year ahead, beside what really happened."""
    return development.tourism_forecast(_reporting(spark, folder), last_year)


def group_report(spark: SparkSession, folder: str) -> DataFrame:
    """Totals and ratios per year for the world, regions, income classes and both together."""
    return summary.group_report(_reporting(spark, folder), read_table(spark, folder, "economies"))


# ---------------------------------------------------------------- rankings


def sort_by_measure(spark: SparkSession, folder: str) -> DataFrame:
    """Every name-year of each measure in order, highest first, with its position."""
    return ranking.sort_by_measure(_totals_long(spark, folder))


def _top(spark: SparkSession, folder: str, metric: str) -> DataFrame:
    src = REPORT_METRICS[metric]
    totals = summary.measure_totals_wide(_reporting(spark, folder), metrics={metric: src})
    ranked = ranking.top_k(totals, ["year"], metric, 5, ["country_name"])
    return ranked.select(
        "year",
        "rank",
        "country_name",
        F.col(metric).alias("value"),
        labels.metric_label(F.lit(metric), F.col(metric)).alias("label"),
    )


def top_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Each year's five highest receipts totals."""
    return _top(spark, folder, "receipts")


def top_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Each year's five highest arrivals totals."""
    return _top(spark, folder, "arrivals")


def top_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Each year's five highest spend-per-arrival totals."""
    return _top(spark, folder, "spend")


def top_gdp_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each year's five highest receipts-share-of-GDP totals."""
    return _top(spark, folder, "gdp_share")


def top_boards(spark: SparkSession, folder: str) -> DataFrame:
    """All four yearly top-five boards in one table."""
    return ranking.top_boards(_totals_long(spark, folder))


# ---------------------------------------------------------------- labels


def _wide_totals(spark: SparkSession, folder: str) -> DataFrame:
    return summary.measure_totals_wide(_reporting(spark, folder))


def format_scaled(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts in billions and arrivals in millions for every name and year."""
    t = _wide_totals(spark, folder)
    return t.select(
        "country_name",
        "year",
        "receipts",
        labels.format_billions("receipts").alias("receipts_label"),
        "arrivals",
        labels.format_millions("arrivals").alias("arrivals_label"),
    )


def format_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Spend per visitor as dollars for every name and year."""
    t = _wide_totals(spark, folder)
    return t.select("country_name", "year", "spend", labels.format_currency("spend").alias("spend_label"))


def format_percent(spark: SparkSession, folder: str) -> DataFrame:
    """The receipts share of GDP as a percent for every name and year."""
    t = _wide_totals(spark, folder)
    return t.select(
        "country_name", "year", "gdp_share", labels.format_percent("gdp_share").alias("gdp_share_label")
    )


# ---------------------------------------------------------------- narratives


def _receipts_trend(spark: SparkSession, folder: str) -> DataFrame:
    totals = summary.measure_totals(_reporting(spark, folder), metrics={"receipts": "receipts"})
    return trend.period_ratio(totals, metric=None)


def rows_to_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each name's receipts trend as one delimited text table."""
    return narrative.rows_to_text(_receipts_trend(spark, folder))


def trend_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """One narrative request per name from its receipts history."""
    return narrative.trend_prompts(_receipts_trend(spark, folder))


def ranking_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """One narrative request per year from its five highest earners."""
    board = top_receipts(spark, folder).select("year", "rank", "country_name", "value")
    return narrative.ranking_prompts(board)


def export_narrative_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Write every dashboard narrative's request as JSON lines and return what reads back."""
    requests = narrative.model_requests(trend_prompts(spark, folder), ranking_prompts(spark, folder))
    path = source_output_path(spark, folder, "narrative_requests")
    json_lines.write_json_lines(requests, path)
    return json_lines.read_json_lines(spark, path, requests.schema)


def narrate(
    spark: SparkSession, folder: str, writer_factory: narrative.WriterFactory, concurrency: int | None = None
) -> DataFrame:
    """Text for every ranking request, by the given writer; every read of the result asks it again."""
    return narrative.narrate(ranking_prompts(spark, folder), writer_factory, concurrency=concurrency)


def _store(spark: SparkSession, folder: str, df: DataFrame, *parts: str) -> DataFrame:
    path = source_output_path(spark, folder, *parts)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def trend_narratives(
    spark: SparkSession, folder: str, writer_factory: narrative.WriterFactory, concurrency: int | None = None
) -> DataFrame:
    """The receipts narrative of every name, generated once and stored."""
    written = narrative.narrate(trend_prompts(spark, folder), writer_factory, concurrency=concurrency)
    return _store(spark, folder, written, "narratives", "trend")


def ranking_narratives(
    spark: SparkSession, folder: str, writer_factory: narrative.WriterFactory, concurrency: int | None = None
) -> DataFrame:
    """The top-five comparison narrative of every year, generated once and stored."""
    written = narrate(spark, folder, writer_factory, concurrency)
    return _store(spark, folder, written, "narratives", "ranking")


# ---------------------------------------------------------------- interchange


def write_panel_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the panel as headed CSV and return what reads back."""
    path = source_output_path(spark, folder, "csv", "panel")
    csv_io.write_panel_csv(read_published_panel(spark, folder), path)
    return csv_io.read_panel_csv(spark, path)


def write_panel_table(spark: SparkSession, folder: str) -> DataFrame:
    """Save the panel as a catalog table, replacing any table of that name."""
    table = "wayfarer_panel"
    return sql_io.write_panel_table(
        read_published_panel(spark, folder), table, source_output_path(spark, folder, "tables", table)
    )


def export_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the panel into a table, export it and its report extract as headed CSV."""
    table = "wayfarer_export_panel"
    sql_io.write_panel_table(
        read_published_panel(spark, folder), table, source_output_path(spark, folder, "tables", table)
    )
    whole_path = source_output_path(spark, folder, "exports", "panel")
    extract_path = source_output_path(spark, folder, "exports", "extract")
    extract_query = (
        "SELECT country_code, country_name, year, gdp, rcpt_per_gdp, arrivals, "
        f"receipts AS receipt, rcpt_per_arvl FROM {table}"
    )
    _together(
        lambda: sql_io.export_query_csv(spark, f"SELECT {', '.join(PANEL_COLUMNS)} FROM {table}", whole_path),
        lambda: sql_io.export_query_csv(spark, extract_query, extract_path),
    )
    return csv_io.read_panel_csv(spark, extract_path, REPORT_EXTRACT_SCHEMA)


# ---------------------------------------------------------------- report build


def refresh_reports(
    spark: SparkSession, folder: str, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """The scheduled refresh end to end: rebuild the panel, then every dashboard table from it.

    The panel is written first and the report tables are computed from what
    was written, so the dashboard never reads a panel that was not published.
    Returns the KPI table.
    """
    panel = build_panel(spark, folder, first_year, last_year)
    paths = reports.build_report_tables(panel, source_output_path(spark, folder, "refresh", "report"))
    return spark.read.parquet(paths["kpi"]).select(*reports.KPI_COLUMNS)



def build_report_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write every dashboard table for all selections; return the KPI table."""
    paths = reports.build_report_tables(read_published_panel(spark, folder), source_output_path(spark, folder, "report"))
    return spark.read.parquet(paths["kpi"]).select(*reports.KPI_COLUMNS)
