"""Data-quality reports on small made-up inputs, checked by hand."""

import datetime as dt

from wayfarer.config import EXTRACT_SCHEMA, OBSERVATION_SCHEMA, PANEL_SCHEMA, year_columns
from wayfarer.plans.quality import panel_diff, revision_report, series_coverage


def test_series_coverage_counts_years_with_any_value(spark):
    cols = year_columns()
    def row(economy, series, cells):
        values = [None] * len(cols)
        for y, v in cells.items():
            values[y - 2000] = v
        return (economy, series, *values)
    rows = [
        row("A", "ST.INT.ARVL", {2001: 1.0, 2005: float("nan"), 2010: 0.0}),
        row("A", "ST.INT.ARVL", {2005: 3.0}),  # a repeated key fills 2005
        row("B", "SP.POP.TOTL", {}),
        row("B", "XX.OTHER", {2000: 1.0}),
    ]
    got = {(r.economy, r.series): tuple(r)[2:] for r in series_coverage(spark.createDataFrame(rows, EXTRACT_SCHEMA)).collect()}
    assert got == {("A", "ST.INT.ARVL"): (3, 2001, 2010, 18), ("B", "SP.POP.TOTL"): (0, None, None, 21)}


def test_revision_report_compares_consecutive_releases(spark):
    day = lambda d, h=0: dt.datetime(2021, 1, d, h)
    rows = [
        # cell X: new on day 1, revised twice on day 2 (the later message wins, equal to day 1), changed on day 3
        ("X", "S", "YR2001", 1.0, day(1), day(1, 1), 1),
        ("X", "S", "YR2001", 5.0, day(2), day(2, 1), 2),
        ("X", "S", "YR2001", 1.0, day(2), day(2, 2), 3),
        ("X", "S", "YR2001", None, day(3), day(3, 1), 4),
        ("X", "S", "YR2001", None, day(3), day(3, 1), 4),  # a redelivered copy
        # cell Y: new on day 2; an unreadable label is left out
        ("Y", "S", "YR2002", 2.0, day(2), day(2, 3), 5),
        ("Y", "S", "yr2002", 2.0, day(3), day(3, 3), 6),
    ]
    log = spark.createDataFrame(rows, OBSERVATION_SCHEMA)
    got = {r.release: (r.cells, r.new_cells, r.changed_cells, r.unchanged_cells) for r in revision_report(log).collect()}
    assert got == {
        dt.date(2021, 1, 1): (1, 1, 0, 0),
        dt.date(2021, 1, 2): (2, 1, 0, 1),
        dt.date(2021, 1, 3): (1, 0, 1, 0),
    }


def test_panel_diff_statuses(spark):
    base = ("A", 2000, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, "Aland", "HIC")
    published = spark.createDataFrame([base, ("B", 2000, *base[2:]), ("C", 2000, *base[2:])], PANEL_SCHEMA)
    fresh = spark.createDataFrame(
        [base, ("B", 2000, 1.0, None, 3.0, 4.0, 9.0, 6.0, 7.0, 8.0, "Aland", "HIC"), ("D", 2000, *base[2:])], PANEL_SCHEMA
    )
    got = {r.country_code: (r.status, r.changed_columns) for r in panel_diff(published, fresh).collect()}
    assert got == {"B": ("changed", "gdp_per_capita,receipts"), "C": ("removed", None), "D": ("added", None)}


def test_key_conflicts_treat_nan_and_null_alike(spark):
    from wayfarer.operators.vintages import extract_key_conflicts

    cols = year_columns()
    def row(economy, series, cells):
        values = [None] * len(cols)
        for y, v in cells.items():
            values[y - 2000] = v
        return (economy, series, *values)
    rows = [
        row("A", "S", {2000: 1.0, 2001: float("nan")}), row("A", "S", {2000: 1.0}),  # NaN and NULL agree
        row("B", "S", {2000: 1.0}), row("B", "S", {2000: 2.0}),  # revised value
        row("C", "S", {2003: 5.0}), row("C", "S", {}), row("C", "S", {2003: 5.0}),  # missing in one copy
        row("D", "S", {2000: 1.0}),  # a single row is not listed
    ]
    got = {r.economy: (r.copies, r.identical) for r in extract_key_conflicts(spark.createDataFrame(rows, EXTRACT_SCHEMA), cols).collect()}
    assert got == {"A": (2, True), "B": (2, False), "C": (3, False)}
