"""Small inputs worked out by hand: a name on two codes, gaps between years, withdrawn values."""

import datetime as dt

import pytest

from wayfarer.config import OBSERVATION_SCHEMA, extract_schema
from wayfarer.operators import summary
from wayfarer.operators.vintages import quarantine_observations
from wayfarer.plans import panel
from wayfarer.sources.tables import scan_economies, scan_indicators

REPORTING = "country_code string, country_name string, year int, gdp double, receipts double, arrivals double, rcpt_per_arvl double, rcpt_per_gdp double"
# Aland is carried by two codes, Borland lacks 2001, and its 2002 row has no receipts.
ROWS = [
    ("AAA", "Aland", 2000, 100.0, 10.0, 5.0, 2.0, 10.0),
    ("AAB", "Aland", 2000, 50.0, 10.0, 2.0, 5.0, 20.0),
    ("AAA", "Aland", 2001, 100.0, None, 4.0, None, None),
    ("BBB", "Borland", 2000, 10.0, 1.0, 1.0, 1.0, 10.0),
    ("BBB", "Borland", 2002, None, None, 3.0, None, None),
]


def _rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_kpi_totals_and_mean(spark):
    reporting = spark.createDataFrame(ROWS, REPORTING)
    totals = _rows(summary.kpi_totals(reporting), "country_name", "year", "gdp", "receipts", "arrivals", "spend")
    assert totals == [
        ("Aland", 2000, 150.0, 20.0, 7.0, 7.0),
        ("Aland", 2001, 100.0, 0.0, 4.0, 0.0),
        ("Borland", 2000, 10.0, 1.0, 1.0, 1.0),
        ("Borland", 2002, 0.0, 0.0, 3.0, 0.0),
    ]
    means = {(r.country_name, r.year): r.gdp_share for r in summary.kpi_mean(reporting).collect()}
    assert means == {("Aland", 2000): 15.0, ("Aland", 2001): None, ("Borland", 2000): 10.0, ("Borland", 2002): None}


def test_selectable_names_and_years(spark):
    reporting = spark.createDataFrame(ROWS, REPORTING)
    assert _rows(summary.distinct_entities(reporting), "country_name", "codes") == [("Aland", 2), ("Borland", 1)]
    periods = _rows(summary.distinct_periods(reporting), "position", "year", "is_latest")
    assert periods == [(1, 2002, True), (2, 2001, False), (3, 2000, False)]


def test_series_extent_spans_gaps(spark):
    totals = summary.measure_totals(spark.createDataFrame(ROWS, REPORTING), metrics={"arrivals": "arrivals"})
    got = _rows(summary.series_extent(totals), "country_name", "metric", "first_year", "last_year", "peak")
    assert got == [("Aland", "arrivals", 2000, 2001, 7.0), ("Borland", "arrivals", 2000, 2002, 3.0)]


def test_scans_keep_chosen_series_and_columns(spark, scratch):
    extract = [
        ("AAA", "ST.INT.ARVL", 1.0, float("nan")),
        ("AAA", "ST.INT.ARVL", 1.0, float("nan")),
        ("AAA", "ST.INT.ARVL.X", 9.0, 9.0),
    ]
    spark.createDataFrame(extract, extract_schema(2000, 2001)).write.parquet(f"{scratch}/indicator_extract.parquet")
    got = scan_indicators(spark, scratch, ["ST.INT.ARVL"], 2000, 2001).collect()
    assert [tuple(r) for r in got] == [("AAA", "ST.INT.ARVL", 1.0, None)] * 2
    economies = [("AAA", "Aland", "North", "HIC"), ("AGW", "All", None, "")]
    schema = "id string, name string, region string, incomeLevel string"
    spark.createDataFrame(economies, schema).write.parquet(f"{scratch}/economies.parquet")
    assert _rows(scan_economies(spark, scratch), "*") == [("AAA", "Aland", "HIC"), ("AGW", "All", "")]


def _economies(spark):
    rows = [("AAA", "Aland", "HIC"), ("AGW", "All", None)]
    return spark.createDataFrame(rows, "id string, name string, incomeLevel string")


def _log(spark):
    day = lambda d: dt.datetime(2021, 1, d)
    rows = [
        ("AAA", "ST.INT.ARVL", "YR2001", 10.0, day(1), day(1), 1),
        ("AAA", "ST.INT.ARVL", "YR2003", 20.0, day(1), day(1), 2),
        ("AAA", "ST.INT.RCPT.CD", "YR2001", 90.0, day(1), day(1), 3),
        ("AAA", "ST.INT.RCPT.CD", "YR2003", 200.0, day(1), day(1), 4),
        ("AAA", "ST.INT.RCPT.CD", "YR2003", None, day(2), day(2), 5),  # the value is withdrawn
        ("AAA", "ST.INT.RCPT.CD", "yr2002", 1.0, day(1), day(1), 6),
        ("AAA", "ST.INT.RCPT.CD", "YR1999", 1.0, day(1), day(1), 7),
        ("AGW", "ST.INT.ARVL", "YR2001", 1.0, day(1), day(1), 8),
    ]
    return spark.createDataFrame(rows, OBSERVATION_SCHEMA)


def test_panel_from_log_fills_a_withdrawn_value(spark):
    # Mean receipts 90 over mean arrivals 15: six for each of the 20 arrivals of 2003.
    built = panel.build_panel_from_log(_log(spark), _economies(spark))
    rows = _rows(built, "country_code", "country_name", "year", "arrivals", "receipts", "rcpt_per_arvl")
    assert rows == [
        ("AAA", "Aland", 2001, 10.0, 90.0, 9.0),
        ("AAA", "Aland", 2003, 20.0, pytest.approx(120.0), pytest.approx(6.0)),
    ]


def test_quarantine_gives_reasons(spark):
    bad = quarantine_observations(_log(spark))
    assert _rows(bad, "msg_id", "reason") == [(6, "unparsed"), (7, "out_of_range")]


def test_audit_tells_filled_from_observed(spark):
    wide = [("AAA", "ST.INT.ARVL", 10.0, None, 20.0), ("AAA", "ST.INT.RCPT.CD", 90.0, 60.0, None)]
    extract = spark.createDataFrame(wide, extract_schema(2001, 2003))
    audit = panel.imputation_audit(extract, _economies(spark), 2001, 2003)
    got = _rows(audit, "year", "arrivals_imputed", "receipts_imputed")
    assert got == [(2001, False, False), (2002, True, False), (2003, False, True)]
