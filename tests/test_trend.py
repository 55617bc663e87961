"""Series operators: growth, compound growth, lags and trimming."""

import pytest
from pyspark.sql import functions as F

from wayfarer.operators.summary import measure_totals
from wayfarer.operators.trend import cagr, geometric_growth, growth_summary, period_ratio, trim_endpoints, trend_table

CASES = {
    "final shock": ([100, 110, 121, 12.5], 10.0, -50.0),
    "uneven": ([100, 200, 100, 800, 1600], 100.0, 100.0),
    "one row": ([100], None, None),
    "two rows": ([100, 150], None, 50.0),
    "leading gap": ([None, 100], None, None),
    "zero first": ([0, 10, 20, 30], None, None),
    "zero inside": ([10, 0, 20, 40, 160], None, 100.0),
    "zero before last": ([10, 20, 0, 80], -100.0, 100.0),
    "missing inside": ([100, None, 121], -100.0, 21.0),
    "sign change": ([100, -50, -25], None, None),
}


def _series(spark):
    rows = []
    for name, (values, _, _) in CASES.items():
        for i, v in enumerate(values):
            rows.append((name, "receipts", 2000 + i, None if v is None else float(v)))
    return spark.createDataFrame(rows, "country_name string, metric string, year int, value double")


def _check(got, expected):
    if expected is None:
        assert got is None
    else:
        assert got == pytest.approx(expected, abs=1e-9)


def test_geometric_growth_cases(spark):
    # The growth input comes from totals, where a missing value counts as 0.
    series = _series(spark).withColumn("value", F.coalesce("value", F.lit(0.0)))
    got = {r.country_name: r.growth_pct for r in geometric_growth(series).collect()}
    assert set(got) == set(CASES)
    for name, (_, growth, _) in CASES.items():
        _check(got[name], growth)


def test_cagr_cases(spark):
    got = {r.country_code: r.cagr_pct for r in cagr(_series(spark).withColumnRenamed("country_name", "country_code")).collect()}
    for name, (_, _, expected) in CASES.items():
        _check(got[name], expected)


def test_growth_equals_closed_form_on_positive_data(spark):
    values = [3.0, 4.5, 4.0, 7.25, 9.0, 11.0, 2.0]
    rows = [("X", "m", 2000 + i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "country_name string, metric string, year int, value double")
    got = geometric_growth(df).first().growth_pct
    closed = ((values[-2] / values[0]) ** (1 / (len(values) - 2)) - 1) * 100
    assert got == pytest.approx(closed, rel=1e-12)
    summary = growth_summary(df).first()
    assert (summary.first_year, summary.last_year, summary.peak) == (2000, 2006, 11.0)


def test_previous_value_skips_gaps_and_ratio_is_null_safe(spark):
    rows = [("A", "m", 2000, 10.0), ("A", "m", 2003, 0.0), ("A", "m", 2007, 5.0), ("B", "m", 2001, 4.0)]
    df = spark.createDataFrame(rows, "country_name string, metric string, year int, value double")
    got = {(r.country_name, r.year): (r.previous_value, r.ratio) for r in period_ratio(df).collect()}
    assert got[("A", 2000)] == (None, None)
    assert got[("A", 2003)] == (10.0, 0.0)
    assert got[("A", 2007)] == (0.0, None)
    assert got[("B", 2001)] == (None, None)


def test_trend_table_has_no_change_for_gdp_share(spark):
    rows = [("A", m, y, float(y)) for m in ["receipts", "gdp_share"] for y in (2000, 2001)]
    df = spark.createDataFrame(rows, "country_name string, metric string, year int, value double")
    got = {(r.metric, r.year): (r.position, r.previous_value, r.ratio) for r in trend_table(df).collect()}
    assert got[("receipts", 2001)] == (2, 2000.0, pytest.approx(2001 / 2000))
    assert got[("gdp_share", 2001)] == (2, None, None)


def test_trim_endpoints_by_position(spark):
    rows = [("A", "m", y, 1.0) for y in (2000, 2004, 2005, 2019)] + [("B", "m", 2000, 1.0), ("B", "m", 2001, 1.0)]
    df = spark.createDataFrame(rows, "country_name string, metric string, year int, value double")
    got = sorted((r.country_name, r.year) for r in trim_endpoints(df).collect())
    assert got == [("A", 2004), ("A", 2005)]


def test_measure_totals_missing_modes(spark):
    rows = [("C1", 2000, None, 2.0, None, 1.0, "N", "HIC"), ("C2", 2000, 3.0, None, None, 2.0, "N", "HIC")]
    df = spark.createDataFrame(
        rows, "country_code string, year int, receipts double, arrivals double, rcpt_per_arvl double, rcpt_per_gdp double, country_name string, income_level string"
    )
    zero = {r.metric: r.value for r in measure_totals(df).collect()}
    null = {r.metric: r.value for r in measure_totals(df, missing="null").collect()}
    assert zero == {"receipts": 3.0, "arrivals": 2.0, "spend": 0.0, "gdp_share": 3.0}
    assert null["spend"] is None and null["receipts"] == 3.0
