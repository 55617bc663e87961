"""Drivers, constant prices, suspect changes, chained indexes and first-release errors worked out by hand on made-up rows."""

import datetime as dt
import statistics

import pytest

from conftest import data_dir
from wayfarer.config import ECONOMIES_SCHEMA, EXTRACT_SCHEMA, OBSERVATION_SCHEMA
from wayfarer.operators.development import receipts_drivers, tourism_forecast, tourism_index
from wayfarer.operators.ranking import group_medians
from wayfarer.plans import jobs
from wayfarer.plans.panel import constant_price_panel
from wayfarer.plans.quality import first_release_error, suspect_changes

SCHEMA = "country_code string, year int, receipts double, arrivals double"


def test_effects_add_up_to_the_change(spark):
    rows = [("A", 2001, 100.0, 10.0), ("A", 2002, 180.0, 12.0), ("A", 2004, 1.0, 1.0), ("B", 2001, 50.0, 5.0), ("B", 2002, 20.0, 0.0)]
    found = receipts_drivers(spark.createDataFrame([*rows, rows[0], ("B", 2003, float("nan"), 2.0)], SCHEMA)).collect()
    # Spend rises from 10 to 15 a visitor; B has no visitors in 2002, and A skips 2003.
    assert [tuple(r) for r in found] == [("A", 2002, 80.0, 25.0, 55.0, 80.0)]


def test_an_economy_that_starts_reporting_does_not_move_the_index(spark):
    rows = [("A", 2000, 100.0, None), ("A", 2001, 110.0, None), ("B", 2001, 900.0, None), ("B", 2002, 450.0, None), ("A", 2002, 110.0, None)]
    economies = spark.createDataFrame([("A", "a", "North", "HIC", None, None, None, None, False)], ECONOMIES_SCHEMA)
    found = {(r.level, r.region, r.metric, r.year): tuple(r)[4:] for r in tourism_index(spark.createDataFrame(rows, SCHEMA), economies, 2000, 2003).collect()}
    assert len(found) == 3 * 2 * 4
    near = lambda *values: tuple(None if v is None else pytest.approx(v) for v in values)
    world = [found["world", None, "receipts", y] for y in range(2000, 2004)]
    assert world == [near(0, None, 100), near(1, 10, 110), near(2, 100 * (560 / 1010 - 1), 110 * 560 / 1010), near(0, None, None)]
    assert found["region", "North", "receipts", 2002] == near(1, 0, 110)
    assert found["region", None, "receipts", 2001] == near(0, None, None)
    assert found["region", None, "receipts", 2002] == near(1, -50, None)


def test_first_figures_are_compared_with_later_messages_only(spark):
    day = lambda d: dt.datetime(2021, 1, d)
    rows = [
        ("A", "S", "YR2001", None, day(1), day(1), 1), ("A", "S", "YR2001", 10.0, day(2), day(2), 2), ("A", "S", "YR2001", 8.0, day(3), day(3), 3),
        ("A", "S", "YR2002", 10.0, day(1), day(1), 4), ("A", "S", "YR2002", 14.0, day(2), day(2), 5), ("A", "S", "YR2002", 14.0, day(2), day(2), 5),
        ("A", "S", "YR2003", 5.0, day(1), day(1), 6), ("A", "S", "YR2003", None, day(2), day(2), 7),
        ("A", "S", "YR2004", 0.0, day(1), day(1), 8), ("A", "S", "YR2004", 3.0, day(2), day(2), 9),
        ("B", "S", "YR2001", 5.0, day(1), day(1), 10), ("C", "S", "yr2001", 5.0, day(1), day(1), 11),
    ]
    found = {r.economy: tuple(r)[2:] for r in first_release_error(spark.createDataFrame(rows, OBSERVATION_SCHEMA)).collect()}
    assert found == {"A": (2, 1, pytest.approx(10.0), pytest.approx(30.0)), "B": (0, 0, None, None)}


def _extract(spark, rows):
    return spark.createDataFrame([(e, s, *[cells.get(y) for y in range(2000, 2021)]) for e, s, cells in rows], EXTRACT_SCHEMA)


def test_money_at_constant_prices(spark):
    extract = _extract(spark, [
        ("A", "ST.INT.RCPT.CD", {2010: 100.0, 2011: 100.0, 2012: 100.0}),
        ("A", "EC.CPI.TOTL", {2010: 50.0, 2011: 100.0, 2012: 0.0, 2013: 50.0}),
        ("A", "EC.FX.USD", {2010: 2.0, 2011: 3.0, 2012: 3.0}),
    ])
    economies = spark.createDataFrame([("A", "a", None, "HIC", None, None, None, None, False)], ECONOMIES_SCHEMA)
    found = {r.year: (r.price_factor, r.real_receipts) for r in constant_price_panel(extract, economies).collect()}
    # Prices double while the currency loses a third of its value; an index of 0 gives no factor.
    assert found == {2010: (1.0, 100.0), 2011: (0.75, 75.0), 2012: (None, None)}


def test_medians_of_odd_even_and_tied_groups(spark):
    groups = {"odd": [3, 1, 2], "even": [4, 1, 2, 9], "tied": [5] * 7, "one": [6], "none": []}
    rows = [(g, None if v is None else float(v)) for g, values in groups.items() for v in [*values, None]]
    found = group_medians(spark.createDataFrame(rows, "g string, v double"), ["g"], "v").collect()
    assert {r.g: r["median"] for r in found} == {"odd": 2.0, "even": 3.0, "tied": 5.0, "one": 6.0}


def test_only_changes_unlike_the_others_are_suspect(spark):
    # Everyone falls by half in 2001, more or less; X falls to nothing, and Y's fall is only large in dollars.
    usual = {chr(65 + k): {2000: 100.0, 2001: 50.0 + k} for k in range(9)}
    rows = usual | {"X": {2000: 100.0, 2001: 0.0}, "Y": {2000: 1e9, 2001: 0.54e9}, "Z": {2000: 0.0, 2001: 0.0}}
    found = suspect_changes(_extract(spark, [(e, "ST.INT.ARVL", cells) for e, cells in rows.items()])).collect()
    assert [(r.economy, r.year, r.change) for r in found] == [("X", 2001, -1.0)] and found[0].score < -6


def test_repeated_and_missing_figures_in_the_search_for_suspect_changes(spark):
    nan = float("nan")
    usual = [(chr(65 + k), "ST.INT.ARVL", {2000: 100.0, 2001: 50.0 + k, 2002: nan, 2003: 7.0}) for k in range(9)]
    # X's copies average to 100 and 0, its second series is nobody else's, and Y and Z have nothing to compare.
    odd = [("X", "ST.INT.ARVL", {2000: 50.0, 2001: 0.0}), ("X", "ST.INT.ARVL", {2000: 150.0, 2001: nan}), ("X", "SP.POP.TOTL", {2000: 1.0, 2001: 9.0})]
    rows = [*usual, *odd, ("Y", "ST.INT.ARVL", {}), ("Z", "other", {2000: 1.0, 2001: 0.0}), (None, "ST.INT.ARVL", {2000: 100.0, 2001: 0.0})]
    found = suspect_changes(_extract(spark, rows)).collect()
    assert {tuple(r)[:6] for r in found} == {(e, "ST.INT.ARVL", 2001, 100.0, 0.0, -1.0) for e in ("X", None)} and len(found) == 2


def test_forecasts_follow_constant_growth_and_ignore_later_years(spark):
    grows = [("A", y, 100 * 1.1 ** (y - 2000), None) for y in (2000, 2001, 2003, 2005)]
    others = [("B", 2004, 7.0, float("nan")), ("C", 2001, 5.0, 1.0), ("C", 2002, 5.0, 1.0), ("C", 2003, 5.0, 1.0), ("C", 2004, 5.0, 0.0)]
    later = [("A", 2006, 1.0, None), ("A", 2007, 9.0, 5.0), ("D", 2006, 3.0, None)]
    found = lambda rows: {(r.country_code, r.metric): tuple(r)[2:] for r in tourism_forecast(spark.createDataFrame(rows, SCHEMA), 2005).collect()}
    with_later, without = found(grows + others + later), found(grows + others)
    assert with_later["A", "receipts"] == (pytest.approx(100 * 1.1**5), pytest.approx(100 * 1.1**6), 1.0)
    assert without == {key: (last, forecast, None) for key, (last, forecast, _) in with_later.items()}
    assert without["B", "receipts"][:2] == (7.0, 7.0) and without["C", "arrivals"][:2] == (0.0, 0.0)
    assert without["C", "receipts"][1] == pytest.approx(5.0) and len(without) == 4


@pytest.mark.parametrize("last_year", [2014, 2018])
def test_forecasts_beat_the_last_value(spark, last_year):
    rows = jobs.tourism_forecast(spark, data_dir("sf0.1"), last_year).where("actual > 0").collect()
    for metric in ("arrivals", "receipts"):
        error = lambda field: statistics.median(abs(r[field] - r.actual) / r.actual for r in rows if r.metric == metric)
        assert error("forecast") <= 0.9 * error("last_value")
