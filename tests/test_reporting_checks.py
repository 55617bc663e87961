"""Backtests, group totals, validation, shocks and stored requests on small made-up panels."""

import json
import random

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from test_properties import _close, _draw, brute_mutual
from wayfarer.config import ECONOMIES_SCHEMA, PANEL_COLUMNS, PANEL_SCHEMA
from wayfarer.operators.impute import imputation_backtest
from wayfarer.operators.narrative import model_requests
from wayfarer.operators.summary import group_report
from wayfarer.operators.trend import geometric_growth, shock_impact
from wayfarer.plans import jobs
from wayfarer.plans.quality import check_panel
from wayfarer.sources.json_lines import read_json_lines, write_json_lines


def _brute_backtest(arrivals, receipts):
    result = {}
    for name, series in (("arrivals", arrivals), ("receipts", receipts)):
        errors, observed = [], 0
        for k, value in enumerate(series):
            if value is None:
                continue
            observed += 1
            hidden = [None if i == k else v for i, v in enumerate(series)]
            filled = brute_mutual(hidden, receipts)[0] if name == "arrivals" else brute_mutual(arrivals, hidden)[1]
            if value != 0 and filled[k] is not None:
                errors.append(100 * abs(filled[k] - value) / abs(value))
        if observed:
            result[name] = (observed, len(errors), sum(errors) / len(errors) if errors else None)
    return result


@pytest.mark.parametrize("scale", [1.0, 1e9])
def test_backtest_equals_refitting_each_hidden_value(spark, scale):
    rng, rows, expected = random.Random(4), [], {}
    for e in range(80):
        value = _draw(rng, missing=rng.choice([0.1, 0.5, 0.9]))
        arrivals, receipts = [value() for _ in range(8)], [value() for _ in range(8)]
        expected |= {(str(e), name): found for name, found in _brute_backtest(arrivals, receipts).items()}
        rows += [(str(e), 2000 + k, a, r if r is None else r * scale) for k, (a, r) in enumerate(zip(arrivals, receipts))]
    cells = spark.createDataFrame(rows, "economy string, year int, arrivals double, receipts double")
    found = {(r.economy, r.series): tuple(r)[2:] for r in imputation_backtest(cells).collect()}
    assert found.keys() == expected.keys()
    for key, (observed, scored, error) in expected.items():
        assert found[key][:2] == (observed, scored) and _close(found[key][2], error), key


def _panel(spark, rows):
    """Rows of (code, year, name, class) with optional named measures."""
    full = [dict(zip(("country_code", "year", "country_name", "income_level"), r[:4])) | (r[4] if len(r) > 4 else {}) for r in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in PANEL_COLUMNS) for r in full], PANEL_SCHEMA)


def test_groups_tell_a_missing_region_from_a_total(spark):
    panel = _panel(spark, [
        ("A", 2001, "a", "HIC", {"receipts": 10.0, "arrivals": 2.0, "gdp": 100.0}),
        ("B", 2001, "b", "HIC", {"receipts": 30.0}),
        ("C", 2001, "c", "LIC", {"arrivals": 5.0, "receipts": 5.0, "gdp": 0.0}),
    ])
    economies = spark.createDataFrame([("A", "a", "North", "HIC", None, None, None, None, False)], ECONOMIES_SCHEMA)
    found = {(r.level, r.region, r.income_level): r for r in group_report(panel, economies).collect()}
    assert len(found) == 1 + 2 + 2 + 3
    world, unknown = found["world", None, None], found["region", None, None]
    assert (world.economies, world.receipts, world.spend, world.gdp_share) == (3, 45.0, 15 / 7, 15.0)
    assert (unknown.economies, unknown.receipts, unknown.spend, unknown.gdp_share) == (2, 35.0, 1.0, None)
    for level in ("region", "income", "region_income"):
        assert sum(r.receipts for key, r in found.items() if key[0] == level) == world.receipts


def test_rules_of_the_data_dictionary(spark):
    ratios = {"receipts": 10.0, "arrivals": 4.0, "gdp": 200.0, "rcpt_per_arvl": 2.5, "rcpt_per_gdp": 5.0}
    panel = _panel(spark, [
        ("A", 2001, "same", "HIC", ratios),
        ("B", 2001, "same", "LIC"),
        ("C", 2001, "same", ""),
        ("A", 2002, "same", "HIC", ratios | {"rcpt_per_gdp": 0.05}),
        ("D", 2001, "d", "HIC", {"rcpt_per_arvl": float("nan"), "arrivals": 0.0, "receipts": 3.0}),
        ("E", 2001, "e", "HIC", {"population": -1.0, "arrivals": 2.0, "arvl_per_pop": None}),
    ])
    found = {(r.country_code, r.year): r.rules for r in check_panel(panel).collect()}
    assert found == {
        ("A", 2001): ["shared_name"], ("B", 2001): ["shared_name"], ("C", 2001): ["unclassified"],
        ("A", 2002): ["rcpt_per_gdp"], ("D", 2001): [], ("E", 2001): ["arvl_per_pop", "negative"],
    }


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_row_is_published_or_quarantined(spark, folder):
    src = data_dir(folder)
    jobs.validate_panel(spark, src)
    outputs = [spark.read.parquet(jobs.source_output_path(spark, src, "validation", n)) for n in ("publishable", "quarantine")]
    panel = spark.read.parquet(f"{src}/published_panel.parquet")
    both = outputs[0].union(outputs[1].select(*PANEL_COLUMNS))
    assert both.count() == panel.count() and both.exceptAll(panel.select(*PANEL_COLUMNS)).count() == 0
    assert outputs[1].where(F.size("rules") == 0).count() == 0


def test_shock_uses_the_calendar_year(spark):
    series = {
        "normal": {2017: 100, 2018: 110, 2019: 121, 2020: 13.31},
        "early end": {2016: 100, 2017: 200},
        "gap": {2015: 100, 2018: None, 2019: 400, 2020: 0},
        "zero inside": {2017: 0, 2018: 5, 2019: 5},
        "falls to zero": {2018: 5, 2019: 0, 2020: 1},
        "empty": {2019: None},
    }
    rows = [(n, "receipts", y, None if v is None else float(v)) for n, cells in series.items() for y, v in cells.items()]
    found = shock_impact(spark.createDataFrame(rows, "country_name string, metric string, year int, value double"), 2019, 2020)
    got = {r.country_name: tuple(r)[2:] for r in found.collect()}
    near = lambda *values: tuple(None if v is None else pytest.approx(v) for v in values)
    assert got == {
        "normal": near(10, 121, 13.31, 133.1, -90), "early end": near(100, None, None, None, None),
        "gap": near(300, 400, 0, 1600, -100), "zero inside": near(None, 5, None, None, None),
        "falls to zero": near(-100, 0, 1, 0, None), "empty": (None,) * 5,
    }


def test_shock_growth_equals_geometric_growth_of_full_series(spark):
    rng = random.Random(6)
    rows = [(str(e), "m", y, rng.uniform(1, 9)) for e in range(40) for y in range(2000, 2021)]
    long = spark.createDataFrame(rows, "country_name string, metric string, year int, value double")
    old = {r.country_name: r.growth_pct for r in geometric_growth(long).collect()}
    assert {r.country_name: pytest.approx(r.growth_pct) for r in shock_impact(long, 2019, 2020).collect()} == old


def test_requests_read_back_and_keep_their_ids(spark, scratch):
    names = ['Say "A", B', " blanks ", "two\nlines\r\n", "Côte d'Ivoire   \U0001f642", "back\\slash"]
    trends = spark.createDataFrame([(n, f"about {n}") for n in names], "country_name string, prompt string")
    rankings = spark.createDataFrame([(y, f"year {y}\n|x|") for y in (2001, 2002)], "year int, prompt string")
    requests = model_requests(trends, rankings)
    write_json_lines(requests, f"{scratch}/requests")
    stored = read_json_lines(spark, f"{scratch}/requests", requests.schema).collect()
    assert {r.country_name: r.content for r in stored if r.kind == "trend"} == {n: f"about {n}" for n in names}
    again = model_requests(trends.orderBy(F.desc("prompt")).repartition(3), rankings).collect()
    ids = lambda rows: {(r.kind, r.country_name, r.year): r.request_id for r in rows}
    assert ids(stored) == ids(again) and len(set(ids(stored).values())) == 7
    line = json.loads(spark.read.text(f"{scratch}/requests").first().value)
    assert list(line) == requests.columns and (line["role"], line["max_tokens"], line["temperature"]) == ("user", 400, 0.7)
