"""Past states of cells, rankings and panels against plain Python on small made-up logs."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from wayfarer.config import ECONOMIES_SCHEMA, EXTRACT_SCHEMA, OBSERVATION_SCHEMA
from wayfarer.operators.impute import mutual_impute
from wayfarer.operators.vintages import cells_at_instants, latest_vintages, vintage_history
from wayfarer.plans import jobs
from wayfarer.plans.history import ranking_history
from wayfarer.plans.panel import build_panel_from_log, panels_before_and_after, restated_values
from wayfarer.sources.tables import read_extract

START = dt.datetime(2025, 1, 1)


def _log(rng, messages=300):
    """Random messages for few cells: late and repeated releases, equal times, NULLs and NaN."""
    rows = []
    for k in range(messages):
        released = START + dt.timedelta(days=rng.randrange(40))
        landed = released + dt.timedelta(days=rng.choice([0, 0, 1, 30]))
        value = rng.choice([None, float("nan"), 0.0, round(rng.uniform(1, 99), 2)])
        economy, series = rng.choice("ABC"), rng.choice(["ST.INT.ARVL", "ST.INT.RCPT.CD"])
        rows.append((economy, series, rng.choice(["YR2001", "YR2002", "y2002"]), value, released, landed, k))
    return rows + rng.choices(rows, k=30)


def _brute_history(rows):
    cells = {}
    for economy, series, period, value, released, landed, msg in set(rows):
        if period.startswith("YR"):
            value = None if value != value else value
            cells.setdefault((economy, series, int(period[2:])), set()).add((released, landed, msg, value))
    found = []
    for cell, messages in cells.items():
        previous = None
        for time in sorted({m[1] for m in messages}):
            now = max((m for m in messages if m[1] <= time), key=lambda m: m[:3])
            if now != previous:
                found.append([*cell, time, None, now[3], now[0], now[2]])
                if previous:
                    found[-2][4] = time
            previous = now
    return sorted(map(tuple, found), key=lambda r: r[:4])


@pytest.mark.parametrize("seed", [1, 2])
def test_history_equals_replaying_every_landing(spark, seed):
    rows = _log(random.Random(seed))
    log = spark.createDataFrame(rows, OBSERVATION_SCHEMA)
    found = [tuple(r) for r in vintage_history(log).collect()]
    assert sorted(found, key=lambda r: r[:4]) == _brute_history(rows)
    present = {r[:3] + (r[7],) for r in found if r[4] is None}
    assert present == {(r.economy, r.series, r.year, r.msg_id) for r in latest_vintages(log).collect()}


@pytest.mark.parametrize("busy_rows", [0, 22, 1000])
def test_busy_and_other_cells_get_the_same_latest_vintages(spark, busy_rows):
    rows = [r for r in _log(random.Random(3)) if r[2] != "y2002"]
    # Ids that return with other values or in other cells, and messages without an economy or a value.
    rows += [(*r[:3], 5.0, *r[4:]) for r in rows[:9]] + [(None, *r[1:]) for r in rows[:9]] + [("D", "S", "2001", None, START, START, None)]
    cells = {}
    for economy, series, period, value, *vintage in rows:
        value = None if value != value else value
        cells.setdefault((economy, series, int(period.replace("YR", ""))), []).append((*vintage, value))
    least_first = lambda m: (*m[:2], m[2] or 0, m[3] is not None, m[3] or 0)
    expected = {
        (*cell, *max(messages, key=least_first), len({m[2] for m in messages} - {None})) for cell, messages in cells.items()
    }
    found = latest_vintages(spark.createDataFrame(rows, OBSERVATION_SCHEMA), busy_rows).collect()
    assert {(*r[:3], r.released_at, r.landed_at, r.msg_id, r.value, r.vintages) for r in found} == expected and len(found) == len(cells)


def test_rankings_equal_one_build_per_refresh(spark):
    rows = _log(random.Random(3))
    log = spark.createDataFrame(rows, OBSERVATION_SCHEMA)
    economies = spark.createDataFrame([(c, f"name {c}", None, "HIC", None, None, None, None, False) for c in "ABC"], ECONOMIES_SCHEMA)
    instants = [int((START + dt.timedelta(days=d)).replace(tzinfo=dt.timezone.utc).timestamp()) for d in (2, 9, 30, 75)]
    found = ranking_history(log, economies, instants, k=2).collect()
    expected, before = {}, {}
    for instant in instants:
        known = log.where(F.col("landed_at") <= F.timestamp_seconds(F.lit(instant)))
        totals = {}
        for r in build_panel_from_log(known, economies).collect():
            totals.setdefault(r.year, []).append((-(r.receipts or 0.0), r.country_name))
        now = {(y, name): rank for y, names in totals.items() for rank, (_, name) in enumerate(sorted(names)[:2], 1)}
        time = dt.datetime.fromtimestamp(instant, dt.timezone.utc).replace(tzinfo=None)
        expected |= {(time, y, rank): (name, before.get((y, name))) for (y, name), rank in now.items()}
        before = now
    assert {(r.refreshed_at, r.year, r.rank): (r.country_name, r.previous_rank) for r in found} == expected
    assert any(previous is None for (time, _, _), (_, previous) in expected.items() if time > START + dt.timedelta(days=3))


def test_ranking_history_scans_the_log_once(spark):
    plan = jobs.ranking_history(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("msg_id#") and plan.count("Relation [economy") == 1


def test_instants_are_spread_after_the_last_move_by_economy(spark):
    log = spark.createDataFrame(_log(random.Random(4)), OBSERVATION_SCHEMA)
    times = [int(START.replace(tzinfo=dt.timezone.utc).timestamp()) + 86400 * d for d in range(1, 41)]
    filled = mutual_impute(cells_at_instants(log, times), "arrivals", "receipts", ["economy", "instant"])
    plan = filled._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[: plan.index("Generate explode")]


def _extract(spark, rows):
    wide = [(e, s, *[cells.get(y) for y in range(2000, 2021)]) for e, s, cells in rows]
    return spark.createDataFrame(wide, EXTRACT_SCHEMA)


def test_new_year_restates_filled_values_only(spark):
    extract = _extract(spark, [
        ("A", "ST.INT.ARVL", {2017: 10.0, 2018: 20.0, 2020: 90.0}),
        ("A", "ST.INT.RCPT.CD", {2017: 100.0, 2018: 200.0, 2019: 300.0}),
        ("B", "ST.INT.ARVL", {2018: 5.0}),
        ("B", "ST.INT.RCPT.CD", {2020: 50.0}),
        ("C", "ST.INT.ARVL", {2018: 5.0, 2019: 6.0}),
        ("C", "ST.INT.RCPT.CD", {2018: 50.0}),
    ])
    economies = spark.createDataFrame([(c, c, None, "HIC", None, None, None, None, False) for c in "ABC"], ECONOMIES_SCHEMA)
    found = restated_values(panels_before_and_after(extract, economies, 2000, 2019, 2020), 2019).collect()
    got = {(r.country_code, r.year, r.measure): (r.old_value, r.new_value) for r in found}
    # A's mean arrivals rise from 15 to 40; B's gap can be filled only once 2020 holds receipts.
    assert got[("A", 2019, "arrivals")] == (pytest.approx(300 * 15 / 200), pytest.approx(300 * 40 / 200))
    assert got[("B", 2018, "receipts")][0] is None and got[("B", 2018, "receipts")][1] > 0
    assert set(got) == {("A", 2019, "arrivals"), ("B", 2018, "receipts")}


def test_a_year_that_the_extract_lacks_is_an_error(spark):
    with pytest.raises(ValueError, match="YR2021"):
        jobs.extend_panel(spark, data_dir("sf0.001"), new_last_year=2021)
    with pytest.raises(ValueError, match="YR1999"):
        read_extract(spark, data_dir("sf0.001"), 1999, 2000)


def test_extended_panel_is_the_whole_new_build(spark):
    jobs.extend_panel(spark, data_dir("sf0.001")).collect()
    path = jobs.source_output_path(spark, data_dir("sf0.001"), "extended_panel")
    stored, built = spark.read.parquet(path), jobs.build_panel(spark, data_dir("sf0.001"))
    assert stored.columns == built.columns
    assert stored.count() == built.count() and stored.exceptAll(built).count() == 0
