"""Properties checked against brute-force Python on random made-up panels.

Each case draws many entities at once (with gaps, zeros and negatives), so
one Spark job checks hundreds of series; results must also ignore input
order and partitioning.
"""

import math
import random

import pytest
from pyspark.sql import functions as F

from wayfarer.operators.impute import mutual_impute
from wayfarer.operators.trend import cagr, geometric_growth


def _mean(xs):
    xs = [x for x in xs if x is not None]
    return sum(xs) / len(xs) if xs else None


def _factor(num, den):
    return None if num is None or den is None or den == 0 else num / den


def brute_mutual(arrivals, receipts):
    fa = _factor(_mean(arrivals), _mean(receipts))
    a2 = [a if a is not None else (r * fa if r is not None and fa is not None else None) for a, r in zip(arrivals, receipts)]
    fr = _factor(_mean(receipts), _mean(a2))
    r2 = [r if r is not None else (a * fr if a is not None and fr is not None else None) for a, r in zip(a2, receipts)]
    return a2, r2


def brute_growth(values):
    n = len(values)
    if n < 3:
        return None
    kept = []
    for i in range(1, n - 1):
        prev, cur = values[i - 1], values[i]
        kept.append(None if prev == 0 else cur / prev)
    if any(r is None or r < 0 for r in kept):
        return None
    if any(r == 0 for r in kept):
        return -100.0
    return (math.exp(sum(math.log(r) for r in kept) / len(kept)) - 1) * 100


def brute_cagr(values):
    xs = [v for v in values if v is not None]
    if len(xs) < 2 or xs[0] == 0:
        return None
    ratio = xs[-1] / xs[0]
    if ratio < 0:
        return None
    return (ratio ** (1 / (len(xs) - 1)) - 1) * 100


def _draw(rng, missing=0.25):
    def value():
        roll = rng.random()
        if roll < missing:
            return None
        if roll < missing + 0.05:
            return 0.0
        return round(rng.uniform(-5, 500) if rng.random() < 0.05 else rng.uniform(1, 500), 3)
    return value


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_mutual_impute_matches_brute_force_in_any_order(spark, seed):
    rng = random.Random(seed)
    value = _draw(rng)
    rows, expected = [], {}
    for e in range(60):
        years = sorted(rng.sample(range(2000, 2021), rng.randint(1, 21)))
        arrivals = [value() for _ in years]
        receipts = [value() for _ in years]
        a2, r2 = brute_mutual(arrivals, receipts)
        for y, a, r, ea, er in zip(years, arrivals, receipts, a2, r2):
            rows.append((f"E{e}", y, a, r))
            expected[(f"E{e}", y)] = (ea, er)
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "economy string, year int, arrivals double, receipts double")
    for shaped in (df, df.repartition(7), df.orderBy(F.rand(seed))):
        got = {(r.economy, r.year): (r.arrivals, r.receipts) for r in mutual_impute(shaped).collect()}
        assert set(got) == set(expected)
        for key, (ea, er) in expected.items():
            assert _close(got[key][0], ea) and _close(got[key][1], er), (key, got[key], (ea, er))


@pytest.mark.parametrize("seed", [4, 5])
def test_growth_and_cagr_match_brute_force(spark, seed):
    rng = random.Random(seed)
    value = _draw(rng, missing=0.1)
    rows, growth, compound = [], {}, {}
    for e in range(150):
        years = sorted(rng.sample(range(2000, 2021), rng.randint(1, 8)))
        values = [value() for _ in years]
        filled = [0.0 if v is None else v for v in values]
        growth[f"N{e}"] = brute_growth(filled)
        compound[f"N{e}"] = brute_cagr(values)
        rows += [(f"N{e}", "m", y, v) for y, v in zip(years, values)]
    df = spark.createDataFrame(rows, "country_name string, metric string, year int, value double").repartition(5)
    filled_df = df.withColumn("value", F.coalesce("value", F.lit(0.0)))
    got_growth = {r.country_name: r.growth_pct for r in geometric_growth(filled_df).collect()}
    got_cagr = {r.country_code: r.cagr_pct for r in cagr(df.withColumnRenamed("country_name", "country_code")).collect()}
    for name in growth:
        assert _close(got_growth[name], growth[name]), (name, got_growth[name], growth[name])
        assert _close(got_cagr[name], compound[name]), (name, got_cagr[name], compound[name])


def test_latest_vintages_match_brute_force(spark):
    import datetime as dt

    from wayfarer.config import OBSERVATION_SCHEMA
    from wayfarer.operators.vintages import latest_vintages

    rng = random.Random(9)
    base = dt.datetime(2021, 1, 1)
    rows = []
    for msg in range(1, 1500):
        cell = (rng.choice(["A", "B", "AGW"]), rng.choice(["S1", "S2"]), rng.choice(["YR2001", "YR2002", "2003", "YR2004 ", "yr2005"]))
        released = base + dt.timedelta(days=rng.randint(0, 5))  # many ties on released_at
        landed = released + dt.timedelta(hours=rng.randint(0, 3))
        value = rng.choice([None, float("nan"), 0.0, round(rng.uniform(-10, 10), 2)])
        row = (*cell, value, released, landed, msg)
        rows.append(row)
        if rng.random() < 0.1:
            rows.append(row)  # a redelivered copy
    rng.shuffle(rows)
    expected = {}
    seen = {}
    for e, s, p, v, r, l, m in rows:
        body = p.replace("YR", "").strip()
        if not body.lstrip("+-").isdigit():
            continue
        key = (e, s, int(body))
        seen.setdefault(key, set()).add(m)
        best = expected.get(key)
        if best is None or (r, l, m) > (best[1], best[2], best[3]):
            expected[key] = (None if v is None or v != v else v, r, l, m)
    got = {(x.economy, x.series, x.year): (x.value, x.released_at, x.landed_at, x.msg_id, x.vintages)
           for x in latest_vintages(spark.createDataFrame(rows, OBSERVATION_SCHEMA)).collect()}
    assert set(got) == set(expected)
    for key, (v, r, l, m) in expected.items():
        assert got[key] == (v, r, l, m, len(seen[key])), key
