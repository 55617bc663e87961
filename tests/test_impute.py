"""Gap filling and the panel build on small hand-made inputs."""

import pytest
from pyspark.sql import functions as F

from wayfarer.config import EXTRACT_SCHEMA, PANEL_COLUMNS, year_columns
from wayfarer.operators.impute import mutual_impute, ratio_impute
from wayfarer.plans.panel import build_panel


def test_ratio_impute_proportional_case(spark):
    rows = [("X", 2000 + i, t, c) for i, (t, c) in enumerate(zip([None, 200.0, None, 400.0, None], [10.0, 20.0, 30.0, 40.0, 50.0]))]
    df = spark.createDataFrame(rows, "entity string, period int, target double, companion double")
    out = ratio_impute(df, "target", "companion", "entity", flag="filled").orderBy("period").collect()
    assert [r.target for r in out] == pytest.approx([100.0, 200.0, 300.0, 400.0, 500.0])
    assert [r.filled for r in out] == [True, False, True, False, True]


def test_ratio_impute_never_mixes_entities_and_keeps_zeros(spark):
    rows = [
        ("A", 1, None, 10.0), ("A", 2, 4.0, 20.0),
        ("B", 1, 0.0, 5.0), ("B", 2, None, 5.0),
        ("C", 1, None, 0.0), ("C", 2, 3.0, 0.0),  # companion mean 0: nothing is filled
        ("D", 1, None, None), ("D", 2, 1.0, 2.0),
    ]
    df = spark.createDataFrame(rows, "e string, p int, t double, c double")
    got = {(r.e, r.p): r.t for r in ratio_impute(df, "t", "c", "e").collect()}
    assert got[("A", 1)] == pytest.approx(10.0 * 4.0 / 15.0)  # ratio of means, not of pairs
    assert got[("B", 1)] == 0.0 and got[("B", 2)] == 0.0
    assert got[("C", 1)] is None
    assert got[("D", 1)] is None


def test_mutual_impute_uses_filled_arrivals(spark):
    # Arrivals 10, 20, NULL, 40 and receipts 100, NULL, 300, 800 (one economy).
    rows = [("AAA", 2000, 10.0, 100.0), ("AAA", 2001, 20.0, None), ("AAA", 2002, None, 300.0), ("AAA", 2003, 40.0, 800.0)]
    df = spark.createDataFrame(rows, "economy string, year int, arrivals double, receipts double")
    got = {r.year: (r.arrivals, r.receipts) for r in mutual_impute(df).collect()}
    assert got[2002][0] == pytest.approx(17.5)
    assert got[2001][1] == pytest.approx(365.7142857, rel=1e-6)


def _wide(spark, rows):
    cols = year_columns()
    full = []
    for economy, series, values in rows:
        cells = list(values) + [None] * (len(cols) - len(values))
        full.append((economy, series, *cells))
    return spark.createDataFrame(full, EXTRACT_SCHEMA)


def test_build_panel_fixture(spark):
    # Made-up economies and figures, small enough to check by hand.
    rows = [
        ("AAA", "ST.INT.RCPT.CD", [100.0, None, 300.0, 800.0]),
        ("AAA", "ST.INT.ARVL", [10.0, 20.0, None, 40.0]),
        ("AAA", "NY.GDP.MKTP.CD", [1000.0, 2000.0, 3000.0, 4000.0]),
        ("AAA", "SP.POP.TOTL", [5.0, 5.0, 10.0, 10.0]),
        ("AAA", "NY.GDP.PCAP.CD", [200.0, 400.0, 300.0, 400.0]),
        ("BBB", "ST.INT.RCPT.CD", [None, None, None, None]),
        ("BBB", "ST.INT.ARVL", [5.0, 6.0, 7.0, 8.0]),
        ("CCC", "ST.INT.RCPT.CD", [50.0, 0.0, None, 800.0]),
        ("CCC", "ST.INT.ARVL", [0.0, 10.0, None, 40.0]),
        ("CCC", "NY.GDP.MKTP.CD", [0.0, 500.0, None, 8000.0]),
        ("CCC", "XX.OTHER", [1.0, 1.0, 1.0, 1.0]),
        ("AGG", "ST.INT.RCPT.CD", [9.0, 9.0, 9.0, 9.0]),
        ("EMP", "ST.INT.RCPT.CD", [8.0, 8.0, 8.0, 8.0]),
        ("ZZZ", "ST.INT.RCPT.CD", [7.0, 7.0, 7.0, 7.0]),
        # A repeated key with a revised value: each year averages the copies.
        ("DUP", "ST.INT.RCPT.CD", [10.0, float("nan")]),
        ("DUP", "ST.INT.RCPT.CD", [30.0, 5.0]),
    ]
    economies = spark.createDataFrame(
        [("AAA", "Aland", "HIC"), ("BBB", "Bland, Rep.", "LIC"), ("CCC", "Cland", "UMC"),
         ("AGG", "Aggregate", None), ("EMP", "Blank", ""), ("DUP", "Dup", "LMC")],
        "id string, name string, incomeLevel string",
    )
    panel = build_panel(_wide(spark, rows), economies)
    assert panel.columns == PANEL_COLUMNS
    got = {(r.country_code, r.year): r for r in panel.collect()}
    assert set(got) == {
        ("AAA", 2000), ("AAA", 2001), ("AAA", 2002), ("AAA", 2003),
        ("BBB", 2000), ("BBB", 2001), ("BBB", 2002), ("BBB", 2003),
        ("CCC", 2000), ("CCC", 2001), ("CCC", 2003), ("DUP", 2000), ("DUP", 2001),
    }
    expected = {
        ("AAA", 2000): (10, 100, 10, 10, 2),
        ("AAA", 2001): (20, 365.7143, 18.2857, 18.2857, 4),
        ("AAA", 2002): (17.5, 300, 17.1429, 10, 1.75),
        ("AAA", 2003): (40, 800, 20, 20, 4),
        ("BBB", 2000): (5, None, None, None, None),
        ("CCC", 2000): (0, 50, None, None, None),
        ("CCC", 2001): (10, 0, 0, 0, None),
        ("CCC", 2003): (40, 800, 20, 10, None),
    }
    for key, values in expected.items():
        r = got[key]
        actual = (r.arrivals, r.receipts, r.rcpt_per_arvl, r.rcpt_per_gdp, r.arvl_per_pop)
        for a, e in zip(actual, values):
            assert (a is None and e is None) or a == pytest.approx(e, abs=1e-4), (key, actual, values)
    assert got[("DUP", 2000)].receipts == 20.0 and got[("DUP", 2001)].receipts == 5.0
    assert got[("BBB", 2000)].country_name == "Bland, Rep."


def test_imputation_keeps_observed_values(spark):
    rows = [(e, y, float(y - 1999) if (y + len(e)) % 3 else None, float(e == "B") * 7.0 + y) for e in ["A", "B", "C"] for y in range(2000, 2010)]
    df = spark.createDataFrame(rows, "economy string, year int, arrivals double, receipts double")
    out = {(r.economy, r.year): r.arrivals for r in mutual_impute(df).collect()}
    for e, y, a, _ in rows:
        if a is not None:
            assert out[(e, y)] == a
        else:
            assert out[(e, y)] is not None


def test_panel_build_is_reproducible_across_partitionings(spark):
    import os

    from wayfarer.sources.tables import read_table, scan_economies

    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    extract = read_table(spark, src, "indicator_extract")
    economies = scan_economies(spark, src)
    a = sorted(build_panel(extract, economies).collect())
    b = sorted(build_panel(extract.repartition(9).orderBy(F.rand(3)), economies).collect())
    assert a == b  # exact: the means add values in period order
