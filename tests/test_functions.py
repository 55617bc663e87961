"""Scalar functions: null-safe division, missing markers, period labels and labels."""

from wayfarer.functions import labels
from wayfarer.functions.arithmetic import normalize_missing, safe_divide, safe_percent
from wayfarer.functions.periods import parse_period


def _one_col(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_safe_divide_basic(spark):
    got = _one_col(spark, [(1000.0, 10.0), (2000.0, 20.0), (0.0, 5.0)], "n double, d double", safe_divide("n", "d"))
    assert got == [100.0, 100.0, 0.0]


def test_safe_divide_zero_denominator(spark):
    got = _one_col(spark, [(1000.0, 0.0), (2000.0, 10.0), (None, 3.0), (4.0, None)], "n double, d double", safe_divide("n", "d"))
    assert got == [None, 200.0, None, None]


def test_safe_percent(spark):
    got = _one_col(spark, [(50.0, 1000.0), (200.0, 4000.0), (1.0, 0.0)], "n double, d double", safe_percent("n", "d"))
    assert got == [5.0, 5.0, None]


def test_safe_divide_integers_give_doubles(spark):
    got = _one_col(spark, [(7, 2)], "n int, d int", safe_divide("n", "d"))
    assert got == [3.5]


def test_normalize_missing(spark):
    got = _one_col(
        spark, [(float("nan"),), (None,), (0.0,), (-1.5,)], "v double", normalize_missing("v")
    )
    assert got == [None, None, 0.0, -1.5]


def test_parse_period_cases(spark):
    labels_ = ["YR2005", "YR2005 ", "2005", "YR-2005", "yr2005", "Y2005", " YR2010", "+2007", "YR20.5", "", "YRYR2001"]
    got = _one_col(spark, [(x,) for x in labels_], "p string", parse_period("p"))
    assert got == [2005, 2005, 2005, -2005, None, None, 2010, 2007, None, None, 2001]


def test_labels_round_half_even(spark):
    rows = [(1234567000000.0,), (125000000.0,)]
    assert _one_col(spark, rows, "v double", labels.format_billions("v")) == ["1,234.57 B", "0.12 B"]
    rows = [(2500000.0,), (3500000.0,)]
    assert _one_col(spark, rows, "v double", labels.format_millions("v")) == ["2 M", "4 M"]
    assert _one_col(spark, [(1234.5,), (0.0,)], "v double", labels.format_currency("v")) == ["$ 1,234.50", "$ 0.00"]
    assert _one_col(spark, [(5.0,), (1234.5,)], "v double", labels.format_percent("v")) == ["5.00%", "1234.50%"]
    assert _one_col(spark, [(None,)], "v double", labels.format_percent("v")) == [None]


def test_kpi_cards(spark):
    df = spark.createDataFrame(
        [(1.5e9, 5.0, 3e10, 2000000.0, 750.0), (1.5e9, None, 0.0, 0.0, 0.0)],
        "r double, s double, g double, a double, p double",
    )
    got = df.select(
        labels.receipts_card("r", "s"), labels.gdp_card("g"), labels.arrivals_card("a"), labels.spend_card("p")
    ).collect()
    assert tuple(got[0]) == ("1,500 M$ (5.00% to GDP)", "30 B$", "2,000,000", "750.00 $")
    assert tuple(got[1]) == ("1,500 M$", "0 B$", "0", "0.00 $")


def test_metric_label(spark):
    df = spark.createDataFrame(
        [("receipts", 125000000.0), ("arrivals", 3500000.0), ("spend", 1234.5), ("gdp_share", 1234.5)],
        "m string, v double",
    )
    got = [r[0] for r in df.select(labels.metric_label("m", "v")).collect()]
    assert got == ["0.12 B", "4 M", "$ 1,234.50", "1234.50%"]


def _parse_like_a_reader(label):
    body = label.replace("YR", "").strip(" \t")
    sign, digits = (body[0], body[1:]) if body and body[0] in "+-" else ("", body)
    if not digits or not all("0" <= ch <= "9" for ch in digits):
        return None
    value = int(sign + digits)
    return value if -(2**31) <= value < 2**31 else None


def test_parse_period_matches_a_plain_reader_on_random_labels(spark):
    import random

    rng = random.Random(11)
    alphabet = ["YR", "Y", "R", "yr", " ", "\t", "+", "-", ".", "e", "L", "0", "1", "2", "5", "9"]
    labels_ = sorted({"".join(rng.choice(alphabet) for _ in range(rng.randint(0, 8))) for _ in range(3000)})
    labels_ += ["YR2147483647", "YR2147483648", "YR-2147483648", "YR0002005"]
    got = _one_col(spark, [(x,) for x in labels_], "p string", parse_period("p"))
    mismatches = [(x, g, _parse_like_a_reader(x)) for x, g in zip(labels_, got) if g != _parse_like_a_reader(x)]
    assert not mismatches, mismatches[:10]
