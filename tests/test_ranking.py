"""Rankings: top-k boards and global positions, checked by brute force."""

import random

from pyspark.sql import functions as F

from wayfarer.operators.ranking import global_positions, sort_by_measure, top_boards, top_k


def test_top_k_tie_at_fifth_and_short_year(spark):
    rows = [(2000, n, v) for n, v in [("E", 5.0), ("D", 5.0), ("A", 9.0), ("B", 8.0), ("C", 7.0), ("F", 5.0)]]
    rows += [(2001, "Q", 1.0), (2001, "P", 2.0)]
    df = spark.createDataFrame(rows, "year int, country_name string, value double")
    got = [(r.year, r.rank, r.country_name) for r in top_k(df, ["year"], "value", 5, ["country_name"]).orderBy("year", "rank").collect()]
    assert got == [(2000, 1, "A"), (2000, 2, "B"), (2000, 3, "C"), (2000, 4, "D"), (2000, 5, "E"), (2001, 1, "P"), (2001, 2, "Q")]


def test_top_k_code_point_order(spark):
    rows = [(2000, n, 1.0) for n in ["b", "B", "Ä", "A", " Z"]]
    df = spark.createDataFrame(rows, "year int, country_name string, value double")
    got = [r.country_name for r in top_k(df, ["year"], "value", 5, ["country_name"]).orderBy("rank").collect()]
    assert got == sorted(["b", "B", "Ä", "A", " Z"])


def test_top_boards_labels(spark):
    rows = [("receipts", 2000, "A", 125000000.0), ("arrivals", 2000, "A", 3500000.0)]
    df = spark.createDataFrame(rows, "metric string, year int, country_name string, value double")
    got = {r.metric: r.label for r in top_boards(df).collect()}
    assert got == {"receipts": "0.12 B", "arrivals": "4 M"}


def test_global_positions_match_brute_force(spark):
    rng = random.Random(7)
    rows = [(rng.choice("ab"), f"n{rng.randrange(40)}", rng.randrange(2000, 2010), float(rng.randrange(6))) for _ in range(600)]
    rows = list({(m, n, y): v for m, n, y, v in rows}.items())
    data = [(m, n, y, v) for (m, n, y), v in rows]
    df = spark.createDataFrame(data, "metric string, country_name string, year int, value double").repartition(5)
    got = {(r.metric, r.position): (r.country_name, r.year) for r in sort_by_measure(df).collect()}
    for metric in "ab":
        expected = sorted((-v, n, y) for m, n, y, v in data if m == metric)
        for i, (_, n, y) in enumerate(expected, start=1):
            assert got[(metric, i)] == (n, y)
    assert len(got) == len(data)


def test_global_positions_single_group_many_partitions(spark):
    df = spark.range(0, 1000).select(F.lit("g").alias("g"), (F.col("id") * 7 % 1000).alias("k"))
    out = global_positions(df, ["g"], [F.col("k").desc()], partitions=6)
    assert sorted((r.position, r.k) for r in out.collect()) == [(i + 1, 999 - i) for i in range(1000)]


def test_top_k_matches_brute_force_with_ties(spark):
    rng = random.Random(5)
    names = ["a", "B", "b", "Ä", " c", "d", "e", "f", "g"]
    rows = []
    for year in range(2000, 2012):
        chosen = rng.sample(names, rng.randint(1, len(names)))
        rows += [(year, n, float(rng.choice([0, 1, 2, 2, 3]))) for n in chosen]
    df = spark.createDataFrame(rows, "year int, country_name string, value double").repartition(4)
    got = {(r.year, r.rank): r.country_name for r in top_k(df, ["year"], "value", 5, ["country_name"]).collect()}
    expected = {}
    for year in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == year), key=lambda r: (-r[2], r[1].encode("utf-8")))
        for i, r in enumerate(ordered[:5], start=1):
            expected[(year, i)] = r[1]
    assert got == expected
