"""Narrative tables, requests and generation, checked against the totals they render."""

import uuid

from pyspark.sql import functions as F

from conftest import data_dir
from wayfarer.operators.narrative import narrate, ranking_prompts, rows_to_text
from wayfarer.plans import jobs


def test_rows_to_text_has_one_line_per_year(spark):
    rows = [("A", "receipts", 2001, 5.0, None, None), ("A", "receipts", 2000, 4.0, None, None), ("B", "receipts", 2003, 1.5, 1.0, 1.5)]
    df = spark.createDataFrame(rows, "country_name string, metric string, year int, value double, previous_value double, ratio double")
    got = {r.country_name: (r.lines, r.text) for r in rows_to_text(df).collect()}
    assert got["A"] == (2, "year|value|previous_value|ratio\n2000|4.00||\n2001|5.00||")
    assert got["B"][0] == 1


def test_trend_prompts_cover_every_reporting_name(spark):
    src = data_dir("sf0.01")
    prompts = jobs.trend_prompts(spark, src)
    totals = jobs.measure_totals(spark, src).where(F.col("metric") == "receipts")
    extent = {r.country_name: (r.first_year, r.last_year, r.n) for r in totals.groupBy("country_name").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"), F.count("*").alias("n")).collect()}
    got = prompts.collect()
    assert len(got) == len(extent)
    for r in got:
        first, last, n = extent[r.country_name]
        assert (r.first_year, r.last_year) == (first, last)
        assert r.country_name in r.prompt and str(first) in r.prompt and str(last) in r.prompt
    texts = {r.country_name: r.lines for r in jobs.rows_to_text(spark, src).collect()}
    assert texts == {k: v[2] for k, v in extent.items()}


def test_ranking_prompts_lead_with_rank_one(spark):
    src = data_dir("sf0.01")
    board = jobs.top_receipts(spark, src)
    leaders = {r.year: r.country_name for r in board.where("rank = 1").collect()}
    got = {r.year: r for r in jobs.ranking_prompts(spark, src).collect()}
    assert {y: r.leader for y, r in got.items()} == leaders
    for r in board.collect():
        assert r.country_name in got[r.year].prompt


def test_ranking_prompt_lists_lowest_first(spark):
    board = spark.createDataFrame([(2000, 1, "A", 9.0), (2000, 2, "B", 5.0), (2000, 3, "C", 1.0)], "year int, rank int, country_name string, value double")
    prompt = ranking_prompts(board).first().prompt
    assert prompt.index("3|C|1.00") < prompt.index("2|B|5.00") < prompt.index("1|A|9.00")


def test_narrate_runs_writer_per_partition(spark):
    reqs = spark.createDataFrame([(i, f"request {i}") for i in range(20)], "id int, prompt string").repartition(4)
    out = narrate(reqs, lambda most, temperature: lambda prompts: [p.upper() for p in prompts])
    assert {r.id: r.narrative for r in out.collect()} == {i: f"REQUEST {i}" for i in range(20)}


def test_stored_narratives_are_generated_once_with_the_settings(spark):
    src = data_dir("sf0.001")

    def writer(max_tokens, temperature):
        """Writes its settings and a text that no second call would repeat."""
        return lambda prompts: [f"{max_tokens} {temperature} {uuid.uuid4()}" for _ in prompts]

    trend = jobs.trend_narratives(spark, src, writer, concurrency=2)
    first = {r.country_name: r.narrative for r in trend.collect()}
    assert first == {r.country_name: r.narrative for r in trend.collect()}
    assert set(first) == {r.country_name for r in jobs.trend_prompts(spark, src).collect()}
    assert all(text.startswith("400 0.7 ") for text in first.values())
    ranking = jobs.ranking_narratives(spark, src, writer).collect()
    assert sorted(r.year for r in ranking) == sorted(r.year for r in jobs.ranking_prompts(spark, src).collect())
