"""The report build writes the same tables the single-purpose jobs return."""

import os

from compare import diff_rows
from conftest import data_dir
from wayfarer.plans import jobs
from wayfarer.plans.reports import build_report_tables
from wayfarer.sources.tables import read_published_panel


def _same(a, b):
    problems = diff_rows(a.columns, [tuple(r) for r in a.collect()], b.columns, [tuple(r) for r in b.collect()])
    assert not problems, "\n".join(problems)


def test_report_tables_equal_their_jobs(spark, scratch):
    src = data_dir("sf0.01")
    paths = build_report_tables(read_published_panel(spark, src), os.path.join(scratch, "report"))
    assert set(paths) == {"kpi", "trend", "growth", "ranking"}
    read = lambda name, like: spark.read.parquet(paths[name]).select(*like.columns)
    trend = jobs.trend_table(spark, src)
    growth = jobs.growth_summary(spark, src)
    ranking = jobs.top_boards(spark, src)
    _same(read("trend", trend), trend)
    _same(read("growth", growth), growth)
    _same(read("ranking", ranking), ranking)
    kpi = jobs.kpi_labels(spark, src)
    _same(read("kpi", kpi), kpi)
