"""Physical plans: pushdown, shuffle counts, top-k limits and where Python runs."""

import contextlib
import io
import re

from conftest import data_dir
from wayfarer.plans import jobs, panel
from wayfarer.sources.tables import read_observations, read_table, scan_economies

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def _shuffles(plan: str) -> int:
    return len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|SinglePartition|RoundRobin)", plan))


def test_panel_build_from_extract_plan(spark):
    src = data_dir("sf0.01")
    plan = _plan(panel.build_panel(read_table(spark, src, "indicator_extract"), scan_economies(spark, src)))
    assert "PushedFilters: [In(series" in plan
    assert _shuffles(plan) <= 2
    assert not PYTHON_NODES.search(plan)


def test_panel_build_from_log_plan(spark):
    src = data_dir("sf0.01")
    plan = _plan(panel.build_panel_from_log(read_observations(spark, src), scan_economies(spark, src)))
    assert "partial_max" in plan  # latest vintages are aggregated before the shuffle
    assert _shuffles(plan) <= 2
    assert not PYTHON_NODES.search(plan)


def test_top_k_limits_before_the_shuffle(spark):
    plan = _plan(jobs.top_boards(spark, data_dir("sf0.01")))
    assert re.search(r"WindowGroupLimit .*Partial", plan)
    assert "PushedFilters: [IsNotNull(income_level), Not(EqualTo(income_level,))]" in plan


def test_reporting_scan_reads_only_needed_columns(spark):
    plan = _plan(jobs.kpi_mean(spark, data_dir("sf0.01")))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert set(f.split(":")[0] for f in schema.split(",")) == {"year", "rcpt_per_gdp", "country_name", "income_level"}


def test_messages_of_ordinary_cells_are_shuffled_once(spark):
    plan = _plan(jobs.latest_vintages(spark, data_dir("sf0.001")))
    ordinary = [line for line in plan.splitlines() if line.startswith("   :")]  # the union's first input
    assert sum("Exchange hashpartitioning(economy" in line for line in ordinary) == 1


def test_changes_stay_in_place_while_medians_come_to_them(spark):
    plan = _plan(jobs.suspect_changes(spark, data_dir("sf0.001")))
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
    assert "parquet" not in plan  # the changes are computed once


def test_only_narratives_run_python(spark):
    src = data_dir("sf0.001")
    assert PYTHON_NODES.search(_plan(jobs.narrate(spark, src, lambda most, temperature: list)))
    for job in (jobs.trend_table, jobs.growth_summary, jobs.kpi_labels, jobs.latest_vintages, jobs.trend_prompts):
        assert not PYTHON_NODES.search(_plan(job(spark, src))), job.__name__
