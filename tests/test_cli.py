"""The command-line runner finds every job."""

from wayfarer.__main__ import available_jobs, main


def test_list_prints_names(capsys):
    assert main(["--list"]) == 0
    assert "build_panel" in capsys.readouterr().out.split()


def test_explain_prints_the_plan(spark, capsys):
    from conftest import data_dir

    assert main(["--explain", "kpi_mean", data_dir("sf0.001")]) == 0
    out = capsys.readouterr().out
    assert "Scan parquet" in out and "HashAggregate" in out


def test_readme_lists_every_job():
    import os
    import re

    readme = open(os.path.join(os.path.dirname(os.path.dirname(__file__)), "README.md"), encoding="utf-8").read()
    section = readme[readme.index("The jobs, by purpose") : readme.index("Operators compose directly")]
    assert set(re.findall(r"`([a-z_]+)`", section)) == set(available_jobs())
