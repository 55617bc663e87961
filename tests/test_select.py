"""Selections: exact names, NULL parameters and the report extract."""

from wayfarer.config import PANEL_SCHEMA
from wayfarer.operators.select import filter_entity, filter_entity_period, filter_period, report_extract

# Made-up rows: two codes share a name, and one name differs only by a leading blank.
ROWS = [
    ("AAA", 2000, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, "Aland", "HIC"),
    ("AAB", 2000, 1.5, 2.0, 3.0, 4.0, 9.0, 6.0, 7.0, 8.0, "Aland", "HIC"),
    ("AAC", 2000, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, " Aland", "HIC"),
    ("AAA", 2001, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, "Aland", "HIC"),
]


def test_filters(spark):
    df = spark.createDataFrame(ROWS, PANEL_SCHEMA)
    assert sorted(r.country_code for r in filter_entity_period(df, "Aland", 2000).collect()) == ["AAA", "AAB"]
    assert filter_entity(df, "aland").count() == 0
    assert filter_entity(df, None).count() == 0
    assert filter_period(df, None).count() == 0
    assert filter_period(df, 2001).count() == 1
    assert filter_entity(df, " Aland").count() == 1


def test_report_extract_holds_values(spark):
    got = report_extract(spark.createDataFrame(ROWS[:1], PANEL_SCHEMA)).first()
    assert tuple(got) == ("AAA", "Aland", 2000, 1.0, 7.0, 4.0, 5.0, 6.0)
    assert got.asDict()["receipt"] == 5.0


def test_a_missing_name_or_year_selects_nothing(spark):
    from conftest import data_dir
    from wayfarer.plans import jobs

    folder = data_dir("sf0.001")
    assert jobs.filter_entity(spark, folder, None).count() == 0
    assert jobs.filter_period(spark, folder, None).count() == 0
    assert jobs.filter_entity_period(spark, folder, None, 2010).count() == 0
    name = jobs.filter_entity(spark, folder).first().country_name
    assert jobs.filter_entity_period(spark, folder, name).count() >= 1
