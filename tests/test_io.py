"""CSV and SQL table round trips."""

import os

import pytest
from pyspark.sql import functions as F

from wayfarer.config import PANEL_COLUMNS, PANEL_SCHEMA
from wayfarer.sources.csv import read_panel_csv, write_panel_csv
from wayfarer.sources.sql import read_panel_table, write_panel_table

# Made-up names exercising commas, quotes, blanks, non-ASCII letters and empty strings.
ODD_ROWS = [
    ("AAA", 2000, 1.0, 0.1, 3.0, 4.5, 1e12 / 3, None, 0.0, -1.25, 'Bland, "Rep."', "HIC"),
    ("BBB", 2001, None, None, None, None, None, None, None, None, "  Ärø Ünïon ", ""),
    ("CCC", 2020, 123456789.123, 2.0, 3.0, 0.0, 5.0, 6.0, 7.0, 8.0, "line\tbreak", None),
]


def _panel(spark, rows=ODD_ROWS):
    return spark.createDataFrame(rows, PANEL_SCHEMA)


def test_csv_round_trip_keeps_values(spark, scratch):
    path = os.path.join(scratch, "panel_csv")
    write_panel_csv(_panel(spark), path)
    back = {r.country_code: r for r in read_panel_csv(spark, path).collect()}
    assert back["AAA"].country_name == 'Bland, "Rep."'
    assert back["AAA"].receipts == 1e12 / 3
    assert back["AAA"].rcpt_per_arvl is None and back["AAA"].arvl_per_pop == -1.25
    assert back["BBB"].country_name == "  Ärø Ünïon "
    assert back["BBB"].income_level is None  # the empty string reads back as missing
    assert back["CCC"].gdp == 123456789.123
    assert list(read_panel_csv(spark, path).columns) == PANEL_COLUMNS


def test_csv_second_write_replaces_first(spark, scratch):
    path = os.path.join(scratch, "panel_csv")
    write_panel_csv(_panel(spark), path)
    write_panel_csv(_panel(spark, ODD_ROWS[:1]), path)
    assert [r.country_code for r in read_panel_csv(spark, path).collect()] == ["AAA"]


def test_catalog_table_is_replaced(spark, scratch):
    path = os.path.join(scratch, "tbl")
    write_panel_table(_panel(spark), "test_panel_tbl", path)
    stored = write_panel_table(_panel(spark, ODD_ROWS[1:]), "test_panel_tbl", path)
    rows = sorted(read_panel_table(spark, "test_panel_tbl").collect())
    assert [r.country_code for r in rows] == ["BBB", "CCC"]
    assert [r.income_level for r in rows] == ["", None]
    assert stored.columns == PANEL_COLUMNS


def test_merge_into_table_touches_only_source_years(spark, scratch):
    from wayfarer.plans.jobs import merge_into_table

    path = os.path.join(scratch, "merge_tbl")
    write_panel_table(_panel(spark), "test_merge_tbl", path)
    source = _panel(
        spark,
        [
            ("AAA", 2000, 9.0, 9.0, 9.0, 9.0, 9.0, 9.0, 9.0, 9.0, "Aland", "HIC"),
            ("NEW", 2000, 1.0, None, None, None, None, None, None, None, "New", "LIC"),
        ],
    )
    before_2020 = sorted(os.listdir(os.path.join(path, "year=2020")))
    once = sorted(merge_into_table(spark, "test_merge_tbl", source).collect())
    twice = sorted(merge_into_table(spark, "test_merge_tbl", source).collect())
    assert once == twice
    assert [(r.country_code, r.year, r.gdp) for r in once] == [
        ("AAA", 2000, 9.0), ("BBB", 2001, None), ("CCC", 2020, 123456789.123), ("NEW", 2000, 1.0)
    ]
    assert sorted(os.listdir(os.path.join(path, "year=2020"))) == before_2020


def test_csv_read_fails_on_a_malformed_record(spark, scratch):
    # Made-up CSV with a number field that does not read.
    path = os.path.join(scratch, "bad.csv")
    header = ",".join(PANEL_COLUMNS)
    with open(path, "w", encoding="utf-8") as f:
        f.write(header + "\n" + "AAA,2000,not-a-number,,,,,,,,Aland,HIC\n")
    with pytest.raises(Exception):
        read_panel_csv(spark, path).collect()


def test_catalog_table_schema_is_replaced(spark, scratch):
    path = os.path.join(scratch, "schema_tbl")
    other = spark.createDataFrame([(1, "x")], "year int, note string")
    write_panel_table(other, "test_schema_tbl", path)
    stored = write_panel_table(_panel(spark), "test_schema_tbl", path)
    assert stored.columns == PANEL_COLUMNS
    assert "note" not in spark.table("test_schema_tbl").columns
    assert stored.count() == len(ODD_ROWS)


def test_exports_have_no_row_number_column(spark):
    from conftest import data_dir
    from wayfarer.plans.jobs import export_extracts
    from wayfarer.session import source_output_path

    folder = data_dir("sf0.001")
    extract = export_extracts(spark, folder)
    assert extract.columns == ["country_code", "country_name", "year", "gdp", "rcpt_per_gdp", "arrivals", "receipt", "rcpt_per_arvl"]
    whole = spark.read.option("header", "true").csv(source_output_path(spark, folder, "exports", "panel"))
    assert whole.columns == PANEL_COLUMNS
    raw = spark.read.option("header", "true").csv(source_output_path(spark, folder, "exports", "extract"))
    assert raw.columns == extract.columns


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_replacing_a_table_leaves_no_old_year(spark, scratch, mode):
    from wayfarer.plans.jobs import merge_into_table

    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    try:
        rows = lambda *years: _panel(spark).limit(1).crossJoin(
            spark.createDataFrame([(y,) for y in years], "new_year int")
        ).withColumn("year", F.col("new_year")).drop("new_year")
        name = f"test_replace_{mode}"
        write_panel_table(rows(2000, 2020), name, scratch)
        stored = write_panel_table(rows(2001, 2002), name, scratch)
        assert sorted(r.year for r in stored.collect()) == [2001, 2002]
        merged = merge_into_table(spark, name, rows(2002, 2003))
        assert sorted(r.year for r in merged.collect()) == [2001, 2002, 2003]
        assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == mode
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)
