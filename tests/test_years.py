"""Panels over other years than the default ones."""

import pytest

from wayfarer.config import extract_schema
from wayfarer.plans import jobs
from wayfarer.sources.tables import scan_indicators


def test_a_panel_covers_the_years_asked_for(spark, scratch):
    # Made-up extract of 2000-2022 with one economy, whose receipts are the year.
    years = [float(y) for y in range(2000, 2023)]
    extract = spark.createDataFrame([("AAA", "ST.INT.RCPT.CD", *years)], extract_schema(2000, 2022))
    extract.write.parquet(f"{scratch}/indicator_extract.parquet")
    economies = [("AAA", "Aland", "HIC")]
    spark.createDataFrame(economies, "id string, name string, incomeLevel string").write.parquet(f"{scratch}/economies.parquet")

    got = {r.year: r.receipts for r in jobs.build_panel(spark, scratch, 2019, 2022).collect()}
    assert got == {y: float(y) for y in range(2019, 2023)}
    assert sorted(r.year for r in jobs.build_panel(spark, scratch).collect()) == list(range(2000, 2021))
    assert scan_indicators(spark, scratch, None, 2021, 2022).columns == ["economy", "series", "YR2021", "YR2022"]
    with pytest.raises(ValueError, match="YR2023"):
        jobs.build_panel(spark, scratch, 2000, 2023)
