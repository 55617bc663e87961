"""Column names, indicator presets and table schemas shared by the library."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The five indicator codes a panel uses, mapped to their published column names.
PANEL_SERIES: dict[str, str] = {
    "NY.GDP.MKTP.CD": "gdp",
    "ST.INT.RCPT.CD": "receipts",
    "ST.INT.ARVL": "arrivals",
    "SP.POP.TOTL": "population",
    "NY.GDP.PCAP.CD": "gdp_per_capita",
}

# Measure columns in the order the published panel lists them.
MEASURES: list[str] = ["gdp", "gdp_per_capita", "population", "arrivals", "receipts"]

# Default inclusive period range of a panel build.
FIRST_YEAR = 2000
LAST_YEAR = 2020


def year_columns(first: int = FIRST_YEAR, last: int = LAST_YEAR) -> list[str]:
    """Wide-extract column names for an inclusive year range: YR2000 ... YR2020."""
    return [f"YR{y}" for y in range(first, last + 1)]


# Reported measures of the dashboard: metric name -> panel column it totals.
REPORT_METRICS: dict[str, str] = {
    "receipts": "receipts",
    "arrivals": "arrivals",
    "spend": "rcpt_per_arvl",
    "gdp_share": "rcpt_per_gdp",
}

# Metrics whose growth and change the dashboard reports.
GROWTH_METRICS: list[str] = ["receipts", "arrivals", "spend"]


def _fields(spec: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in spec])


PANEL_SCHEMA = _fields(
    [
        ("country_code", StringType()),
        ("year", IntegerType()),
        ("gdp", DoubleType()),
        ("gdp_per_capita", DoubleType()),
        ("population", DoubleType()),
        ("arrivals", DoubleType()),
        ("receipts", DoubleType()),
        ("rcpt_per_arvl", DoubleType()),
        ("rcpt_per_gdp", DoubleType()),
        ("arvl_per_pop", DoubleType()),
        ("country_name", StringType()),
        ("income_level", StringType()),
    ]
)
PANEL_COLUMNS: list[str] = PANEL_SCHEMA.fieldNames()

# The eight-column report extract: code, name, year, GDP, GDP share, arrivals, receipts, spend.
REPORT_EXTRACT_SCHEMA = _fields(
    [
        ("country_code", StringType()),
        ("country_name", StringType()),
        ("year", IntegerType()),
        ("gdp", DoubleType()),
        ("rcpt_per_gdp", DoubleType()),
        ("arrivals", DoubleType()),
        ("receipt", DoubleType()),
        ("rcpt_per_arvl", DoubleType()),
    ]
)

ECONOMIES_SCHEMA = _fields(
    [
        ("id", StringType()),
        ("name", StringType()),
        ("region", StringType()),
        ("incomeLevel", StringType()),
        ("lendingType", StringType()),
        ("capitalCity", StringType()),
        ("longitude", DoubleType()),
        ("latitude", DoubleType()),
        ("is_aggregate", BooleanType()),
    ]
)


def extract_schema(first: int = FIRST_YEAR, last: int = LAST_YEAR) -> StructType:
    """The wide extract with the columns of an inclusive year range."""
    keys = [("economy", StringType()), ("series", StringType())]
    return _fields(keys + [(c, DoubleType()) for c in year_columns(first, last)])


EXTRACT_SCHEMA = extract_schema()

OBSERVATION_SCHEMA = _fields(
    [
        ("economy", StringType()),
        ("series", StringType()),
        ("period", StringType()),
        ("value", DoubleType()),
        ("released_at", TimestampType()),
        ("landed_at", TimestampType()),
        ("msg_id", LongType()),
    ]
)

SERIES_CATALOG_SCHEMA = _fields(
    [
        ("series_code", StringType()),
        ("series_name", StringType()),
        ("unit", StringType()),
        ("topic", StringType()),
        ("column_name", StringType()),
    ]
)

TABLE_SCHEMAS: dict[str, StructType] = {
    "economies": ECONOMIES_SCHEMA,
    "indicator_extract": EXTRACT_SCHEMA,
    "observation_log": OBSERVATION_SCHEMA,
    "published_panel": PANEL_SCHEMA,
    "series_catalog": SERIES_CATALOG_SCHEMA,
}
