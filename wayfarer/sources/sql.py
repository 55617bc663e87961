"""Panels as SQL tables: catalog tables or JDBC databases.

A catalog table is stored as Parquet partitioned by year, so a read splits
into slices by year and a year filter prunes partitions. A JDBC table is read
in parallel slices by year through Spark's partitioned JDBC reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfarer.config import FIRST_YEAR, LAST_YEAR, PANEL_COLUMNS
from wayfarer.sources.csv import write_panel_csv


def write_panel_table(
    df: DataFrame,
    table: str,
    path: str | None = None,
    partition_by: str | None = "year",
) -> DataFrame:
    """Replace the catalog table ``table`` with ``df``, schema and content.

    ``path`` places the table's files (for example in a shared warehouse
    folder, where they lie by default); ``partition_by`` partitions them. The
    replacement is whole whatever the session's partition overwrite mode. Rows
    of one partition are written together and only large partitions are split.
    No row-number column is added. Returns the table as now stored, in
    ``df``'s column order.
    """
    spark = df.sparkSession
    path = path or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{table}"
    if spark.catalog.tableExists(table) and spark.catalog.getTable(table).tableType == "MANAGED":
        spark.sql(f"DROP TABLE {table}")
    _write_files(df, path, "static", partition_by)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    partitions = f"PARTITIONED BY (`{partition_by}`)" if partition_by else ""
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet {partitions} LOCATION '{path}'")
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {table}")
    return spark.table(table).select(*df.columns)


def replace_partitions(df: DataFrame, table: str, partition_by: str = "year") -> None:
    """Overwrite only the partitions of a stored table that ``df`` has rows for."""
    spark = df.sparkSession
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'")
    _write_files(df, details.first().data_type, "dynamic", partition_by)
    spark.sql(f"MSCK REPAIR TABLE {table}")
    spark.catalog.refreshTable(table)


def _write_files(df: DataFrame, path: str, mode: str, partition_by: str | None) -> None:
    """The mode is an option of this write alone: stored with a table or session it would reach others."""
    rows = df.hint("rebalance", partition_by) if partition_by else df
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", mode)
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)


def read_panel_table(spark: SparkSession, table: str, columns: list[str] | None = None) -> DataFrame:
    """Read a catalog panel table; its year partitions are read as parallel slices."""
    return spark.table(table).select(*(columns or PANEL_COLUMNS))


def export_query_csv(spark: SparkSession, query: str, path: str) -> None:
    """Run a SQL query over the catalog and write its result as headed CSV, replacing ``path``.

    The result is written by the executors in parallel, never collected;
    there is no row-number column.
    """
    write_panel_csv(spark.sql(query), path)


def write_panel_jdbc(
    df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None
) -> None:
    """Replace a database table with ``df`` over JDBC (drop and recreate, no index column)."""
    df.write.jdbc(url, table, mode="overwrite", properties=properties or {})


def read_panel_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partitions: int = 8,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a database table, or ``(query) alias``, in ``partitions`` parallel slices by year.

    The bounds only spread the slices; the first and last slices are open
    ended and the first also takes NULL years, so no row is lost or repeated.
    """
    return spark.read.jdbc(
        url,
        table,
        column="year",
        lowerBound=first_year,
        upperBound=last_year + 1,
        numPartitions=partitions,
        properties=properties or {},
    )
