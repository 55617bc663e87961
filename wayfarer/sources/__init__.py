"""Readers and writers: landed Parquet tables, headed CSV, catalog and JDBC tables."""
