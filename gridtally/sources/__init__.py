"""Readers and writers for Parquet, catalog tables, JDBC, HTTP and ZIP archives."""
