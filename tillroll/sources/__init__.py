"""Readers and writers for landed JSON, CSV exports, workbooks and Parquet tables."""
