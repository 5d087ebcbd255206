"""Readers and writers for Parquet tables, incrementally updated tables and workbooks."""
