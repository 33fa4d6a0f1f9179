"""Readers and writers: typed Parquet tables, raw text extracts, CSV, workbooks, JDBC and JSON."""
