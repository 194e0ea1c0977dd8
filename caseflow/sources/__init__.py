"""Readers and writers: parquet tables, delimited extracts, workbooks, staging and publishing."""
