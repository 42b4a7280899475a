"""Readers and writers: Parquet exports, workbooks, CSV files, SQL databases and the table store."""
