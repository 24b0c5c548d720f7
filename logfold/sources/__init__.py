"""Readers and writers: landed tables, delimited text, JSON, Parquet, JDBC, streams."""
