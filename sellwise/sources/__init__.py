"""Readers and writers: declared-schema Parquet tables, CSV and text files, JDBC, SQL views."""
