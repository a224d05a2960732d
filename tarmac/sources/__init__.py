"""Readers and writers: Parquet tables, lenient CSV lines, text reports."""

from tarmac.sources.tables import TABLES, read_table, table_path

__all__ = ["TABLES", "read_table", "table_path"]
