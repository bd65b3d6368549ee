"""Reading and writing tables: Parquet, CSV and JDBC."""

from orderlens.sources.tables import distinct_rows, read_raw_tables, read_table

__all__ = ["distinct_rows", "read_raw_tables", "read_table"]
