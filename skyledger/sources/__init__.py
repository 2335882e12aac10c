"""Where tables come from and where they go: files, catalog tables, JDBC sources and sinks."""

from skyledger.sources.tables import Tables, read_table

__all__ = ["Tables", "read_table"]
