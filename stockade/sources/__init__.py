"""Reading the operational tables and writing job outputs."""

from stockade.sources.tables import Tables, read_table

__all__ = ["Tables", "read_table"]
