"""Reading and writing tables."""

from kiln.sources.tables import read_table

__all__ = ["read_table"]
