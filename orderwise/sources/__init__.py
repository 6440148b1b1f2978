"""Table schemas, readers and snapshot writers."""

from orderwise.sources.tables import SCHEMAS, TABLE_NAMES, Tables, combine_sources, load, tables

__all__ = ["SCHEMAS", "TABLE_NAMES", "Tables", "combine_sources", "load", "tables"]
