"""Readers for the metadata tables and the exported document store."""

from milepost.sources.schemas import SCHEMAS, TABLE_KEYS, SOURCE_TABLES
from milepost.sources.tables import MetadataTables, load_tables, read_table

__all__ = ["SCHEMAS", "TABLE_KEYS", "SOURCE_TABLES", "MetadataTables", "load_tables", "read_table"]
