"""Readers and writers for the store's tables."""

from cadenza.sources.store import SCHEMAS, TABLES, SchemaError, Store, read_table

__all__ = ["SCHEMAS", "TABLES", "SchemaError", "Store", "read_table"]
