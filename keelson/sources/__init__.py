"""Readers with declared schemas."""

from keelson.sources.tables import SCHEMAS, read_table, read_stream

__all__ = ["SCHEMAS", "read_table", "read_stream"]
