"""Declared schemas and readers for the programme's tables."""

from partnerlens.sources.tables import SCHEMAS, read_stream, read_table, Tables

__all__ = ["SCHEMAS", "read_stream", "read_table", "Tables"]
