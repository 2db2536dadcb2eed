"""Readers: raw tables, text lines, delimited files and JSON documents."""

from quarry.sources.tables import read_table

__all__ = ["read_table"]
