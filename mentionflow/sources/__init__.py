"""Readers for the stored tables: listing dumps, message log, archive, dimensions."""

from mentionflow.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
