"""Readers and writers: table folders, the device export, database snapshots and exports."""

from glucose_engine.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
