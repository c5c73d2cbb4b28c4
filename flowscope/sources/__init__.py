"""Readers for the landed tables, capture files, topic messages and clean Parquet files."""

from flowscope.sources.tables import read_table, shared_dir, work_path

__all__ = ["read_table", "shared_dir", "work_path"]
