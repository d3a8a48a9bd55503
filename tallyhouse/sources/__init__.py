"""Readers and writers for Parquet tables, journals, CSV exports, JSON rule files and the warehouse."""
