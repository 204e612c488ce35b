"""Readers and writers for Parquet tables, databases, CSV extracts and report sheets."""
