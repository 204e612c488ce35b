"""Structured Streaming jobs that incrementally update tables from new rows, edits and files."""
