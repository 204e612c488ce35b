"""Similarity search over survey plant lists, without an all-pairs comparison."""
