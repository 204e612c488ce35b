"""Utilities that keep jobs parallel under data skew."""
