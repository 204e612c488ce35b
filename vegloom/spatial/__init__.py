"""Spatial analysis of surveys: the atlas, sampling by area, neighbours and populations."""
