"""Queries that profile the raw exports and the feature table."""
