"""Queries that explain repeat-purchase scores."""
