"""Queries that clean the raw exports and check cross-table consistency."""
