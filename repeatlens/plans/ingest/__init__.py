"""Queries that ingest delivered files and export results."""
