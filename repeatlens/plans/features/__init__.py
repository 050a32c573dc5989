"""Queries that build and maintain customer features."""
