"""Queries that identify at-risk customers and prepare the retention campaign."""
