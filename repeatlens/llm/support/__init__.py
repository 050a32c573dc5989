"""Shared utilities for corpus operators: Arrow batching, word splitting, salted joins and connected components."""
