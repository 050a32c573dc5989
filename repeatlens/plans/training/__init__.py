"""Queries for train/test splitting and model training."""
