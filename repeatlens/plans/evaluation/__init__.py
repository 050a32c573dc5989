"""Queries that evaluate, calibrate and monitor the stored models."""
