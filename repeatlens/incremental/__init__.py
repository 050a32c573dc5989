"""Persisted results that are updated incrementally instead of rebuilt. Updates are idempotent."""
