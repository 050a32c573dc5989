"""Structured Streaming jobs. Each converges to the result of its batch counterpart, regardless of arrival order."""
