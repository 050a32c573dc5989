"""Text corpus preprocessing for LLM training: filtering, deduplication, PII redaction, tokenisation and packing.

Each module implements one DataFrame operator, and ``queries`` applies each to a directory of input tables.
Nothing else in the library depends on this package.
"""
