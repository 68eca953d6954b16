"""Text corpus preparation for LLM training: filtering, deduplication, privacy, tokenization and data layout.

No other part of the library imports this package. ``jobs`` runs each operator on a directory of tables.
"""
