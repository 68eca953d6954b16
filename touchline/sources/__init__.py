"""Readers for archived responses, stored as Parquet tables or as a directory tree of files."""
