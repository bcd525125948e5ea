"""Readers for extracts and raw source files, and writers for tables on shared storage."""
