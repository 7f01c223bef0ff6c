"""Readers and writers: raw extracts, CSV landing, and Parquet tables."""
