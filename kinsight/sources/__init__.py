"""Readers and writers: Parquet tables, raw text lines and tab-separated results."""
