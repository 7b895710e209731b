"""Readers and writers: Parquet tables, JSON Lines files and JSON result folders."""
