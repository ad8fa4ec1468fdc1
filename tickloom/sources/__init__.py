"""Readers and writers for Parquet tables, CSV exports, raw dumps, databases and checkpoints."""
