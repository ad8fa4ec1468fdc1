"""Batch jobs for restructuring, export, ingestion and table maintenance."""
