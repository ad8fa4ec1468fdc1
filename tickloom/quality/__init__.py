"""Telemetry data quality issues and their impact on the export."""
