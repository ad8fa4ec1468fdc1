"""Telemetry models for workload types, prediction, outlier detection and effect estimation."""
