"""Tickloom joins a compute cluster's metric samples and job records into analysis-ready tables."""

from tickloom.functions.clock import Month
from tickloom.plans.wide_table import restructure, restructure_month
from tickloom.schema import Metric, SchemaError

__all__ = [
    "Metric",
    "Month",
    "SchemaError",
    "restructure",
]
