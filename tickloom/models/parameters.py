"""Persist fitted model parameters as JSON alongside the model's tables and format them as SQL."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit


def save_parameters(
    spark: SparkSession, model_dir: str, parameters: Mapping[str, Any]
) -> None:
    """Write a model's parameters to ``model_dir`` as JSON."""
    json_df = spark.range(1, numPartitions=1).select(lit(json.dumps(parameters)))
    json_df.write.text(f"{model_dir}/parameters")


def load_parameters(spark: SparkSession, model_dir: str) -> dict[str, Any]:
    """Read the parameters written by ``save_parameters``."""
    return json.loads(spark.read.text(f"{model_dir}/parameters").first()[0])


def number(value: float) -> str:
    """Format a finite value as a full-precision SQL double literal."""
    return f"({float(value)!r}D)"


def timestamp_literal(timestamp: datetime) -> str:
    """Format a naive datetime as a SQL ``TIMESTAMP_NTZ`` literal."""
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(' ')}'"


def weighted_sum(weights: Iterable[float], terms: Iterable[str]) -> str:
    """Build a SQL expression for the dot product of ``weights`` and ``terms``."""
    products = (f"{number(weight)} * ({term})" for weight, term in zip(weights, terms))
    return f"({' + '.join(products)})"
