"""Bounded, deterministic sampling of labelled rows for classifier training."""

from __future__ import annotations

from collections.abc import Hashable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    xxhash64,
)

from tickloom.llm.batches import text_or_empty
from tickloom.sources.tables import create_local_dataframe

MAX_CLASSES = 1024
# Per-row overhead added to the text size, so that empty rows also count towards the byte limit.
_ROW_BYTES = 16


def hash_uniform(*columns: str | Column) -> Column:
    """Hash the column values to a deterministic, uniformly distributed number in [0, 1)."""
    return pmod(xxhash64(*columns), lit(1 << 52)) / float(1 << 52)


def count_by_class(df: DataFrame, label_col: str) -> dict[Hashable, int]:
    """Return the row count for each non-null label, sorted by label."""
    counts = (
        df.dropna(subset=label_col).groupBy(label_col).count().take(MAX_CLASSES + 1)
    )
    if len(counts) > MAX_CLASSES:
        raise ValueError(
            f"{label_col} has over {MAX_CLASSES} values, too many for a class label"
        )
    return dict(sorted(counts))


def sample_binary_labels(labels: DataFrame, label_col: str, max_rows: int) -> DataFrame:
    """Uniformly sample at most ``max_rows`` ids, returning ``doc_id`` and ``label``.

    Null ids and labels other than 0 and 1 are skipped. Conflicting labels for an id resolve to 1.
    """
    valid_df = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    valid_df = valid_df.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    candidates = valid_df.filter(
        hash_uniform("doc_id") * valid_df.count() < 2 * max_rows
    )
    deduplicated = candidates.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled = deduplicated.orderBy(hash_uniform("doc_id"), "doc_id").take(max_rows)
    return broadcast(
        create_local_dataframe(labels.sparkSession, sampled, deduplicated.schema)
    )


def balanced_sample(
    docs: DataFrame, label_col: str, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample whole documents, balanced by class, up to ``max_rows`` ids and ``max_bytes`` of text.

    Sampling depends on ids and labels, not on row order or partitioning. Documents that exceed the
    remaining byte budget are skipped.
    """
    counts = count_by_class(docs, label_col)
    if not counts:
        return docs.limit(0)
    class_size = map_from_arrays(lit(list(counts)), lit(list(counts.values())))[
        col(label_col)
    ]
    ranked = docs.select(
        "doc_id",
        (hash_uniform("doc_id", label_col) * class_size).alias("place"),
        (octet_length(text_or_empty()) + _ROW_BYTES).alias("n_bytes"),
    )
    candidates = (
        ranked.filter(col("place") < 2 * max_rows)
        .groupBy("doc_id")
        .agg(F.min("place").alias("place"), F.sum("n_bytes"))
        .orderBy("place", "doc_id")
        .take(max_rows)
    )
    selected, remaining_bytes = [], max_bytes
    for doc_id, _, n_bytes in candidates:
        if doc_id is not None and n_bytes <= remaining_bytes:
            selected.append((doc_id,))
            remaining_bytes -= n_bytes
    ids = create_local_dataframe(
        docs.sparkSession, selected, docs.select("doc_id").schema
    )
    return docs.dropna(subset=label_col).join(broadcast(ids), "doc_id", "left_semi")
