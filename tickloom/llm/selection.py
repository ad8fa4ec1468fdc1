"""Filter documents using keep or drop decisions keyed by ``doc_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, max_by, struct

from tickloom.functions.expressions import quoted
from tickloom.sources.scratch import materialize


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Filter documents with a null-safe ``left_semi`` or ``left_anti`` join on ``doc_id``."""
    join_keys = ids.select(col("doc_id").alias("listed_id"))
    return docs.join(join_keys, docs["doc_id"].eqNullSafe(join_keys["listed_id"]), how)


def drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop documents whose id is in ``rejected``, preserving all columns.

    The ids are materialized first so that Spark knows their size. If there are few, it can
    broadcast them instead of shuffling the text.
    """
    return filter_by_ids(
        docs, materialize(rejected.select("doc_id"), "rejected"), "left_anti"
    )


def select_kept_docs(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each id marked ``kept`` in ``decisions``.

    ``decisions`` has one row per document. For duplicate ids, the row whose text sorts last is kept.
    """
    by_id = decisions.groupBy("doc_id").agg(
        bool_or("kept").alias("kept"), count("*").alias("n")
    )
    affected_ids = materialize(by_id.filter("n > 1 OR NOT kept").drop("n"), "touched")
    unaffected_docs = filter_by_ids(docs, affected_ids, "left_anti")
    duplicate_ids = affected_ids.filter("kept")
    if duplicate_ids.isEmpty():
        return unaffected_docs
    row = max_by(struct(*map(quoted, docs.columns)), struct("text")).alias("row")
    deduplicated = (
        filter_by_ids(docs, duplicate_ids, "left_semi").groupBy("doc_id").agg(row)
    )
    return unaffected_docs.union(deduplicated.select("row.*"))
