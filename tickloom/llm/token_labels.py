"""Derive token labels from document labels, for corpora without span annotations.

A toxic term is a word or stem that occurs in toxic documents far more often than expected by
chance. Toxic terms in toxic documents are labelled toxic, and all other tokens non-toxic.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, log, struct, when

from tickloom.llm.batches import chunks, to_list_array, map_batches, map_texts
from tickloom.llm.words import Words, splitmix64
from tickloom.sources.scratch import cached

_STEM_LENGTHS = (5, 7)
_NUM_SIGNATURES = 4


def distinct_examples(examples: DataFrame) -> DataFrame:
    """Return the ids of the examples that remain after removing near-duplicates.

    Without this, every word of a heavily duplicated toxic text would look like a toxic term.
    Near-duplicates likely share their minimum and maximum word trigram hash for at least one seed.
    """

    def compute_signatures(texts: pa.Array) -> np.ndarray:
        words = Words(texts)
        trigrams = (
            words.hashes
            + splitmix64(words.neighbours(1))
            + splitmix64(words.neighbours(2), 1)
        )
        non_empty = np.flatnonzero(words.counts)
        signatures = np.zeros((_NUM_SIGNATURES, len(texts)), np.uint64)
        for seed in range(_NUM_SIGNATURES):
            for reducer in (np.minimum, np.maximum):
                signatures[seed, non_empty] ^= reducer.reduceat(
                    splitmix64(trigrams, seed), words.offsets[non_empty]
                )
        return signatures.view(np.int64)

    signature_cols = [f"signature{seed}" for seed in range(_NUM_SIGNATURES)]
    schema = ", ".join(f"{name} long" for name in signature_cols)
    deduplicated = map_texts(
        examples, compute_signatures, schema, carry=("doc_id", "label")
    )
    for name in signature_cols:
        first_row = F.min(struct("doc_id", "label", *signature_cols)).alias("first")
        deduplicated = (
            deduplicated.groupBy("label", name).agg(first_row).select("first.*")
        )
    return deduplicated.select("doc_id")


def _hash_terms(words: Words) -> np.ndarray:
    """Return one row of word hashes, followed by one row of stem hashes per stem length."""
    ends = (np.minimum(words.starts + length, words.ends) for length in _STEM_LENGTHS)
    stems = (
        splitmix64(words.hash_span(words.starts, end), seed)
        for seed, end in enumerate(ends, 1)
    )
    return np.stack([words.hashes, *stems]).view(np.int64)


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of words and their stems, counting each word once per document."""
    for chunk in chunks(batches, 1 << 20):
        words = Words(chunk["text"])
        _, first_idx = np.unique(
            words.hashes.view(np.int64) + words.owners, return_index=True
        )
        terms = _hash_terms(words)[:, first_idx]
        is_toxic = chunk["label"].to_numpy()[words.owners[first_idx]]
        unique_terms, inverse = np.unique(terms.ravel(), return_inverse=True)
        n_toxic = np.bincount(inverse, np.tile(is_toxic, len(terms))).astype(np.int64)
        yield pa.record_batch(
            {"term": unique_terms, "n_toxic": n_toxic, "n": np.bincount(inverse)}
        )


def find_toxic_terms(examples: DataFrame, min_llr: float, max_terms: int) -> np.ndarray:
    """Return the hashes of the terms most strongly associated with ``label`` 1.

    ``min_llr`` is the minimum log-likelihood ratio of a term's toxic rate against the base rate
    over all terms. The toxic rate must also be at least a third of the way from the base rate to 1.
    """
    partial_counts = map_batches(
        examples.select("label", "text"),
        _count_terms,
        "term long, n_toxic long, n long",
    )
    counts = partial_counts.groupBy("term").agg(
        F.sum("n_toxic").alias("n_toxic"), F.sum("n").alias("n")
    )
    with cached(counts) as terms:
        base_rate = terms.agg(F.sum("n_toxic") / F.sum("n")).first()[0]
        if base_rate in (None, 0, 1):
            return np.empty(0, np.int64)
        rate = col("n_toxic") / col("n")
        non_toxic_part = when(
            rate < 1, (1 - rate) * log((1 - rate) / (1 - base_rate))
        ).otherwise(0)
        llr = col("n") * (rate * log(rate / base_rate) + non_toxic_part)
        toxic_terms = terms.filter(
            (rate >= base_rate + (1 - base_rate) / 3) & (llr >= min_llr)
        )
        top_terms = (
            toxic_terms.orderBy(llr.desc(), "term").select("term").take(max_terms)
        )
    return np.array([term for (term,) in top_terms], np.int64)


def label_tokens(
    examples: DataFrame, min_llr: float = 9.0, max_terms: int = 50_000
) -> DataFrame:
    """Add toxic ``spans`` to examples with ``doc_id``, a ``label`` of 0 or 1 and ``text``."""
    toxic_terms = find_toxic_terms(examples, min_llr, max_terms)

    def find_term_spans(texts: pa.Array) -> list[pa.Array]:
        words = Words(texts)
        matches = np.flatnonzero(np.isin(_hash_terms(words), toxic_terms).any(axis=0))
        spans = pa.StructArray.from_arrays(
            words.span_in_text(matches, matches), ["start", "end"]
        )
        return [to_list_array(spans, np.searchsorted(matches, words.offsets))]

    schema = "spans array<struct<start: long, end: long>>"
    annotated = map_texts(
        examples, find_term_spans, schema, carry=("doc_id", "label", "text")
    )
    return annotated.withColumn("spans", expr("filter(spans, span -> label = 1)"))
