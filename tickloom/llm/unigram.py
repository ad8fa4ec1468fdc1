"""A word unigram model with add-one smoothing: the baseline for a stronger language model.

Texts are split on ASCII whitespace, with A-Z lower-cased and one end token appended. The counts are
exact. The most frequent words are broadcast to avoid join skew; the remaining words are looked up
with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, log2, struct, when, xxhash64

from tickloom.llm.batches import (
    BATCH_BYTES,
    chunks,
    to_list_array,
    map_batches,
    map_texts,
    segment_sums,
    preaggregate_counts,
    text_or_empty,
)
from tickloom.llm.words import split_on_whitespace
from tickloom.operators.grouping import aggregate
from tickloom.sources.scratch import materialize

MAX_COMMON_WORDS = 1 << 19
# Words are never empty, so the empty string is safe to use as the end token.
END = ""


@dataclass(frozen=True)
class UnigramModel:
    """The count ``n`` of each ``word``, and the numbers of tokens, distinct tokens and texts."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    n_texts: int


def row_key() -> Column:
    """Build the join key ``row`` from the id and text hash, allowing for duplicate or null ids."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("row")


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    for chunk in chunks(batches, BATCH_BYTES):
        words, _ = split_on_whitespace(pc.ascii_lower(chunk[0]))
        yield pa.table(words.value_counts().flatten(), ["word", "n"])
        yield pa.table({"word": pa.array([END], words.type), "n": [chunk.num_rows]})


def fit_unigrams(docs: DataFrame) -> UnigramModel:
    """Fit a unigram model by counting tokens across all documents."""
    partial_counts = map_batches(
        docs.select(text_or_empty()),
        lambda batches: preaggregate_counts(_count_words(batches)),
        "word string, n long",
    )
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("n").alias("n")), "word-counts"
    )
    end_count = F.max(when(col("word") == END, col("n")))
    totals = counts.agg(F.sum("n"), count("*"), end_count).first()
    return UnigramModel(counts, *(total or 0 for total in totals))


def _most_frequent_words(counts: DataFrame, max_words: int) -> pa.Table:
    """Collect up to ``max_words`` words, using the lowest power-of-two count cutoff that fits."""
    log2_bucket = floor(log2("n"))
    histogram = sorted(counts.groupBy(log2_bucket).count().collect(), reverse=True)
    cumulative = np.cumsum([size for _, size in histogram])
    eligible = [
        bucket
        for (bucket, _), n_words in zip(histogram, cumulative)
        if n_words <= max_words
    ]
    return (
        counts.filter(log2_bucket >= min(eligible, default=64))
        .toArrow()
        .combine_chunks()
    )


def score_unigrams(
    docs: DataFrame, model: UnigramModel, max_common_words: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Return ``n_tokens``, ``n_known`` and ``base_score`` (log10 probability) per ``row_key``.

    A null or empty text is scored as just the end token.
    """
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        _most_frequent_words(model.counts, max_common_words)
    )

    def score_common_words(texts: pa.Array) -> list:
        words, offsets = split_on_whitespace(pc.ascii_lower(texts))
        encoded = words.dictionary_encode()
        matches = pc.index_in(broadcast_counts.value["word"], encoded.dictionary)
        log_counts = np.zeros(len(encoded.dictionary))
        counts = broadcast_counts.value["n"].filter(matches.is_valid()).to_numpy()
        log_counts[matches.drop_null().to_numpy()] = np.log10(counts + 1)
        log_counts = log_counts[encoded.indices.to_numpy()]
        rare_idx = np.flatnonzero(log_counts == 0)
        rare_words = to_list_array(
            words.take(rare_idx), np.searchsorted(rare_idx, offsets)
        )
        return [np.diff(offsets) + 1, segment_sums(log_counts, offsets), rare_words]

    schema = "n_tokens long, common_logs double, others array<string>"
    partial_scores = map_texts(
        docs, score_common_words, schema, [row_key()], chunk_bytes=BATCH_BYTES
    )
    # Attach per-text totals to a sentinel word, which contains a space so the join never matches it.
    exploded = partial_scores.selectExpr(
        "*", "posexplode(array_prepend(others, ' ')) AS (place, word)"
    )
    exploded = exploded.selectExpr(
        "row",
        "IF(place = 0, word || xxhash64(row), word) AS word",
        "IF(place = 0, (n_tokens, common_logs), NULL) AS own",
    )
    n_tokens = "max(own.n_tokens)"
    n_copies = "count(own)"
    n_unknown = (
        f"count_if(own IS NULL AND n IS NULL) DIV {n_copies} + {int(not model.n_texts)}"
    )
    log_count_sum = f"max(own.common_logs) + nvl(sum(log10(n + 1)), 0) / {n_copies}"
    log_end_count = math.log10(model.n_texts + 1)
    log_denominator = math.log10(model.n_tokens + model.n_distinct + 1)
    return aggregate(
        exploded.join(model.counts, "word", "left"),
        ["row"],
        f"{n_tokens} AS n_tokens",
        f"{n_tokens} - ({n_unknown}) AS n_known",
        f"{log_count_sum} + {log_end_count!r}D - {n_tokens} * {log_denominator!r}D AS base_score",
    )
