"""Predefined corpus queries and pipeline stages over a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html), each stored as
``<name>.parquet``. Queries that train a model hold out one fold of the documents for evaluation.
"""

from __future__ import annotations

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad

from tickloom.llm.context_mixing import score_against_baseline
from tickloom.llm.decontamination import detect_contamination, drop_contaminated
from tickloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tickloom.llm.html_text import extract_text
from tickloom.llm.language_id import fit_languages, identify_languages
from tickloom.llm.packing import assemble_sequences, pack_pieces
from tickloom.llm.pseudonyms import pseudonymise
from tickloom.llm.quality import (
    PAGE_METRICS,
    co_train,
    build_document_views,
    score_quality,
    with_page_metrics,
)
from tickloom.llm.simhash import drop_near_duplicates, find_near_duplicates
from tickloom.llm.tokenization import tokenize_documents
from tickloom.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)

SECRET_CONF_KEY = "spark.tickloom.pseudonyms.secret"
SEQUENCE_LENGTH = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1

# DuckDB equivalent of ``exact_duplicate_groups``.
EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
  doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def held_out(n_folds: int) -> Column:
    """Flag documents in the held-out fold. Null ids are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(2).alias("held_out")
    )


def _with_fold(scores: DataFrame, n_folds: int) -> DataFrame:
    return scores.select("doc_id", held_out(n_folds), *scores.columns[1:])


def _fit_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    return fit_toxicity(docs, read(spark, data_dir, "labels").filter(~held_out(4)))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's visible text, preserving block, list and table layout."""
    texts = extract_text(read(spark, data_dir, "pages"), carry=("page_id", "url"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with co-trained content and metadata classifiers."""
    docs = with_page_metrics(read(spark, data_dir, "documents"))
    views = build_document_views(docs, measures=PAGE_METRICS)
    model = co_train(views, read(spark, data_dir, "labels").filter(~held_out(4)))
    return _with_fold(score_quality(views, model), 4)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, allowing up to 20% of the words to differ."""
    return detect_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace personal identifiers, dates and addresses in each text with keyed pseudonyms."""
    key = spark.conf.get(SECRET_CONF_KEY, "")
    if not key:
        warnings.warn(
            f"{SECRET_CONF_KEY} is unset, so anyone can undo these pseudonyms",
            stacklevel=2,
        )
    return pseudonymise(read(spark, data_dir, "documents"), key.encode())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language using only its text."""
    docs = read(spark, data_dir, "documents")
    return _with_fold(
        identify_languages(docs, fit_languages(docs.filter(~held_out(4)))), 4
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's probability under a context-mixing model and a unigram baseline."""
    docs = read(spark, data_dir, "documents")
    return _with_fold(score_against_baseline(docs, docs.filter(~held_out(7))), 7)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most 2.
    """
    components = find_near_duplicates(
        read(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return components.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_sequences(spark, read(spark, data_dir, "documents"), data_dir)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and the id to keep."""
    groups = find_exact_duplicates(read(spark, data_dir, "documents"))
    return groups.withColumn("text_sha256", lower(F.hex("sha256"))).drop("sha256")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and the offsets of its toxic words."""
    docs = read(spark, data_dir, "documents")
    return _with_fold(
        score_toxicity(docs, _fit_toxicity_model(spark, docs, data_dir)), 4
    )


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents, using a model trained on the labelled documents in ``data_dir``."""
    return drop_toxic(
        docs, _fit_toxicity_model(spark, read(spark, data_dir, "documents"), data_dir)
    )


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``data_dir``."""
    return drop_contaminated(docs, read(spark, data_dir, "benchmark"))


def _tokenize_docs(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    return tokenize_documents(docs, path, END_ID, SEQUENCE_LENGTH)


def pack_sequences(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack document chunks into sequences, replacing each chunk's token ids with a checksum.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    chunks = _tokenize_docs(docs, tokenizer_dir).select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(chunks, SEQUENCE_LENGTH)


def padded_sequences(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Build padded token id sequences with the same layout as ``pack_sequences``."""
    packed = pack_pieces(_tokenize_docs(docs, tokenizer_dir), SEQUENCE_LENGTH)
    return assemble_sequences(packed, SEQUENCE_LENGTH)
