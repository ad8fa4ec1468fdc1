"""Tests for the built-in queries and the corpus pipeline on sample and edge-case tables."""

from __future__ import annotations

import os
import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.compare import assert_same_table, row_multiset
from tests.llm.corpus import EDGE_CASE_ROWS, documents, labels
from tests.llm.test_decontamination import benchmark
from tests.llm.test_simhash import simhash
from tickloom.llm import queries
from tickloom.llm.cli import main
from tickloom.sources.scratch import materialize


@pytest.fixture(scope="module")
def truth(medium_dir):
    docs, labels_df = (
        pd.read_parquet(f"{medium_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    benchmark_items = pd.read_parquet(f"{medium_dir}/benchmark.parquet").text
    docs["leaks"] = [
        any(item in text for item in benchmark_items) for text in docs.text
    ]
    return docs.merge(labels_df, how="left")


@pytest.fixture
def run(spark, medium_dir, truth):
    def run_query(query):
        result = truth.merge(
            query(spark, medium_dir).toPandas(), on="doc_id", suffixes=("", "_new")
        )
        assert set(result.doc_id) == set(truth.doc_id)
        return result

    return run_query


def test_language_accuracy_on_held_out_documents(run):
    result = run(queries.document_languages)
    assert result.held_out.tolist() == [
        zlib.crc32(str(n).encode()) % 4 == 2 for n in result.doc_id
    ]
    assert (result.lang == result.lang_pred)[result.held_out].mean() > 0.98


def test_quality_accuracy_on_held_out_documents(run):
    result = run(queries.quality_scores).query("held_out and quality.notna()")
    assert (result.keep == result.quality).mean() > 0.95


def test_toxicity_error_rates_on_held_out_documents(run):
    positive_rates = (
        run(queries.toxicity_scores).query("held_out").groupby("toxic").predicted.mean()
    )
    assert positive_rates[0] < 0.05 and positive_rates[1] > 0.5


def test_detects_verbatim_benchmark_items(run):
    result = run(queries.benchmark_contamination)
    assert (
        result.contaminated[result.leaks].all()
        and result.contaminated[~result.leaks].mean() < 0.005
    )


def test_replaces_pii_and_warns_on_missing_key(run):
    with pytest.warns(UserWarning, match="anyone can undo"):
        result = run(queries.pseudonymised_documents)
    pii_values = result.text.str.findall(r"\S+@\S+|\+1 \S+ \S+|\b(?:\d+\.){3}\d+")
    assert pii_values.map(len).sum() > 20
    assert not any(
        value in text
        for doc_pii, text in zip(pii_values, result.text_new)
        for value in doc_pii
    )
    assert result.text.str.len().equals(result.text_new.str.len())


def test_exact_duplicate_groups_match_reference_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.EXACT_DUPLICATE_GROUPS_SQL).to_arrow_table()
    assert_same_table(queries.exact_duplicate_groups(spark, medium_dir), expected)


def test_fingerprints_are_formatted_as_16_hex_digits(run):
    result = run(queries.near_duplicate_components)
    assert result.fingerprint.tolist() == [
        f"{simhash(text) % 2**64:016x}" for text in result.text
    ]


def test_packed_piece_checksums_match_token_ids(run):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    pieces = run(queries.packed_pieces)
    assert pieces.length.sum() > 0.99 * 2048 * pieces.sequence_id.nunique()
    for piece in pieces.sample(100, random_state=0).itertuples():
        ids = np.array(
            [*tokenizer.encode(piece.text, add_special_tokens=False).ids, 1], "<u4"
        )
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(ids),
            zlib.crc32(ids[piece.start :][: piece.length]),
        )


def test_each_stage_applies_its_filter(spark, medium_dir, truth):
    docs = queries.read(spark, medium_dir, "documents")
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs
        docs = materialize(stage(spark, docs, medium_dir), name)
        assert docs.dtypes == input_df.dtypes
        stage_outputs.append(truth.merge(docs.select("doc_id").toPandas()))
    non_toxic, exact_deduped, near_deduped, decontaminated = stage_outputs
    assert non_toxic.toxic.sum() < 0.4 * truth.toxic.sum() and len(
        non_toxic
    ) > 0.8 * len(truth)
    assert sorted(exact_deduped.text) == sorted(set(non_toxic.text))
    assert near_deduped.text.map(simhash).is_unique and len(near_deduped) > 0.95 * len(
        exact_deduped
    )
    assert (
        near_deduped.leaks.any()
        and not decontaminated.leaks.any()
        and len(decontaminated) > 0.95 * len(near_deduped)
    )


@pytest.mark.parametrize(
    ("rows", "packed"),
    [([], set()), (EDGE_CASE_ROWS, {9002, 9004, 9005, 9006, 9007, 9008})],
    ids=["empty", "odd"],
)
def test_pipeline_handles_edge_case_tables(spark, tmp_path, rows, packed):
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    labels(spark, "toxic", [(9004, 0), (9005, None)]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    benchmark(spark, [(1, "suta ripo veda")]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert row_multiset(pieces.where("start = 0"), "doc_id") == {
        (n,): 1 for n in packed
    }


def test_stored_sequences_contain_token_ids_of_all_retained_documents(
    spark, small_dir, tmp_path
):
    report = corpus_pipeline.run_pipeline(spark, small_dir, str(tmp_path)).collect()
    retained_docs, sequences = (pd.read_parquet(row.folder) for row in report[-2:])
    assert [row.n_rows for row in report[-2:]] == [
        len(retained_docs),
        len(sequences),
    ] and len(retained_docs) > 100

    token_arrays = [np.frombuffer(ids, "<u4") for ids in sequences.ids]
    pieces = {
        (piece["doc_id"], piece["start"]): ids[piece["offset"] :][
            : piece["length"]
        ].tolist()
        for ids, sequence_pieces in zip(token_arrays, sequences.pieces)
        for piece in sequence_pieces
    }
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    texts = retained_docs.sort_values("doc_id").text
    encoded = (tokenizer.encode(text, add_special_tokens=False).ids for text in texts)
    stored_tokens = [token for key in sorted(pieces) for token in pieces[key]]
    assert stored_tokens == [token for ids in encoded for token in (*ids, 1)]


def test_cli_writes_query_result(spark, small_dir, tmp_path):
    main(["page_texts", "--data", small_dir, "--output", f"{tmp_path}/texts"], spark)
    texts = pd.read_parquet(f"{tmp_path}/texts")
    assert sorted(texts.page_id) == sorted(
        pd.read_parquet(f"{small_dir}/pages.parquet").page_id
    )
    assert (
        texts.text.str.contains("©").all()
        and not texts.text.str.contains(r"track\(|margin|<p>").any()
    )
