"""Test sequence packing against a greedy reference and check that documents round-trip."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import row_multiset
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tickloom.llm import tokenization
from tickloom.llm.packing import assemble_sequences, pack_pieces, plan_patterns
from tickloom.llm.tokenization import tokenize_documents


def tokenizer_path(name="word_bpe_49k"):
    return f"{os.environ['TOKENIZER_DIR']}/{name}.json"


def decode_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 30)))
def test_histogram_packing_matches_worst_fit_decreasing(histogram):
    pack_sizes = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if not pack_sizes or min(pack_sizes) + length > 20:
            pack_sizes.append(0)
        pack_sizes[pack_sizes.index(min(pack_sizes))] += length
    patterns = plan_patterns(histogram, 20)
    packs = [pattern.lengths for pattern in patterns for _ in range(pattern.count)]
    assert sorted(map(sum, packs)) == sorted(pack_sizes)
    assert Counter(length for pack in packs for length in pack) == histogram
    assert len(patterns) <= 2 * len(histogram)


def test_rejects_piece_exceeding_sequence_length():
    with pytest.raises(ValueError, match="from 1 to 8"):
        plan_patterns({9: 1}, 8)


@pytest.mark.parametrize("name", ["word_bpe_49k", "byte_bpe_50k"])
def test_documents_round_trip_through_packed_sequences(spark, monkeypatch, name):
    monkeypatch.setattr(tokenization, "_REMEMBERED_WORDS", 50)
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    edge_cases = [
        "It's<|endoftext|> ΟΔΟΣ ́x J̌ a\x1cb\x85c\xa0d 12.5",
        "\n\nA  b\t",
        "\x01 ÀÉß, Ÿÿ!! x.\x01",
    ]
    texts = edge_cases + [
        prose(rng, rng.randint(1, 150), rng.choice(["aa", "cc"])) for _ in range(150)
    ]
    rows = [*enumerate(texts), *dict(EDGE_CASE_ROWS).items()]

    pieces = tokenize_documents(documents(spark, rows), tokenizer_path(name), 1, 100)
    sequences = assemble_sequences(pack_pieces(pieces, 100), 100, pad_id=7).collect()
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))
    assert sum(row.n_tokens for row in sequences) > 0.98 * 100 * len(sequences)

    pieces_by_doc = defaultdict(dict)
    for row in sequences:
        ids, pos = decode_token_ids(row.ids), 0
        for offset, doc_id, start, length in row.pieces:
            assert offset == pos
            pos += length
            pieces_by_doc[doc_id][start] = ids[offset:pos]
        assert ids[pos:] == ([] if pos.bit_count() == 1 else [7] * (100 - pos))
    assert {
        n: [i for start in sorted(doc_pieces) for i in doc_pieces[start]]
        for n, doc_pieces in pieces_by_doc.items()
    } == {
        n: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for n, text in rows
    }


def test_equal_length_pieces_share_sequences_and_duplicates_get_distinct_positions(
    spark,
):
    pieces = spark.range(3001).selectExpr(
        "id % 2000 AS doc_id",
        "0 AS start",
        "2 AS length",
        *(f"'x' AS {c}" for c in ("rank", "part", "offset")),
    )
    packed_df = pack_pieces(pieces, 7)
    assert row_multiset(packed_df, "sequence_id", "offset", "rank") == {
        (n // 3, n % 3 * 2, "x"): 1 for n in range(3001)
    }
    assert row_multiset(pack_pieces(pieces.repartition(5), 7)) == row_multiset(
        packed_df
    )


def test_power_of_two_length_sequence_is_not_padded(spark):
    def get_sequence_lengths(n_empty):
        pieces = tokenize_documents(
            documents(spark, [(n, None) for n in range(n_empty)]),
            tokenizer_path(),
            1,
            8,
        )
        return row_multiset(
            assemble_sequences(pack_pieces(pieces, 8), 8),
            "n_tokens",
            "length(ids) DIV 4",
        )

    assert [get_sequence_lengths(n) for n in (0, 3, 4)] == [
        {},
        {(3, 8): 1},
        {(4, 4): 1},
    ]
