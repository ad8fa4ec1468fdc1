"""Test SimHash fingerprints and near-duplicate pairs against a brute-force reference."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.compare import row_multiset
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.rows import table
from tickloom.llm.simhash import (
    SegmentRing,
    find_close_pairs,
    drop_near_duplicates,
    fingerprints,
    find_near_duplicates,
)


def to_signed_int64(number):
    return number - (number >> 63 << 64)


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def simhash(text, size=3):
    words = [
        word.encode().lower() for word in re.findall(r"[^\x20\x09-\x0D]+", text or "")
    ]
    starts = range(max(len(words) - size + 1, bool(words)))
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(words[n : n + size]), 42) for n in starts],
        "u8",
    )
    return to_signed_int64(
        sum(
            1 << bit for bit in range(64) if 2 * np.sum(hashes >> bit & 1) > len(hashes)
        )
    )


@pytest.mark.parametrize("size", [1, 3])
def test_fingerprints_match_bitwise_majority_of_shingle_hashes(spark, size):
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(["A", "É b", " A\x0bb\x1cc\xa0d  e f", "a b c d", "a a a a b"]),
    ]
    result_df = fingerprints(documents(spark, rows), size)
    assert row_multiset(result_df) == Counter(
        (n, simhash(text, size)) for n, text in rows
    )


def test_each_difference_within_max_distance_matches_exactly_one_start_segment(spark):
    ring = SegmentRing(2)
    bit_flips = [bits for n in range(4) for bits in combinations(range(64), n)]
    rows = [
        {"difference": to_signed_int64(sum(1 << bit for bit in bits))}
        for bits in bit_flips
    ]
    match_count_expr = " + ".join(
        f"int({ring.links(start, 'difference')})" for start in range(ring.size)
    )
    actual = row_multiset(
        table(spark, rows, "difference long"), "bit_count(difference)", match_count_expr
    )
    assert actual == {(0, 1): 1, (1, 1): 64, (2, 1): 2016, (3, 0): 41_664}


def test_longer_chains_prune_nearly_all_false_positive_candidates(spark):
    ring = SegmentRing(2)
    candidates_df = spark.range(10_000).selectExpr(
        f"xxhash64(id) & ~{ring.chain(0, 2)} AS difference"
    )
    assert candidates_df.filter(ring.within_budgets(0, "difference")).count() <= 1


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("max_distance", "bucket_rows"), [(0, 512), (2, 512), (2, 100), (3, 200)]
)
def test_splitting_skewed_buckets_preserves_all_pairs(spark, max_distance, bucket_rows):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(20)]
    hashes = {
        to_signed_int64(
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        )
        for centre in centres * 5 + centres[:1] * 700
    }
    input_df = table(
        spark, [{"fingerprint": value} for value in hashes], "fingerprint long"
    )
    assert set(row_multiset(find_close_pairs(input_df, max_distance, bucket_rows))) == {
        pair
        for pair in combinations(sorted(hashes), 2)
        if distance(*pair) <= max_distance
    }


def test_components_include_transitive_near_duplicates(spark):
    rng, texts = random.Random(2), []
    for _ in range(4):
        words = prose(rng, 1500).split()
        for _ in range(25):
            words[rng.randrange(len(words))] = "edited"
            texts.append(" ".join(words))
    texts += texts[:1] * 60
    rows = [*zip(rng.sample(range(1000), len(texts)), texts), *EDGE_CASE_ROWS]
    hashes = {n: simhash(text) for n, text in rows if n is not None}
    component_ids = {n: n for n in hashes}
    for a, b in combinations(hashes, 2):
        if distance(hashes[a], hashes[b]) <= 2 and component_ids[a] != component_ids[b]:
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = {
                n: low if root == high else root for n, root in component_ids.items()
            }
    assert any(
        distance(hashes[n], hashes[root]) > 2 for n, root in component_ids.items()
    )

    docs = documents(spark, rows)
    result_df = find_near_duplicates(docs)
    assert row_multiset(result_df, "doc_id", "component_id") == Counter(
        (n, component_ids.get(n)) for n, _ in rows
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert row_multiset(deduped_df, "doc_id") == {
        (n,): 1 for n in {None, *component_ids.values()}
    }


def test_drop_near_duplicates_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
