"""Test cuckoo filter membership and compare the digest index with a reference group-by."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.compare import row_multiset
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tickloom.llm.cuckoo import CuckooFilter
from tickloom.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)

ROWS = [
    *((n, "copied" if n % 3 == 0 else f"text {n % 400}") for n in range(900)),
    *enumerate(["Copied", "copied ", "é", "é"], 1000),
    *EDGE_CASE_ROWS,
]


def expected_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    return Counter(
        (
            doc_id,
            keep_id,
            len(ids),
            doc_id == keep_id,
            hashlib.sha256(text.encode()).digest(),
        )
        for text, ids in groups.items()
        for keep_id in [max(set(ids) - {None}, default=None)]
        for doc_id in ids
    )


def digests(seed, size):
    return np.random.default_rng(seed).integers(-(2**63), 2**63, size)


def test_filter_has_no_false_negatives_and_supports_deletion():
    retained = digests(1, 15_000)
    deleted = digests(2, 15_000)
    cuckoo = CuckooFilter.holding(np.concatenate([retained, deleted]))
    assert cuckoo.slots.size == 2**15
    assert (
        cuckoo.contains(deleted).all()
        and cuckoo.contains(digests(3, 100_000)).mean() < 3e-4
    )
    cuckoo.delete(deleted)
    assert cuckoo.contains(retained).all() and cuckoo.contains(deleted).mean() < 1e-3
    assert cuckoo.insert(deleted) and np.count_nonzero(cuckoo.slots) == 30_000


def test_filter_reports_overflow_and_rejects_deleting_unknown_digest():
    cuckoo = CuckooFilter.holding(digests(1, 3000))
    with pytest.raises(KeyError):
        cuckoo.delete(digests(2, 1))
    assert not cuckoo.insert(digests(2, cuckoo.slots.size - 3000))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("digest_bits", [64, 5])
def test_groups_are_exact_even_if_digests_collide(spark, digest_bits):
    index = DigestIndex.empty(spark, 3, digest_bits).insert(documents(spark, ROWS))
    assert row_multiset(index.groups()) == expected_duplicate_groups(ROWS)


def test_index_supports_insert_delete_save_and_load(spark, tmp_path):
    def total_filter_size(index):
        return index.shards.selectExpr("sum(length(slots))").first()[0]

    small_index = DigestIndex.empty(spark, 2).insert(documents(spark, ROWS[:20]))
    large_index = small_index.insert(documents(spark, ROWS[20:]))
    assert total_filter_size(large_index) > 8 * total_filter_size(small_index)

    deleted_ids = {897, 1000, 9006, 55_555}
    large_index.delete(documents(spark, [(n, None) for n in deleted_ids])).save(
        str(tmp_path)
    )
    index = DigestIndex.load(spark, str(tmp_path))
    remaining_rows = [row for row in ROWS if row[0] not in deleted_ids]
    assert row_multiset(index.groups()) == expected_duplicate_groups(remaining_rows)
    assert index.shards.selectExpr("sum(size(digests))").first()[0] == len(
        {text or "" for _, text in remaining_rows}
    )

    query_df = documents(
        spark, [(1, "copied"), (2, "Copied"), (3, "never seen"), (4, None)]
    )
    assert set(row_multiset(index.find(query_df))) == {(1, 894, 299), (4, 9002, 2)}


def test_keeps_one_complete_row_per_distinct_text(spark):
    docs = documents(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert row_multiset(deduplicated_df, "doc_id", "kept") == {
        (row[1], "clash"): 1 for row in expected_duplicate_groups(ROWS)
    }


def test_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
