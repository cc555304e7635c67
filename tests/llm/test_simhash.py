"""Tests for SimHash grouping against a pure-Python, all-pairs reference implementation."""

import random
import re
import string
from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq
import pytest
import xxhash

from kerbflow.llm import jobs, trie_join
from kerbflow.llm import simhash as fingerprints
from kerbflow.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from kerbflow.llm.trie_join import hamming_links
from kerbflow.workspace import stage
from tests import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, documents, generate_text


def plain_fingerprint(text: str | None) -> int:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def groups(hashes: dict, max_distance: int) -> dict:
    pairs = combinations(hashes, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if ((hashes[a] ^ hashes[b]) % 2**64).bit_count() <= max_distance
    ]
    return brute_force.components(hashes, edges)


def test_fingerprints_match_reference_regardless_of_shingle_batching(monkeypatch):
    monkeypatch.setattr(fingerprints, "SHINGLES_AT_ONCE", 1000)
    for text in [*EDGE_CASE_TEXTS, "a b c d"]:
        assert simhash((text or "").encode()) % 2**64 == plain_fingerprint(text)


@pytest.mark.parametrize(
    ("distance", "mean_leaves", "max_leaves"),
    [(3, 1000, 10_000), (3, 1000, 40), (3, 0, 10_000), (6, 1, 10_000), (0, 1, 9)],
    ids=["four tries", "crowded nodes", "many tries", "wide budget", "no budget"],
)
def test_trie_join_components_match_brute_force(
    spark, monkeypatch, distance, mean_leaves, max_leaves
):
    monkeypatch.setattr(trie_join, "MEAN_LEAVES", mean_leaves)
    monkeypatch.setattr(trie_join, "PAIRS_AT_ONCE", 50)
    monkeypatch.setattr(trie_join, "STRIDE_BITS", 12)
    rng = random.Random(distance)
    hashes = [0, -1, -(2**63), *(rng.getrandbits(64) - 2**63 for _ in range(20))]
    hashes += [rng.getrandbits(30) for _ in range(100)]
    for _ in range(400):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 2))
        )
        hashes.append((rng.choice(hashes) + 2**63 ^ flip_mask) - 2**63)
    hashes = {value: value for value in hashes}

    hashes_df = stage(
        spark.createDataFrame([(value,) for value in hashes], "value bigint")
    )
    edges = hamming_links(hashes_df, distance, max_leaves).collect()
    assert brute_force.components(hashes, edges) == groups(hashes, distance)


def test_edge_count_is_linear_in_dense_group_size(spark):
    rows = [(1 << a | 1 << b,) for a, b in combinations(range(63), 2)]
    edges_df = hamming_links(stage(spark.createDataFrame(rows, "value bigint")), 3)
    assert len(rows) - 1 <= edges_df.count() < 4 * len(rows)


def test_sample_groups_match_brute_force(spark, small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    hashes = dict(zip(table["doc_id"], map(plain_fingerprint, table["text"])))
    expected = groups(hashes, 3)
    assert len(set(expected.values())) < len(hashes)
    assert sorted(jobs.simhash_groups(spark, small_dir).collect()) == sorted(
        (doc_id, f"{value:016x}", expected[doc_id]) for doc_id, value in hashes.items()
    )


def test_deduplication_keeps_one_row_per_group(spark, odd_documents):
    duplicates = [
        (None, "ONE"),
        (60, EDGE_CASE_TEXTS[-1] + " more"),
        *[(61, generate_text(6, 20))] * 500,
    ]
    corpus_df = odd_documents.union(documents(spark, duplicates))
    group_sizes = Counter(
        row.component_id for row in find_near_duplicate_groups(corpus_df).collect()
    )
    assert group_sizes.total() == len(EDGE_CASE_ROWS) + len(duplicates)
    assert [group_sizes[n] for n in (0, 3, 11, 50, None, -(2**63))] == [
        3,
        2,
        2,
        3,
        1,
        501,
    ]

    expected = {
        row for row in odd_documents.collect() if row.doc_id not in (1, 2, 2**63 - 1)
    }
    assert Counter(drop_near_duplicates(corpus_df).collect()) == Counter(expected)


def test_empty_input_produces_no_groups(no_documents):
    assert find_near_duplicate_groups(no_documents).collect() == []
    assert drop_near_duplicates(no_documents).collect() == []
