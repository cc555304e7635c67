"""Tests for bounded-load sharding against a sequential reference implementation."""

import zlib
from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kerbflow.llm import jobs
from kerbflow.llm.sharding import assign_shards, ring_points, ring_position
from tests.llm.corpora import EDGE_CASE_ROWS, write_corpus


def assert_balanced_and_contiguous(rows: list, num_shards: int) -> None:
    sizes = Counter(row.shard for row in rows)
    assert {sizes[n] for n in range(num_shards)} <= {
        len(rows) // num_shards,
        -(-len(rows) // num_shards),
    }
    expected = [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_overflow_keys_probe_ring_clockwise(spark):
    keys_df = spark.range(1003).toDF("doc_id")
    ring = sorted(ring_points(spark, 7, 3).collect(), key=lambda point: point.until)
    positions = dict(keys_df.select("doc_id", ring_position("doc_id")).collect())
    primary_nodes = {
        n: bisect_left([p.until for p in ring], pos) % len(ring)
        for n, pos in positions.items()
    }
    sort_keys = {
        n: (ring[node].replica, ring[node].shard, positions[n])
        for n, node in primary_nodes.items()
    }
    queue = sorted(sort_keys, key=sort_keys.get)

    loads, expected = Counter(), {}
    for max_probes in (1, len(ring)):
        for key in queue:
            for step in range(max_probes):
                shard = ring[(primary_nodes[key] + step) % len(ring)].shard
                if key not in expected and loads[shard] < 143 + (shard < 2):
                    expected[key] = (shard, loads[shard], step > 0)
                    loads[shard] += 1

    assigned = assign_shards(keys_df, 7, virtual_nodes=3).collect()
    assert {row.doc_id: row[1:] for row in assigned} == expected
    assert any(row.overflowed for row in assigned)


def test_adding_shard_moves_few_rows_and_with_slack_only_to_new_shard(spark):
    keys_df = spark.range(40_000).toDF("doc_id")

    def count_moves_by_target_shard(slack: float) -> Counter:
        assignments = (
            assign_shards(keys_df, num_shards, slack=slack) for num_shards in (20, 21)
        )
        before, after = (dict(df["doc_id", "shard"].collect()) for df in assignments)
        return Counter(after[key] for key in before if before[key] != after[key])

    assert count_moves_by_target_shard(0.0).total() < 0.12 * 40_000
    assert list(count_moves_by_target_shard(0.5)) == [20]


def test_skewed_key_is_balanced_across_shards(spark):
    skewed_df = spark.range(3000).select(
        F.when(F.col("id") < 1000, F.col("id")).alias("doc_id")
    )
    assert_balanced_and_contiguous(assign_shards(skewed_df, 11).collect(), 11)


def test_preserves_edge_case_rows_and_replaces_conflicting_columns(
    odd_documents, no_documents
):
    assigned_df = assign_shards(odd_documents.withColumn("slot", F.lit("old")), 4)
    assert assigned_df.columns == [
        *odd_documents.columns,
        "shard",
        "slot",
        "overflowed",
    ]
    rows = assigned_df.collect()
    assert Counter(row[:-3] for row in rows) == Counter(
        map(tuple, odd_documents.collect())
    )
    assert_balanced_and_contiguous(rows, 4)
    assert assign_shards(no_documents, 4).collect() == []


def test_rejects_zero_shards(no_documents):
    with pytest.raises(ValueError, match="ring"):
        assign_shards(no_documents, 0)


def test_ring_shards_job_handles_fewer_documents_than_shards(spark, tmp_path):
    rows = jobs.ring_shards(
        spark, write_corpus(spark, tmp_path, EDGE_CASE_ROWS)
    ).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS]
    assert Counter(row[:4] for row in rows) == Counter(
        (doc_id, len(data) + 16, zlib.crc32(data), "rows") for doc_id, data in encoded
    )
    assert_balanced_and_contiguous(rows, 40)
