"""Near-duplicate detection with 64-bit SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated before comparison, so a group of exact duplicates costs no more than
one document. :mod:`kerbflow.llm.trie_join` links the distinct fingerprints.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from kerbflow.llm.corpus import (
    materialize_for_join,
    to_keyed_rows,
    row_key,
    sanitized_text,
)
from kerbflow.llm.trie_join import BITS, MAX_LEAVES, hamming_links
from kerbflow.operators.components import component_labels
from kerbflow.operators.skew import skew_join
from kerbflow.workspace import release_staged, stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# Shingles per chunk, small enough for the per-bit counts to fit in 16 bits.
SHINGLES_AT_ONCE = 50_000


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the bitwise strict majority of a UTF-8 text's XXH64 shingle hashes, as a signed long.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms one shingle, and a text without words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while len(chunk := np.fromiter(islice(hashes, SHINGLES_AT_ONCE), np.uint64)):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(chunk)
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64).item()


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_leaves: int = MAX_LEAVES,
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id``, the smallest id in its group.

    Groups are connected components of fingerprints within Hamming distance ``max_distance``. Texts
    without words share a group. Null ids sort last, so only an all-null group gets a null id.
    """
    return _with_group_representatives(
        documents, shingle_words, max_distance, max_leaves
    ).selectExpr("key.doc_id", "fingerprint", "leader.doc_id AS component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one full row per group: the one with the smallest id, deduplicated if it is repeated."""
    duplicate_keys = materialize_for_join(
        _with_group_representatives(documents, shingle_words, max_distance, MAX_LEAVES)
        .groupBy("key", F.expr("key = leader").alias("leads"))
        .count()
        .filter("NOT leads OR count > 1")
    )
    keyed_rows = to_keyed_rows(documents)
    deduplicated = keyed_rows.join(duplicate_keys, "key", "left_anti")
    if not (repeated_representatives := duplicate_keys.filter("leads")).isEmpty():
        row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
        numbered_rows = keyed_rows.join(
            repeated_representatives, "key", "left_semi"
        ).withColumn("copy", row_number)
        deduplicated = deduplicated.unionByName(
            numbered_rows.filter("copy = 1").drop("copy")
        )
    return deduplicated.select("row.*")


def _fingerprint(shingle_words: int) -> Column:
    @F.arrow_udf("bigint")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            hashes = [
                simhash(text.as_py(), shingle_words)
                for text in batch.cast(pa.large_binary())
            ]
            yield pa.array(hashes, pa.int64())

    return fingerprints(sanitized_text())


def _with_group_representatives(
    documents: DataFrame, shingle_words: int, max_distance: int, max_leaves: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``leader``, the smallest key in its group."""
    fingerprinted = stage(
        documents.select(
            row_key().alias("key"), _fingerprint(shingle_words).alias("fingerprint")
        )
    )
    min_key = F.min(F.struct(F.expr("key.doc_id IS NULL AS unnamed"), "key")).alias(
        "first"
    )
    distinct_fingerprints = stage(fingerprinted.groupBy("fingerprint").agg(min_key))

    edges = hamming_links(
        distinct_fingerprints.select("fingerprint"), max_distance, max_leaves
    )
    labelled = distinct_fingerprints.join(
        component_labels(edges).toDF("fingerprint", "label"), "fingerprint", "left"
    ).withColumn("label", F.coalesce("label", "fingerprint"))
    release_staged(edges)
    representatives = labelled.groupBy("label").agg(
        F.min("first")["key"].alias("leader")
    )
    representative_lookup = skew_join(labelled, representatives, "label").select(
        "fingerprint", "leader"
    )
    return skew_join(fingerprinted, representative_lookup, "fingerprint")
