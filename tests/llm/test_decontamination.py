"""Tests for the prefix-filtered join against brute-force window matching at every position."""

import math
import random

import duckdb
import pytest

from kerbflow.llm import jobs
from kerbflow.llm.decontamination import (
    compute_contamination,
    drop_contaminated,
    find_occurrences,
)
from kerbflow.llm.jobs_sql import BENCHMARK_CONTAMINATION
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    write_corpus,
)

BENCHMARK_ITEM = " ".join(f"w{number}" for number in range(20))


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def run_reference_sql(corpus_dir: str) -> list[tuple]:
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{corpus_dir}/{name}.parquet')"
        )
    return connection.sql(BENCHMARK_CONTAMINATION).fetchall()


def test_sample_contamination_matches_reference_sql(spark, small_dir):
    expected = run_reference_sql(small_dir)
    assert any(row[-1] for row in expected)
    assert_same_rows(jobs.benchmark_contamination(spark, small_dir), expected)


def test_short_duplicate_and_overlapping_items_match_reference_sql(spark, tmp_path):
    first_window = " ".join(BENCHMARK_ITEM.split()[:13])
    items = [
        (10, BENCHMARK_ITEM),
        (9, first_window),
        (9, "ONE"),
        (3, "two, words"),
        (4, "again " * 15),
    ]
    items += [
        (5, None),
        (6, "?!"),
        (7, "İSTANBUL ΟΔΟΣ"),
        (8, "οδος"),
        (None, "it s spaced out"),
    ]
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        BENCHMARK_ITEM.upper().replace(" ", "_\n"),
        f"{BENCHMARK_ITEM} {BENCHMARK_ITEM}",
        first_window.rpartition(" ")[0],
        first_window + " pad" * 247,
        first_window + " pad" * 248,
    ]
    corpus_dir = write_corpus(
        spark, tmp_path, list(enumerate(texts)), benchmark=items * 2
    )
    actual = sorted(jobs.benchmark_contamination(spark, corpus_dir).collect())
    assert_same_rows(actual, run_reference_sql(corpus_dir))
    assert [(row.n_hit, row.contaminated) for row in actual[-5:]] == [
        (20, True),
        (40, True),
        (0, False),
        (13, True),
        (13, False),
    ]


@pytest.mark.parametrize(
    ("containment", "block_bytes"), [(1.0, 4000), (0.6, 10**9), (0.3, 10**9)]
)
def test_prefix_filtering_and_blocking_match_brute_force(
    spark, containment, block_bytes
):
    rng = random.Random(0)
    texts = [rng.choices("abc", k=rng.randrange(150)) for _ in range(40)]
    items = [rng.choices("abc", k=size) for size in (2, 5, 7, 12, 20, 30)]
    expected = set()
    for item_id, item in enumerate(items):
        for window in (item[i : i + 7] for i in range(max(len(item) - 6, 1))):
            ngram_size = min(len(window), 3)
            offsets = range(len(window) - ngram_size + 1)
            for doc_id, text in enumerate(texts):
                for start in range(len(text) - len(window) + 1):
                    suffix = text[start:]
                    num_matches = sum(
                        suffix[n : n + ngram_size] == window[n : n + ngram_size]
                        for n in offsets
                    )
                    if num_matches >= math.ceil(round(containment * len(offsets), 9)):
                        expected.add((doc_id, str(item_id), start, start + len(window)))

    occurrences_df = find_occurrences(
        documents(spark, list(enumerate(map(" ".join, texts)))),
        benchmark(spark, list(enumerate(map(" ".join, items)))),
        window_words=7,
        containment=containment,
        block_bytes=block_bytes,
    )
    assert (
        set(occurrences_df.select("key.doc_id", "item_id", "start", "stop").collect())
        == expected
    )


def test_drops_only_contaminated_rows_despite_duplicate_or_null_ids(
    spark, odd_documents
):
    leaked_texts = [generate_text(2, 80), generate_text(3, 40), generate_text(5, 40)]
    benchmark_df = benchmark(
        spark, [*enumerate(leaked_texts), (9, EDGE_CASE_TEXTS[-1][-200:])]
    )
    occurrences_df = find_occurrences(odd_documents, benchmark_df)
    assert_same_rows(
        drop_contaminated(odd_documents, occurrences_df).collect(),
        [row for row in odd_documents.collect() if row.text not in leaked_texts],
    )
    report = compute_contamination(odd_documents, occurrences_df).collect()
    assert (
        len(report) == len(EDGE_CASE_ROWS)
        and sum(row.contaminated for row in report) == 5
    )
    assert [row["items"] for row in report if row.n_words == 30_000] == [["9"]]


def test_empty_tables_produce_no_occurrences(spark, odd_documents, no_documents):
    assert find_occurrences(odd_documents, benchmark(spark, [])).collect() == []
    occurrences_df = find_occurrences(
        no_documents, benchmark(spark, [(1, BENCHMARK_ITEM)])
    )
    assert compute_contamination(no_documents, occurrences_df).collect() == []
