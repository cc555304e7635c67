"""Tests for toxicity scoring and its nearest-neighbour index. The insults are synthetic."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from kerbflow.llm import block_max, jobs
from kerbflow.llm.batches import sizes_to_offsets, ranges
from kerbflow.llm.block_max import Vectors, build_index
from kerbflow.llm.corpus import read_corpus_table
from kerbflow.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from kerbflow.workspace import stage
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, write_corpus

INSULTS = ["grobnak", "SNÖRF", "zlurp", "vexling"]
TEXTS = {
    n: generate_text(n, 60)
    + (f" You {INSULTS[n // 5 % 4]}, {INSULTS[n % 3]}!" if n % 5 == 0 else " You!")
    for n in range(500)
}
LABELS = [(n, int(n % 5 == 0)) for n in range(400)]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


def as_vectors(matrix: np.ndarray) -> Vectors:
    rows, terms = np.nonzero(matrix)
    return Vectors(
        sizes_to_offsets(np.count_nonzero(matrix, axis=1)), terms, matrix[rows, terms]
    )


@pytest.fixture(scope="module")
def corpus(spark):
    return stage(documents(spark, list(TEXTS.items())).coalesce(2))


@pytest.fixture(scope="module")
def model(spark, corpus):
    invalid_labels = [(None, 1), (401, None), (402, 7), (9999, 1)]
    return fit_toxicity(
        corpus, make_labels_df(spark, LABELS + LABELS[:20] + invalid_labels)
    )


def test_index_returns_exact_top_k_and_prunes_postings(monkeypatch):
    rng = np.random.default_rng(0)
    matrix = rng.integers(1, 4, (6000, 40)) * (rng.random((6000, 40)) < 0.06)
    vectors = as_vectors(matrix).scaled_to_unit(np.ones(40))
    unit_vectors = matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9
    )
    index = build_index(vectors, 40)
    scan_counts = []
    total_postings = 0
    monkeypatch.setattr(
        block_max,
        "ranges",
        lambda *args: scan_counts.append(args[1].sum()) or ranges(*args),
    )
    for query in unit_vectors[:200]:
        (terms,) = np.nonzero(query)
        examples, scores = index.nearest(terms, query[terms], 7)
        similarities = unit_vectors @ query
        assert scores == pytest.approx(
            np.sort(similarities[similarities > 0])[::-1][:7]
        )
        assert scores == pytest.approx(similarities[examples]) and len(
            set(examples)
        ) == len(examples)
        total_postings += np.count_nonzero(matrix[:, terms])
    assert sum(scan_counts) < total_postings


def test_ties_are_broken_by_example_order():
    index = build_index(as_vectors(np.ones((1000, 1))), 1)
    assert index.nearest(np.array([0]), np.ones(1), 3)[0].tolist() == [0, 1, 2]


def test_neighbours_match_reference_tf_idf_without_term_selection(spark, corpus):
    term_counts = {
        n: Counter(re.findall(r"\w+", text.lower())) for n, text in TEXTS.items()
    }
    doc_freq = Counter(term for counts in term_counts.values() for term in counts)
    idf = {
        term: 1 + math.log(501 / (1 + doc_freq[term]))
        for n, _ in LABELS
        for term in term_counts[n]
    }

    def to_unit_tf_idf(counts: Counter) -> dict:
        weights = {
            term: (1 + math.log(count)) * idf.get(term, 0)
            for term, count in counts.items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    vectors = {n: to_unit_tf_idf(counts) for n, counts in term_counts.items()}
    all_terms_model = fit_toxicity(
        corpus, make_labels_df(spark, LABELS), neighbours=5, select_terms=False
    )
    for row in score_toxicity(
        corpus.filter("doc_id >= 470"), all_terms_model
    ).collect():
        query = vectors[row.doc_id]
        similarities = {
            n: sum(w * vectors[n].get(t, 0) for t, w in query.items())
            for n, _ in LABELS
        }
        nearest_ids = sorted(similarities, key=similarities.get, reverse=True)[:5]
        assert [neighbour.doc_id for neighbour in row.neighbours] == nearest_ids
        assert [neighbour.similarity for neighbour in row.neighbours] == pytest.approx(
            [similarities[n] for n in nearest_ids]
        )


def test_detects_unlabelled_insults_and_reports_evidence(corpus, model):
    assert sorted(model.vocabulary.to_pylist()) == sorted(
        word.lower() for word in INSULTS
    )
    for row in score_toxicity(corpus.filter("doc_id >= 400"), model).collect():
        is_toxic = row.doc_id % 5 == 0
        assert abs(row.score - is_toxic) < 0.05
        assert bool(row.terms) == bool(row.neighbours) == is_toxic
        assert all(
            neighbour.doc_id % 5 == 0 and neighbour.toxic == 1
            for neighbour in row.neighbours
        )


def test_edge_case_rows_are_scored_and_pass_filter_unchanged(
    spark, odd_documents, model
):
    trailing_insult_df = documents(spark, [(77, generate_text(7, 30_000) + " zlurp")])
    filtered_df = drop_toxic(odd_documents.union(trailing_insult_df), model)
    assert Counter(filtered_df.collect()) == Counter(odd_documents.collect())
    scores = [row.score for row in score_toxicity(odd_documents, model).collect()]
    assert (
        len(scores) == len(EDGE_CASE_ROWS)
        and len(set(scores)) == 1
        and 0 < scores[0] < 0.5
    )


def test_model_respects_example_and_posting_limits(spark, corpus):
    labels_df = make_labels_df(spark, LABELS)
    bounded_model = fit_toxicity(
        corpus, labels_df, max_examples=150, max_postings=99, select_terms=False
    )
    assert (
        len(bounded_model.labels) == 150
        and 50 < len(bounded_model.index.posting_weight) <= 99
    )


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(0, 1), (3, 1), (4, 1)]], ids=str)
def test_drops_no_rows_with_insufficient_labels(
    spark, odd_documents, no_documents, labels
):
    fitted_model = fit_toxicity(odd_documents, make_labels_df(spark, labels))
    assert drop_toxic(odd_documents, fitted_model).count() == len(EDGE_CASE_ROWS)
    assert score_toxicity(no_documents, fitted_model).collect() == []


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    original_dir = write_corpus(spark, tmp_path / "first", list(TEXTS.items()), LABELS)
    scored = sorted(jobs.toxicity_scores(spark, original_dir).collect())
    flipped = [(n, toxic ^ scored[n].held_out) for n, toxic in LABELS]
    flipped_dir = write_corpus(
        spark, tmp_path / "second", list(TEXTS.items())[::-1], flipped
    )
    assert (
        flipped != LABELS
        and sorted(jobs.toxicity_scores(spark, flipped_dir).collect()) == scored
    )


def test_held_out_predictions_meet_quality_thresholds(spark, large_dir):
    labels_df = read_corpus_table(spark, large_dir, "labels")
    rows = (
        jobs.toxicity_scores(spark, large_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    confusion = Counter((row.toxic, row.predicted) for row in rows)
    # Some sample texts labelled toxic are junk with no insults, so recall cannot reach 1.
    f1 = 2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
    assert f1 > 0.9 and confusion[0, 0] > 99 * confusion[0, 1]
    assert np.mean([row.score - row.toxic for row in rows]) == pytest.approx(
        0, abs=0.02
    )
