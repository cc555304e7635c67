"""Tests for quality signals against plain Python, and the label model against known accuracies."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from kerbflow.llm import jobs
from kerbflow.llm.corpus import read_corpus_table
from kerbflow.llm.quality import Rule, assess_quality, fit_label_model
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, write_corpus


def base_signals(text: str | None) -> tuple:
    def split_words(segment: str) -> list[str]:
        return re.findall(r"[^\x20\x09-\x0D]+", segment)

    words = split_words(text or "")
    lines = list(filter(split_words, (text or "").split("\n")))
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_base_signals_match_python_reference(spark, tmp_path):
    rng = random.Random(0)
    fragments = ["a ", "b ", "a\n", "😀\t", "# ", "\n", "\r\n"]
    rows = EDGE_CASE_ROWS + [
        (100 + n, "".join(rng.choices(fragments, k=n))) for n in range(120)
    ]
    actual = jobs.quality_verdicts(spark, write_corpus(spark, tmp_path, rows)).collect()
    assert Counter(row[:7] for row in actual) == Counter(
        (n, *base_signals(t)) for n, t in rows
    )
    assert not any(row.kept and row.base_failed for row in actual)


def test_label_model_recovers_rule_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.99, 0.9, 0.7, 0.95, 0.5])
    accuracy_on_bad = np.array([0.6, 0.9, 0.8, 0.85, 0.5])
    is_good = rng.random((30_000, 1)) < 0.7
    is_correct = rng.random((30_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((30_000, 5)) < 0.8)
    rules = [Rule(name, "", "") for name in "abcde"]
    votes_df = spark.createDataFrame(
        np.hstack([is_good, votes]), ["good", *"abcde"]
    ).selectExpr(
        "good",
        "struct(a, b, c, d, e) AS votes",
        "least(a, b, c, d, e) >= 0 AS passes_all",
    )
    model = fit_label_model(votes_df, rules)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)

    posterior_accuracy, all_rules_accuracy = (
        votes_df.withColumn("likely", model.posterior() >= 0.5)
        .selectExpr("avg(int(int(likely) = good))", "avg(int(int(passes_all) = good))")
        .first()
    )
    assert posterior_accuracy > 0.9 > 0.7 > all_rules_accuracy


def test_tolerates_single_negative_vote_but_rejects_corrupted_text(spark):
    # Build low-quality examples by deliberately corrupting generated prose.
    good_texts = [generate_text(n, 200) for n in range(150)] + [
        generate_text(n, 200).replace(".", "") for n in (1, 2)
    ]
    corrupted_texts = [
        generate_text(n, 200).replace(" ", separator)
        for n in range(15)
        for separator in (" | ", "$$$ ")
    ]
    scored_df, _ = assess_quality(
        documents(spark, list(enumerate(good_texts + corrupted_texts)))
    )
    rows = sorted(scored_df.collect())
    assert rows[len(good_texts) - 1].votes.sentences == -1
    assert [row.quality > 0.5 for row in rows] == [True] * len(good_texts) + [
        False
    ] * len(corrupted_texts)


def test_scores_clean_corpus_highly_and_handles_empty_input(spark, no_documents):
    scored_df, _ = assess_quality(
        documents(spark, [(n, generate_text(n, 12 + n)) for n in range(300)])
    )
    assert scored_df.filter("quality < 0.9").isEmpty()
    assert assess_quality(no_documents)[0].collect() == []


def test_verdicts_agree_with_held_out_labels(spark, medium_dir):
    labels_df = read_corpus_table(spark, medium_dir, "labels")
    verdicts_df = (
        jobs.quality_verdicts(spark, medium_dir)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = Counter((row.quality, row.kept) for row in verdicts_df.collect())
    assert confusion_matrix[1, True] > 99 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 9 * confusion_matrix[0, True]
