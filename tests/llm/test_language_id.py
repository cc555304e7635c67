"""Tests for span-level language identification. The languages defined here are synthetic."""

from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kerbflow.llm import jobs
from kerbflow.llm.batches import sizes_to_offsets
from kerbflow.llm.corpus import read_corpus_table
from kerbflow.llm.language_id import fit_language_model, identify_languages
from kerbflow.llm.scripts import load_alphabet, split_words
from kerbflow.llm.viterbi import decode_spans
from tests.llm.corpora import EDGE_CASE_ROWS, SYLLABLES, documents, generate_text

LANGUAGES = {
    "plain": SYLLABLES,
    "harsh": ["krz", "sch", "pf", "öt", "zw", "ach", "tz", "ä"],
    "eastern": ["да", "ко", "ми", "рус", "те", "ла"],
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(n, 300, syllables))
        for lang, syllables in LANGUAGES.items()
        for n in range(10)
    ]
    rows += [(None, "unlabelled"), ("plain", None)]
    return fit_language_model(spark.createDataFrame(rows, "lang string, text string"))


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(0)
    offsets = sizes_to_offsets(rng.integers(0, 7, 60))
    scores = rng.integers(-4, 1, (3, offsets[-1])).astype(np.float32)
    span_starts, labels = decode_spans(scores, offsets, penalty=2.0)
    decoded = np.repeat(labels, np.diff(span_starts, append=offsets[-1]))
    for start, end in pairwise(offsets):
        path_scores = {
            path: scores[path, range(start, end)].sum()
            - 2 * sum(a != b for a, b in pairwise(path))
            for path in product(range(3), repeat=end - start)
        }
        assert path_scores[tuple(decoded[start:end])] == max(path_scores.values())


def test_words_split_at_script_and_text_boundaries_and_keep_combining_marks():
    texts = ["é̂x漢字かな", "́ab", "", "cd 1́ हिन्दी"]
    words = split_words(pa.array(texts), load_alphabet())
    joined = "".join(texts)
    actual = [joined[start:end] for start, end in zip(words.starts, words.ends)]
    assert actual == ["é̂x", "漢字", "かな", "ab", "cd", "हिन्दी"]
    assert words.bounds.tolist() == [0, 3, 4, 4, 6]


def test_spans_switch_on_passages_and_script_changes_but_not_isolated_words(
    spark, model
):
    plain = generate_text(50, 40)
    harsh = generate_text(51, 15, LANGUAGES["harsh"]).upper()
    texts = [f"😀 {plain} {harsh}", f"{plain} pf {plain}", f"{plain} да {plain}"]
    mixed_language, isolated_word, mixed_script = sorted(
        identify_languages(documents(spark, list(enumerate(texts))), model).collect()
    )
    boundary = 2 + len(plain)
    assert mixed_language.spans == [
        (2, boundary - 1, "plain"),
        (boundary + 1, len(texts[0]) - 1, "harsh"),
    ]
    letter_ratio = sum(map(str.isalpha, plain)) / sum(map(str.isalpha, texts[0]))
    assert (mixed_language.lang, mixed_language.score) == (
        "plain",
        pytest.approx(letter_ratio),
    )
    assert [span.lang for span in isolated_word.spans] == ["plain"]
    assert [span.lang for span in mixed_script.spans] == ["plain", "eastern", "plain"]


def test_only_texts_without_letters_are_undetermined(spark, odd_documents, model):
    unknown_script_df = documents(spark, [(70, "አማርኛ")])
    rows = identify_languages(odd_documents.union(unknown_script_df), model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= row.score <= 1 for row in rows
    )
    undetermined = sorted(row for row in rows if row.lang not in LANGUAGES)
    assert undetermined == [(doc_id, "und", 0.0, []) for doc_id in (0, 1, 2, 8)]
    assert (
        identify_languages(documents(spark, [(1, None)]), model).first().lang == "und"
    )


def test_all_texts_are_undetermined_without_training_labels(
    odd_documents, no_documents, model
):
    rows = identify_languages(
        odd_documents, fit_language_model(odd_documents)
    ).collect()
    assert [row.lang for row in rows] == ["und"] * len(EDGE_CASE_ROWS)
    assert identify_languages(no_documents, model).collect() == []


def test_held_out_sample_documents_are_identified(spark, medium_dir):
    ground_truth_df = read_corpus_table(spark, medium_dir, "documents")
    held_out_df = (
        jobs.document_languages(spark, medium_dir)
        .filter("held_out")
        .join(ground_truth_df, "doc_id")
    )
    assert held_out_df.agg(F.expr("avg(int(lang = lang_pred))")).first()[0] > 0.98
