"""Tests for secret scanning. All credentials are synthetic and randomly generated."""

import random
import string
import uuid
from collections import Counter

import numpy as np
import pytest

from kerbflow.llm import jobs
from kerbflow.llm.corpus import read_corpus_table
from kerbflow.llm.forest import fit_forest
from kerbflow.llm.secret_scan import (
    find_candidates,
    redact_secrets,
    scan_secrets,
    with_features,
)
from kerbflow.workspace import stage
from tests.llm.corpora import documents, generate_text

HEX = "0123456789abcdef"
MIXED = string.ascii_letters + string.digits
RNG = random.Random(0)


def random_string(alphabet: str, length: int) -> str:
    return "".join(RNG.choices(alphabet, k=length - 2)) + "7" + alphabet[10]


def make_synthetic_findings(repeats: int) -> list[tuple]:
    """Generate ``repeats`` (before, value, after, path, is_secret) tuples per finding type."""
    return [
        finding
        for _ in range(repeats)
        for finding in [
            (
                'api_key = "',
                random_string(MIXED, RNG.randint(20, 44)),
                '"',
                "app/settings.py",
                True,
            ),
            (
                "password=",
                random_string(HEX, RNG.randint(8, 18)),
                " ",
                "deploy/.env",
                True,
            ),
            ("TOKEN: ", random_string(HEX, 40), " ", "src/main.go", True),
            (
                "use ",
                "AKIA" + random_string(string.ascii_uppercase, 16),
                " ",
                None,
                True,
            ),
            ("commit ", random_string(HEX, 40), " ", "src/main.go", False),
            ("order ", random_string(string.digits * 2, 16), " ", None, False),
            (
                "row ",
                str(uuid.UUID(int=RNG.getrandbits(128))),
                " ",
                "app/settings.py",
                False,
            ),
            (
                'api_key = "',
                f"your_key_here_{RNG.randint(1, 999)}",
                '"',
                "src/main.go",
                False,
            ),
            (
                "call ",
                generate_text(RNG.random(), 5).title().replace(" ", "")[:-1],
                "(",
                None,
                False,
            ),
        ]
    ]


def make_corpus_with_findings(spark, findings):
    rows = [
        (
            n,
            f"{generate_text(n, 30)} é😀 {before}{value}{after}{generate_text(-n, 9)}",
            path,
        )
        for n, (before, value, after, path, _) in enumerate(findings)
    ]
    return (
        stage(spark.createDataFrame(rows, "doc_id bigint, text string, source string")),
        rows,
    )


def test_sql_forest_learns_feature_interaction(spark):
    points = np.random.default_rng(0).normal(size=(3000, 2)) * [1e-6, 1e9]
    df = spark.createDataFrame(points, ["x", "y"]).selectExpr(
        "*", "x > 0 AND y < -1e8 AS inside"
    )
    forest = fit_forest(
        df.filter("hash(x) % 2 = 0"), ["x", "y"], "inside", max_rows_per_class=400
    )
    assert df.filter((forest.probability() >= 0.5) != df.inside).count() < 150


def test_forest_is_constant_without_both_classes(spark):
    df = spark.createDataFrame(
        [(1, True), (2, False), (3, None)], "x int, real boolean"
    )
    fitted_trees = [
        fit_forest(df.filter(f"x = {x}"), ["x"], "real").trees for x in (1, 2, 3)
    ]
    assert fitted_trees == [["1"], ["0"], ["1"]]


def test_computes_features_for_single_finding(spark):
    rows = [("OpenDoor42xq", 'my token = "', '" sample', "docs/intro.md")]
    findings_df = spark.createDataFrame(rows, ["value", "before", "after", "path"])
    dictionary_df = spark.createDataFrame([("open",), ("pend",), ("doors",)], ["word"])
    row = with_features(findings_df, dictionary_df).first()
    assert (row.length, row.dictionary_coverage) == (12, 5 / 12)
    assert (row.transitions, row.digit_transitions) == pytest.approx((5 / 12, 2 / 12))
    assert row.assigned and row.sample_path and row.harmless_after
    assert not (row.provider_format or row.settings_path or row.harmless_before)


def test_private_keys_and_jwts_are_matched_in_full(spark):
    key_type = "RSA PRIVATE KEY"
    key = f"-----BEGIN {key_type}-----\n{random_string(MIXED, 64)}\n{random_string(MIXED, 20)}==\n-----END {key_type}-----"
    token = f"eyJ{random_string(MIXED, 20)}.eyJ{random_string(MIXED, 30)}.{random_string(MIXED, 43)}"
    candidates_df = find_candidates(documents(spark, [(1, f"{key}\nBearer {token}.")]))
    assert sorted(candidates_df.select("start", "value").collect()) == [
        (0, key),
        (len(key) + 8, token),
    ]


def test_classifier_learns_to_ignore_fixture_tokens_from_labelled_findings(spark):
    def make_findings_with_fixtures(repeats: int) -> list[tuple]:
        fixtures = [
            ("TOKEN: ", random_string(HEX, 40), " ", "tests/a.go", False)
            for _ in range(repeats)
        ]
        return make_synthetic_findings(repeats) + fixtures

    schema = "before string, value string, after string, path string, is_secret boolean"
    invalid_rows = [(None, None, None, None, True), (None, "value", None, None, None)]
    labelled_df = spark.createDataFrame(
        make_findings_with_fixtures(60) + invalid_rows, schema
    )
    held_out = make_findings_with_fixtures(15)
    corpus_df, _ = make_corpus_with_findings(spark, held_out)
    flagged_ids = {
        row.key.doc_id
        for row in scan_secrets(corpus_df, labelled_df).collect()
        if row.is_secret
    }
    secret_ids = {n for n, finding in enumerate(held_out) if finding[-1]}
    assert secret_ids <= flagged_ids and len(flagged_ids - secret_ids) <= 1


def test_redacts_only_secrets_without_labelled_findings(spark):
    findings = make_synthetic_findings(12)
    corpus_df, rows = make_corpus_with_findings(spark, findings)
    scanned_df = scan_secrets(corpus_df)
    for row in scanned_df.collect():
        assert rows[row.key.doc_id][1][row.start :].startswith(row.value)
    assert sorted(redact_secrets(corpus_df, scanned_df).collect()) == [
        (n, text.replace(value, "[SECRET]") if is_secret else text, path)
        for (n, text, path), (_, value, _, _, is_secret) in zip(rows, findings)
    ]


def test_redacts_edge_case_rows_independently_and_preserves_columns(
    spark, odd_documents
):
    token = random_string(HEX, 40)
    password = random_string(MIXED, 12)
    blob = "0123456789" * 20_000
    texts = [
        f"token={token} and pwd: {password}",
        f"{generate_text(1, 30_000)} {blob} secret='{token}'",
    ]
    rows = [(None, texts[0]), (50, texts[0]), (50, texts[0]), (51, texts[1])]
    corpus_df = stage(odd_documents.union(documents(spark, rows)))
    redacted_rows = [
        (n, text.replace(token, "?").replace(password, "?")) for n, text in rows
    ]
    expected = odd_documents.union(documents(spark, redacted_rows)).collect()
    assert Counter(
        redact_secrets(corpus_df, scan_secrets(corpus_df), "?").collect()
    ) == Counter(expected)


def test_redaction_handles_empty_input(no_documents):
    assert redact_secrets(no_documents, scan_secrets(no_documents)).collect() == []


def test_flags_sample_tokens_but_not_long_numbers_or_words(spark, medium_dir):
    texts = dict(
        read_corpus_table(spark, medium_dir, "documents")["doc_id", "text"].collect()
    )
    findings = jobs.secret_findings(spark, medium_dir).collect()
    assert {row.is_secret for row in findings} == {True, False}
    for row in findings:
        assert row.is_secret == texts[row.doc_id][: row.start].lower().endswith(
            'token = "'
        )
