"""End-to-end tests for the corpus pipeline. Toxic terms and credentials are synthetic."""

from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from kerbflow.llm.corpus import read_corpus_table
from kerbflow.llm.jobs import BYTE_TOKENIZER
from kerbflow.llm.tokenizing import tokenizer_file
from kerbflow.workspace import stage
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, write_corpus


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    clean_rows = [(n, generate_text(n, 100)) for n in range(100, 200)]
    toxic_rows = [(n, f"{generate_text(n, 100)} grobnak") for n in range(200, 230)]
    benchmark_item = generate_text(300, 30)
    secret = "9f2c41d07be6a35c88e1"
    other_rows = [
        (300, clean_rows[0][1].upper()),
        (301, f"{generate_text(301, 50)} {benchmark_item}"),
        (302, f"pwd={secret}"),
    ]
    labels = [(n, int(n >= 200)) for n in range(110, 225)]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        EDGE_CASE_ROWS + clean_rows + toxic_rows + other_rows,
        labels,
        [(1, benchmark_item)],
    )

    docs_df = read_corpus_table(spark, corpus_dir, "documents")
    input_dtypes, dropped_ids = docs_df.dtypes, []
    for _, transform in corpus_pipeline.STAGES[:-1]:
        previous_df, docs_df = docs_df, stage(transform(spark, docs_df, corpus_dir))
        ids_before, ids_after = (
            Counter(row.doc_id for row in df.collect()) for df in (previous_df, docs_df)
        )
        dropped_ids.append(sorted((ids_before - ids_after).elements()))
        assert docs_df.dtypes == input_dtypes
    assert dropped_ids == [list(range(200, 230)), [1, 2, 50, 300, 2**63 - 1], [301], []]
    assert docs_df.filter("doc_id = 302").select("text", "n_chars").first() == (
        "pwd=[SECRET]",
        12,
    )

    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_TOKENIZER))
    encoded = corpus_pipeline.run(spark, corpus_dir).collect()
    assert Counter((row.doc_id, *row.ids) for row in encoded) == Counter(
        (row.doc_id, *tokenizer.encode(row.text or "").ids) for row in docs_df.collect()
    )


def test_empty_tables_produce_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
