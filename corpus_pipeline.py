"""Corpus pipeline: filter toxic documents, deduplicate, decontaminate, redact and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory. All but
the last return the retained documents with the input schema. Every stage treats null text as an
empty string and accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.llm.corpus import prepare_scan, read_corpus_table
from kerbflow.llm.decontamination import drop_contaminated, find_occurrences
from kerbflow.llm.jobs import encode_with_checksums, train_toxicity_model
from kerbflow.llm.secret_scan import redact_secrets, scan_secrets
from kerbflow.llm.simhash import drop_near_duplicates
from kerbflow.llm.toxicity import drop_toxic
from kerbflow.workspace import release_staged, stage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the nearest-neighbour classifier scores as more likely toxic than not."""
    return drop_toxic(prepare_scan(docs), train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the smallest id in each near-duplicate group."""
    return drop_near_duplicates(prepare_scan(docs))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, find_occurrences(prepare_scan(docs), benchmark_df))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker. No document is dropped."""
    return redact_secrets(docs, scan_secrets(prepare_scan(docs)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids, with checksums of the ids and the decoded text."""
    return encode_with_checksums(prepare_scan(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("secret_scans", remove_secrets),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging each result as Parquet for the next to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        previous_docs = docs
        docs = stage(stage_fn(spark, docs, sf_dir))
        release_staged(previous_docs)
    return docs
