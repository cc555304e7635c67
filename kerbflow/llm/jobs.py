"""Runnable jobs: each applies one operator to a full table in ``data_dir`` and returns a report.

Reports contain checksums instead of large outputs, so that two runs are cheap to compare.
"""

import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.llm import chat, chunked_bpe
from kerbflow.llm.chat_checksums import conversation_checksums
from kerbflow.llm.corpus import (
    is_held_out,
    read_corpus_table,
    read_documents,
    select_texts,
    configure_arrow_batch_size,
)
from kerbflow.llm.decontamination import compute_contamination, find_occurrences
from kerbflow.llm.language_id import fit_language_model, identify_languages
from kerbflow.llm.quality import assess_quality
from kerbflow.llm.secret_scan import scan_secrets
from kerbflow.llm.sharding import assign_shards
from kerbflow.llm.simhash import find_near_duplicate_groups
from kerbflow.llm.token_records import read_records, write_records
from kerbflow.llm.tokenizing import tokenizer_file
from kerbflow.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from kerbflow.workspace import get_output_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
# Storage overhead per document, excluding its text.
ROW_OVERHEAD_BYTES = 16


def token_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write all documents as token records, read them back, and checksum each record's ids."""
    configure_arrow_batch_size(spark)
    records_dir = get_output_folder(spark, "token_records", output_dir)
    documents = read_corpus_table(spark, data_dir, "documents")
    index = write_records(
        documents, records_dir, tokenizer_file(WORD_TOKENIZER, tokenizer_dir), end_id
    )
    return read_records(index, records_dir).mapInArrow(
        _checksum_ids, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents that aren't held out."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity(read_documents(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with the terms and labelled examples behind the score."""
    return score_toxicity(
        read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "terms",
        "neighbours",
    )


def encode_with_checksums(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE ``ids``, with checksums of the ids and decoded text."""
    tokenizer_path = tokenizer_file(BYTE_TOKENIZER, tokenizer_dir)
    return chunked_bpe.encode(documents, tokenizer_path, round_trip=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "n_chunks",
        "n_reused",
        "ids",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, encoding shared chunks only once."""
    return encode_with_checksums(read_documents(spark, data_dir), tokenizer_dir).drop(
        "ids"
    )


def ring_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Assign all documents to shards whose row counts differ by at most one.

    The ``law`` column identifies this balancing guarantee. ``grown_shard`` is null because, with
    bounded loads, a document's shard in a larger hash ring also depends on the other documents.
    """
    doc_sizes = select_texts(
        read_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        f"octet_length(text) + {ROW_OVERHEAD_BYTES}L AS size",
        "crc32(text) AS text_crc32",
    )
    return assign_shards(doc_sizes, shards).selectExpr(
        *doc_sizes.columns,
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "overflowed",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by matching 13-word benchmark windows."""
    documents = read_documents(spark, data_dir)
    occurrences = find_occurrences(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    )
    return compute_contamination(documents, occurrences).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on documents that aren't held out, then predict every document's language and spans."""
    documents = read_documents(spark, data_dir)
    model = fit_language_model(documents.filter(~is_held_out()))
    return identify_languages(documents, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.expr("lang AS lang_pred"),
        "score",
        "spans",
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Flag documents meeting the quality threshold as ``kept``, unless very short or repetitive."""
    scored_docs, _ = assess_quality(read_documents(spark, data_dir))
    fails_heuristics = F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    return scored_docs.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        fails_heuristics.alias("base_failed"),
        (~fails_heuristics & (F.col("quality") >= threshold)).alias("kept"),
        F.col("quality").alias("quality_probability"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each candidate secret's location and random forest prediction, omitting its value."""
    return scan_secrets(read_documents(spark, data_dir)).selectExpr(
        "key.doc_id",
        "start",
        "length",
        "transitions",
        "dictionary_coverage",
        "score",
        "is_secret",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicate_groups(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def build_chat_report(
    events: DataFrame, turns_per_part: int = chat.TURNS_PER_PART
) -> DataFrame:
    """Render an event log, parse it back, and checksum each conversation's turns and loss mask."""
    rendered = chat.render_conversations(chat.replay_events(events, turns_per_part))
    return conversation_checksums(
        rendered, chat.find_single_part_conversations(events, turns_per_part)
    )


def _checksum_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        id_arrays = [ids.values.to_numpy().astype("<u4") for ids in batch["ids"]]
        yield (
            batch.drop_columns("ids")
            .append_column("n_tokens", pa.array(map(len, id_arrays), pa.int64()))
            .append_column(
                "ids_crc32", pa.array(map(zlib.crc32, id_arrays), pa.int64())
            )
        )
