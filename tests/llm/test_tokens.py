"""Tests for per-word encoding, chunk reuse and token records against the tokenizers library."""

import json
import os
import zlib
from collections import Counter
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from kerbflow.llm import chunked_bpe, jobs, tokenizing
from kerbflow.llm.batches import to_list_array, iter_with_memory_release
from kerbflow.llm.chunks import ByteLevelCodec, split_into_chunks
from kerbflow.llm.token_records import (
    frame_record,
    parse_records,
    read_index,
    read_records,
    write_records,
)
from kerbflow.llm.tokenizing import (
    Encoder,
    make_cached_encoder_factory,
    read_tokenizer_json,
    tokenizer_file,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

BYTE_PATH, WORD_PATH = map(tokenizer_file, (jobs.BYTE_TOKENIZER, jobs.WORD_TOKENIZER))
REFERENCE_TOKENIZERS = {
    path: Tokenizer.from_file(path) for path in (BYTE_PATH, WORD_PATH)
}
ENCODERS = {path: Encoder(read_tokenizer_json(path)) for path in REFERENCE_TOKENIZERS}
CODEC = ByteLevelCodec(read_tokenizer_json(BYTE_PATH))

FRAGMENTS = [
    *" \n\t\r.,'!<1aZéΣİßǅЖʰ漢😀 \u0085 　́\x00\x1c\x7f",
    *["  ", "\n\n", "'s", "'ll", " the", "ing", "...", "<|endoftext|>", "\x00\n\x7f"],
]
EDGE_CASE_TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=40)
    .map("".join)
    .map(lambda text: text * 3),
    max_size=5,
)


def reference_token_ids(path: str, text: str | None) -> list[int]:
    return REFERENCE_TOKENIZERS[path].encode(text or "", add_special_tokens=False).ids


def encode_all(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    return to_list_array(
        *encoder.unpack(encoder.encode(pa.array(texts, pa.string())))
    ).to_pylist()


def sample_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@settings(max_examples=300, deadline=None)
@given(EDGE_CASE_TEXTS, st.sampled_from(list(REFERENCE_TOKENIZERS)))
def test_per_word_encoding_matches_full_text_encoding(texts, path):
    assert ENCODERS[path].splits_words
    assert encode_all(ENCODERS[path], texts) == [
        reference_token_ids(path, text) for text in texts
    ]


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 30)
    for seed in range(4):
        text = generate_text(seed, 200)
        assert encode_all(ENCODERS[WORD_PATH], [text]) == [
            reference_token_ids(WORD_PATH, text)
        ]


def test_falls_back_to_full_text_when_tokenizer_merges_across_words():
    tokenizer_config = json.loads(read_tokenizer_json(BYTE_PATH))
    tokenizer_config["pre_tokenizer"]["use_regex"] = False
    encoder = Encoder(json.dumps(tokenizer_config))
    text = "a.\n\nb , c"
    assert not encoder.splits_words
    assert encode_all(encoder, [text, ""]) == [encoder.tokenizer.encode(text).ids, []]


@settings(max_examples=300, deadline=None)
@given(EDGE_CASE_TEXTS, st.sampled_from([2, 3, 8, 30]))
def test_chunk_boundary_repair_matches_full_text_encoding(texts, mean_bytes):
    chunks = split_into_chunks(pa.array(texts, pa.string()), mean_bytes)
    unrepaired_ids, _ = CODEC.unpack(CODEC.encode(chunks.contents(chunks.digests)))
    ids, offsets = CODEC.repair_joins(chunks, unrepaired_ids)
    assert to_list_array(ids, offsets).to_pylist() == [
        reference_token_ids(BYTE_PATH, text) for text in texts
    ]
    assert CODEC.decode(ids, offsets).to_pylist() == texts


def test_worker_reuses_cached_encoder_across_tasks(spark):
    get_encoder = make_cached_encoder_factory(spark, WORD_PATH)

    def count_uses(batches):
        for _ in batches:
            encoder = get_encoder()
            encoder.uses = getattr(encoder, "uses", 0) + 1
            yield pa.record_batch({"worker": [os.getpid()], "uses": [encoder.uses]})

    num_tasks = 3 * spark.sparkContext.defaultParallelism
    df = spark.range(num_tasks, numPartitions=num_tasks)
    rows = df.mapInArrow(count_uses, "worker bigint, uses bigint").collect()
    assert dict(sorted(rows)) == Counter(row.worker for row in rows)


def test_task_restores_default_memory_pool():
    original_backend = pa.default_memory_pool().backend_name
    task_backends = [
        pa.default_memory_pool().backend_name
        for _ in iter_with_memory_release([pa.array([1])])
    ]
    assert (
        task_backends == ["system"]
        and pa.default_memory_pool().backend_name == original_backend
    )


def test_edge_case_documents_match_reference_and_round_trip(odd_documents):
    rows = chunked_bpe.encode(odd_documents, BYTE_PATH, 64, round_trip=True).collect()
    assert Counter(
        (row.doc_id, tuple(row.ids), row.decoded) for row in rows
    ) == Counter(
        (doc_id, tuple(reference_token_ids(BYTE_PATH, text)), text or "")
        for doc_id, text in EDGE_CASE_ROWS
    )


def test_chunks_are_reused_at_any_offset_and_texts_are_shuffled_once(spark, capsys):
    passage = generate_text(0, 600)
    rows = [
        (n, f"{generate_text(n, 5 * n)} {passage} {generate_text(-n - 50, 9)}")
        for n in range(1, 30)
    ]
    rows.append((99, generate_text(99, 600)))
    encoded_df = chunked_bpe.encode(documents(spark, rows), BYTE_PATH, 128)
    rows_by_id = {row.doc_id: row for row in encoded_df.collect()}
    assert all(
        rows_by_id[doc_id].ids == reference_token_ids(BYTE_PATH, text)
        for doc_id, text in rows
    )
    assert rows_by_id.pop(99).n_reused <= 1
    assert all(row.n_reused >= len(passage) / 128 / 2 for row in rows_by_id.values())

    encoded_df.explain()
    final_plan = capsys.readouterr().out.split("Initial Plan")[0]
    assert final_plan.count("_compress") == 1 and "ReusedExchange" in final_plan


def test_decoding_arbitrary_ids_matches_reference(spark):
    rng = np.random.default_rng(0)
    sequences = [rng.integers(0, high, 40).tolist() for high in (256, 256, 50257)] + [
        [50256, 60000],
        [],
    ]
    rows = [*enumerate(sequences), (8, None), (9, [None, 64])]
    encoded_df = spark.createDataFrame(rows, "doc_id int, ids array<int>")
    decoded_df = chunked_bpe.decode(encoded_df, BYTE_PATH)
    expected = [
        REFERENCE_TOKENIZERS[BYTE_PATH].decode(ids, skip_special_tokens=False)
        for ids in sequences
    ]
    assert dict(decoded_df.collect()) == dict(enumerate(expected)) | {8: "", 9: "a"}


def test_chunked_encoding_rejects_lossy_tokenizer(no_documents):
    with pytest.raises(ValueError, match="byte-level"):
        chunked_bpe.encode(no_documents, WORD_PATH)


def test_round_trip_job_checksums_match_reference(spark, small_dir):
    expected = []
    for doc_id, text in sample_texts(small_dir).items():
        ids = reference_token_ids(BYTE_PATH, text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert (
        sorted(row[:4] for row in jobs.bpe_round_trip(spark, small_dir).collect())
        == expected
    )


def test_record_matches_documented_layout_and_corruption_is_detected():
    def compute_masked_crc(data: bytes) -> bytes:
        crc = zlib.crc32(data)
        return (((crc >> 15) + (crc << 17) + 0xA282EAD8) % 2**32).to_bytes(4, "little")

    length = b"\x0e" + bytes(7)
    payload = b"\x07" + bytes(7) + b"\x01\x02" + b"\x01\x01\x02\x00"
    record = frame_record(7, np.array([257, 2], "<u2"))
    assert record == length + compute_masked_crc(length) + payload + compute_masked_crc(
        payload
    )
    for offset in range(len(record)):
        # Corrupt the data on purpose in two ways: a flipped bit and a truncated trailing record.
        flipped = record[:offset] + bytes([record[offset] ^ 4]) + record[offset + 1 :]
        for corrupted in (flipped, record + record[: max(offset, 1)]):
            with pytest.raises(ValueError, match="checksum"):
                list(parse_records(corrupted))


def test_records_are_sorted_by_id_and_support_shuffled_reads(
    spark, odd_documents, tmp_path
):
    output_dir = str(tmp_path / "with space")
    index = write_records(odd_documents, output_dir, WORD_PATH, end_id=2)
    files = sorted((tmp_path / "with space" / "records").glob("*.records"))
    stored = [
        (n, ids.tolist())
        for file in files
        for n, ids in parse_records(file.read_bytes())
    ]
    expected = [
        (doc_id, reference_token_ids(WORD_PATH, text) + [2])
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sorted(map(repr, stored)) == sorted(map(repr, expected))
    assert [n for n, _ in stored] == [
        None,
        *sorted(n for n, _ in EDGE_CASE_ROWS if n is not None),
    ]

    offsets = accumulate((len(ids) for _, ids in stored), initial=0)
    ordered = read_records(read_index(spark, output_dir), output_dir).collect()
    assert ordered == [
        (doc_id, start, ids) for (doc_id, ids), start in zip(stored, offsets)
    ]
    shuffled, rerun = (
        read_records(index, output_dir, shuffle_seed=1).collect() for _ in range(2)
    )
    assert rerun == shuffled != ordered == sorted(shuffled, key=lambda row: row.start)


def test_read_ignores_orphaned_files_but_fails_on_truncated_file(spark, tmp_path):
    output_dir = str(tmp_path)
    index = write_records(
        documents(spark, [(1, "some text")]), output_dir, WORD_PATH, end_id=2
    )
    (file,) = (tmp_path / "records").glob("*.records")
    file.with_name("00000000-lost.records").write_bytes(b"half a reco")
    assert read_records(index, output_dir).count() == 1
    file.write_bytes(b"")
    with pytest.raises(PythonException, match="cut off"):
        read_records(index, output_dir).count()


def test_token_records_job_reports_offsets_and_checksums(spark, small_dir):
    expected, offset = [], 0
    for doc_id, text in sample_texts(small_dir).items():
        ids = np.array(reference_token_ids(WORD_PATH, text) + [2], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids.tobytes())))
        offset += len(ids)
    assert sorted(jobs.token_records(spark, small_dir).collect()) == expected


def test_empty_input_produces_no_tokens(no_documents, tmp_path):
    assert chunked_bpe.encode(no_documents, BYTE_PATH).collect() == []
    index = write_records(no_documents, str(tmp_path), WORD_PATH, end_id=2)
    assert read_records(index, str(tmp_path)).collect() == []


def test_null_and_empty_texts_produce_only_end_tokens(spark, tmp_path):
    blank_df = documents(spark, [(1, None), (2, "")])
    encoded_df = chunked_bpe.encode(blank_df, BYTE_PATH, round_trip=True)
    assert [row.ids for row in encoded_df.collect()] == [[], []]
    index = write_records(blank_df, str(tmp_path), WORD_PATH, end_id=2)
    assert read_records(index, str(tmp_path)).collect() == [(1, 0, [2]), (2, 1, [2])]
