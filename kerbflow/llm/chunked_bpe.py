"""Byte-level BPE that encodes chunks shared between documents only once.

1. Texts are split into content-defined chunks, and only the chunk digests are counted.
2. Each chunk that appears in multiple documents is encoded from one of them.
3. Those token ids are joined to every document containing the chunk. The remaining chunks are then
   encoded, and chunk boundaries are re-encoded until the ids exactly match those of the full text.

Texts are shuffled once, compressed and keyed by document, so duplicate texts cause no partition
skew. Rows for a very common chunk are narrow, and adaptive query execution splits their partitions.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    byte_sizes,
    iter_with_memory_release,
    slice_by_size,
    split_batches,
)
from kerbflow.llm.chunks import ByteLevelCodec, Chunks, split_into_chunks
from kerbflow.llm.corpus import select_texts
from kerbflow.llm.tokenizing import make_cached_encoder_factory
from kerbflow.workspace import stage

MEAN_CHUNK_BYTES = 1024
# Boundary repair and decoding allocate several arrays with one element per token.
TEXT_BATCH_BYTES = 1 << 19

CodecFactory = Callable[[], ByteLevelCodec]


def encode(
    documents: DataFrame,
    tokenizer_path: str,
    mean_chunk_bytes: int = MEAN_CHUNK_BYTES,
    round_trip: bool = False,
) -> DataFrame:
    """Return each document's token ``ids``, ``n_chunks`` and ``n_reused`` (shared chunk count).

    The ids match the tokenizer's output for the full text at any chunk size; an empty text has no
    ids. With ``round_trip``, they are also decoded in the same pass into a ``decoded`` column.
    """
    get_codec = make_cached_encoder_factory(
        documents.sparkSession, tokenizer_path, ByteLevelCodec
    )
    # Fail fast on the driver if the tokenizer is unsupported, rather than in every task.
    get_codec()
    # Chunks are identified by digest, so hash collisions on the holder key are harmless.
    keyed_docs = select_texts(documents).select(
        F.xxhash64("doc_id", "text").alias("holder"), "doc_id", "text"
    )

    doc_digests = keyed_docs.mapInArrow(
        partial(_list_chunks, mean_chunk_bytes), "holder bigint, digests array<binary>"
    )
    doc_chunks = stage(doc_digests).selectExpr(
        "holder", "explode(array_distinct(digests)) AS digest"
    )
    chunk_assignments = stage(
        doc_chunks.groupBy("digest")
        .agg(F.min("holder").alias("holder"), F.count("*").alias("holders"))
        .filter("holders > 1")
        .groupBy("holder")
        .agg(F.collect_list("digest").alias("digests"))
    )

    # Both joins reuse the same shuffle of these rows.
    compressed_docs = keyed_docs.mapInArrow(
        _compress, "holder bigint not null, doc_id bigint, size bigint, packed binary"
    ).hint("merge")
    shared_chunks = compressed_docs.join(chunk_assignments, "holder").mapInArrow(
        partial(_encode_shared_chunks, get_codec, mean_chunk_bytes),
        "digest binary, ids binary",
    )
    shared_chunks_by_doc = (
        doc_chunks.hint("merge")
        .join(shared_chunks, "digest")
        .groupBy("holder")
        .agg(F.collect_set(F.struct("digest", "ids")).alias("shared"))
    )
    schema = "doc_id bigint, ids array<int>, n_chunks bigint, n_reused bigint"
    return compressed_docs.join(shared_chunks_by_doc, "holder", "left").mapInArrow(
        partial(_assemble_token_ids, get_codec, mean_chunk_bytes, round_trip),
        f"{schema}, decoded string" if round_trip else schema,
    )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's token ``ids``, including special tokens, and return (doc_id, text).

    Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    ids = F.coalesce(F.col("ids").cast("array<int>"), F.array())
    get_codec = make_cached_encoder_factory(
        encoded.sparkSession, tokenizer_path, ByteLevelCodec
    )
    return encoded.select(F.col("doc_id").cast("long"), ids.alias("ids")).mapInArrow(
        partial(_decode, get_codec), "doc_id bigint, text string"
    )


def _list_chunks(
    mean_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        chunks = split_into_chunks(batch["text"], mean_bytes)
        digests = to_list_array(chunks.digests, chunks.per_text())
        yield pa.record_batch({"holder": batch["holder"], "digests": digests})


def _compress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in split_batches(batches):
        raw_texts = batch["text"].cast(pa.large_binary())
        yield (
            batch.drop_columns("text")
            .append_column("size", pa.array(byte_sizes(raw_texts)))
            .append_column(
                "packed", pa.array(map(compress, raw_texts.to_pylist()), pa.binary())
            )
        )


def _decompress_and_chunk(
    get_codec: CodecFactory, mean_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[ByteLevelCodec, pa.RecordBatch, Chunks]]:
    """Decompress and chunk texts in size-limited slices, yielding (codec, batch slice, chunks)."""
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in iter_with_memory_release(batches):
        for row_slice in slice_by_size(batch["size"].to_numpy(), TEXT_BATCH_BYTES):
            raw_texts = pa.array(
                map(decompress, batch["packed"][row_slice].to_pylist()),
                pa.large_binary(),
            )
            yield get_codec(), batch[row_slice], split_into_chunks(
                raw_texts, mean_bytes
            )


def _encode_shared_chunks(
    get_codec: CodecFactory, mean_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for codec, batch, chunks in _decompress_and_chunk(get_codec, mean_bytes, batches):
        is_assigned = pc.is_in(chunks.digests, batch["digests"].flatten())
        assigned_digests = chunks.digests.filter(is_assigned).unique()
        ids = codec.encode(chunks.contents(assigned_digests))
        yield pa.record_batch(
            {"digest": assigned_digests, "ids": ids.cast(pa.binary())}
        )


def _assemble_token_ids(
    get_codec: CodecFactory,
    mean_bytes: int,
    round_trip: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for codec, batch, chunks in _decompress_and_chunk(get_codec, mean_bytes, batches):
        shared_digests, shared_ids = batch["shared"].flatten().flatten()
        shared_digests = shared_digests.cast(pa.binary())
        is_reused = np.asarray(pc.is_in(chunks.digests, shared_digests))
        unshared_digests = chunks.digests.filter(~is_reused).unique()
        unshared_ids = codec.encode(chunks.contents(unshared_digests))

        chunk_indices = pc.index_in(
            chunks.digests, pa.concat_arrays([shared_digests, unshared_digests])
        )
        encoded_chunks = pa.concat_arrays(
            [shared_ids.cast(unshared_ids.type), unshared_ids]
        ).take(chunk_indices)
        ids, offsets = codec.repair_joins(chunks, codec.unpack(encoded_chunks)[0])
        columns = {
            "doc_id": batch["doc_id"],
            "ids": to_list_array(ids.astype(np.int32), offsets),
            "n_chunks": np.diff(chunks.per_text()),
            "n_reused": np.diff(sizes_to_offsets(is_reused)[chunks.per_text()]),
        }
        if round_trip:
            columns["decoded"] = codec.decode(ids, offsets)
        yield pa.record_batch(columns)


def _decode(
    get_codec: CodecFactory, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    codec = get_codec()
    for batch in batches:
        token_counts = pc.list_value_length(batch["ids"]).to_numpy()
        for row_slice in slice_by_size(token_counts):
            ids = batch["ids"][row_slice].flatten().fill_null(-1).to_numpy()
            decoded = codec.decode(ids, sizes_to_offsets(token_counts[row_slice]))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"][row_slice], "text": decoded}
            )
