"""Store token ids as length-delimited, checksummed records, with a separate offset index.

A record holds one document. All numbers are little-endian::

    uint64  length of the payload
    uint32  masked CRC-32 of that length
    payload int64 doc_id, uint8 doc_id non-null flag, uint8 bytes per token id, then the token ids
    uint32  masked CRC-32 of the payload

The length has its own checksum, so a reader can detect corruption before using it. Checksums are
masked (rotated and offset) because the plain CRC of data that contains its own CRC is a constant.

Every task attempt writes uniquely named files, and only files listed in the published index belong
to the output. Failed or retried attempts therefore cannot corrupt or duplicate records.
"""

import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbflow.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    slice_by_size,
    split_batches,
)
from kerbflow.llm.corpus import materialize_for_join, select_texts
from kerbflow.llm.tokenizing import Encoder, make_cached_encoder_factory
from kerbflow.session import get_shuffle_partitions
from kerbflow.sources import outputs
from kerbflow.sources.folders import qualify_path, make_folder
from kerbflow.workspace import release_staged, stage

LENGTH_BYTES = 8
CHECKSUM_BYTES = 4
PAYLOAD_HEADER_FORMAT = "<q?B"
# The standard offset for CRC masking.
MASK_DELTA = 0xA282EAD8

TEXT_BATCH_BYTES = 4 << 20

_WRITE_RESULT_SCHEMA = (
    "doc_id bigint, file string, offset bigint, length bigint, n_tokens bigint, "
    "tokens_before bigint"
)


def write_records(
    documents: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> DataFrame:
    """Tokenize every document, append ``end_id``, and write records in ascending ``doc_id`` order.

    File names sort in the same order, with at most one file per shuffle partition. Returns the
    index: ``doc_id``, ``file``, the record's byte ``offset`` and ``length``, ``n_tokens`` and
    ``start``, the number of tokens in all earlier records. An empty text produces only ``end_id``.
    Null document ids sort first, and the order of rows with the same id is nondeterministic.
    """
    spark = documents.sparkSession
    make_folder(spark, f"{folder}/records")
    get_encoder = make_cached_encoder_factory(spark, tokenizer_path)
    write_partition = partial(
        _write_file, qualify_path(spark, f"{folder}/records"), get_encoder, end_id
    )
    sorted_docs = (
        select_texts(documents)
        .repartitionByRange("doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id")
    )
    write_results = stage(sorted_docs.mapInArrow(write_partition, _WRITE_RESULT_SCHEMA))

    # The unpartitioned window is safe here: its input has only one row per file.
    cumulative_tokens = F.sum("tokens").over(Window.orderBy("file"))
    file_starts = (
        write_results.groupBy("file")
        .agg(F.sum("n_tokens").alias("tokens"))
        .select("file", (cumulative_tokens - F.col("tokens")).alias("file_start"))
    )
    index = write_results.join(materialize_for_join(file_starts), "file").selectExpr(
        "doc_id",
        "file",
        "offset",
        "length",
        "n_tokens",
        "file_start + tokens_before AS start",
    )
    published_index = outputs.save(index, f"{folder}/index")
    release_staged(write_results)
    return published_index


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Load the index of the latest complete output in ``folder``."""
    return outputs.load(spark, f"{folder}/index")


def read_records(
    index: DataFrame, folder: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read (doc_id, start, ids) for each row of ``index``, which may be any subset of the index.

    Records are returned in file order, or in a random order seeded by ``shuffle_seed``. Only index
    rows are shuffled. A truncated record or a checksum mismatch fails the read.
    """
    spark = index.sparkSession
    sort_key = (
        F.col("start")
        if shuffle_seed is None
        else F.xxhash64("start", F.lit(shuffle_seed))
    )
    return (
        index.select("file", "offset", "length", "start")
        .repartitionByRange(get_shuffle_partitions(spark), sort_key)
        .sortWithinPartitions(sort_key)
        .mapInArrow(
            partial(_read_indexed_records, qualify_path(spark, f"{folder}/records")),
            "doc_id bigint, start bigint, ids array<int>",
        )
    )


def frame_record(doc_id: int | None, ids: np.ndarray) -> bytes:
    """Serialize one document as a length-delimited, checksummed record."""
    header = struct.pack(
        PAYLOAD_HEADER_FORMAT, doc_id or 0, doc_id is not None, ids.itemsize
    )
    payload = header + ids.tobytes()
    length = len(payload).to_bytes(LENGTH_BYTES, "little")
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def parse_records(data: bytes) -> Iterator[tuple[int | None, np.ndarray]]:
    """Yield (doc_id, ids) from consecutive records, such as a whole file, without an index."""
    remaining = memoryview(data)
    while remaining:
        length, remaining = _read_and_verify(remaining, LENGTH_BYTES)
        payload, remaining = _read_and_verify(
            remaining, int.from_bytes(length, "little")
        )
        doc_id, has_id, bytes_per_id = struct.unpack_from(
            PAYLOAD_HEADER_FORMAT, payload
        )
        ids = np.frombuffer(
            payload[struct.calcsize(PAYLOAD_HEADER_FORMAT) :], f"<u{bytes_per_id}"
        )
        yield doc_id if has_id else None, ids


def _masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return (((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF).to_bytes(
        CHECKSUM_BYTES, "little"
    )


def _read_and_verify(data: memoryview, size: int) -> tuple[memoryview, memoryview]:
    end = size + CHECKSUM_BYTES
    if data[size:end] != _masked_checksum(data[:size]):
        raise ValueError("A token record is cut off or fails its checksum")
    return data[:size], data[end:]


def _write_file(
    folder_uri: str,
    get_encoder: Callable[[], Encoder],
    end_id: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write one partition as one file, and yield its index rows."""
    sub_batches = split_batches(batches, limit=TEXT_BATCH_BYTES)
    if (first_batch := next(sub_batches, None)) is None:
        return
    encoder = get_encoder()
    file_name = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.records"
    file_system, folder = FileSystem.from_uri(folder_uri)
    bytes_written = tokens_written = 0
    with file_system.open_output_stream(f"{folder}/{file_name}") as file:
        for batch in chain([first_batch], sub_batches):
            ids, bounds = encoder.unpack(encoder.encode(batch["text"]))
            ids, bounds = np.insert(ids, bounds[1:], end_id), bounds + np.arange(
                len(bounds)
            )
            records = list(
                map(frame_record, batch["doc_id"].tolist(), np.split(ids, bounds[1:-1]))
            )
            file.write(b"".join(records))

            offsets = sizes_to_offsets(list(map(len, records)))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "file": pa.repeat(file_name, len(records)),
                    "offset": bytes_written + offsets[:-1],
                    "length": np.diff(offsets),
                    "n_tokens": np.diff(bounds),
                    "tokens_before": tokens_written + bounds[:-1],
                }
            )
            bytes_written += offsets[-1]
            tokens_written += bounds[-1]


def _read_indexed_records(
    folder_uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fetch the record for each index row, coalescing adjacent records into a single read."""
    file_system, folder = FileSystem.from_uri(folder_uri)
    for batch in batches:
        for row_slice in slice_by_size(batch["length"].to_numpy()):
            files, offsets, lengths, starts = map(np.asarray, batch[row_slice].columns)
            ends = offsets + lengths
            run_starts = (
                np.flatnonzero((files[1:] != files[:-1]) | (offsets[1:] != ends[:-1]))
                + 1
            )
            records = []
            for start, end in pairwise([0, *run_starts, len(files)]):
                with file_system.open_input_file(f"{folder}/{files[start]}") as file:
                    data = file.read_at(ends[end - 1] - offsets[start], offsets[start])
                records.extend(parse_records(data))
            if len(records) != len(files):
                raise ValueError("A token file is cut off or doesn't match its index")
            doc_ids, ids = zip(*records)
            id_lists = to_list_array(
                np.concatenate(ids).astype(np.int32),
                sizes_to_offsets(list(map(len, ids))),
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    "start": starts,
                    "ids": id_lists,
                }
            )
