"""Content-defined chunking of text batches, and token repair at chunk boundaries."""

from hashlib import blake2b, shake_128
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.decoders import ByteLevel

from kerbflow.llm.batches import (
    sizes_to_offsets,
    byte_sizes,
    to_binary_array,
    to_utf8_buffers,
)
from kerbflow.llm.tokenizing import Encoder

WINDOW_BYTES = 32
# A deterministic pseudorandom number for each byte value.
GEAR_TABLE = np.frombuffer(shake_128(b"gear").digest(4 * 256), "<u4")


class Chunks(NamedTuple):
    """A chunked batch of texts: the byte buffer, text and chunk offsets, and chunk digests."""

    data: np.ndarray
    text_bounds: np.ndarray
    bounds: np.ndarray
    digests: pa.BinaryArray

    def per_text(self) -> np.ndarray:
        """Return the text boundaries as chunk indices."""
        return np.searchsorted(self.bounds, self.text_bounds)

    def contents(self, digests: pa.Array) -> pa.LargeBinaryArray:
        """Return the bytes of the chunks with the given digests."""
        return to_binary_array(self.data, self.bounds).take(
            pc.index_in(digests, self.digests)
        )


def split_into_chunks(texts: pa.Array, mean_bytes: int) -> Chunks:
    """Split texts at character boundaries where the 32-byte rolling Gear hash is below a threshold.

    A cut point depends only on the preceding bytes, so a passage is split the same way in every
    text that contains it.
    """
    data, text_bounds = to_utf8_buffers(texts)
    rolling_hash = GEAR_TABLE.take(data)
    for shift in (1, 2, 4, 8, 16):
        rolling_hash[shift:] += rolling_hash[:-shift] << shift
    cut_points = np.flatnonzero(rolling_hash[:-1] < (1 << 32) // mean_bytes) + 1
    text_starts = text_bounds[np.searchsorted(text_bounds, cut_points, "right") - 1]
    cut_points = cut_points[
        (cut_points - text_starts >= WINDOW_BYTES) & (data[cut_points] & 0xC0 != 0x80)
    ]
    # Enforce a minimum gap, or a repeating pattern would be split at every repetition.
    cut_points = cut_points[
        np.diff(cut_points, prepend=0) >= min(WINDOW_BYTES, mean_bytes // 4)
    ]

    bounds = np.union1d(text_bounds, cut_points)
    digests = [
        blake2b(data[start:end], digest_size=16).digest()
        for start, end in pairwise(bounds.tolist())
    ]
    return Chunks(data, text_bounds, bounds, pa.array(digests, pa.binary()))


class ByteLevelCodec(Encoder):
    """A lossless byte-level tokenizer, in which each token maps to a byte range of the text."""

    def __init__(self, definition: str):
        super().__init__(definition)
        tokenizer = self.tokenizer
        is_byte_level = isinstance(tokenizer.decoder, ByteLevel)
        if tokenizer.normalizer or not (is_byte_level and self.splits_words):
            raise ValueError(
                "Chunk reuse needs a byte-level BPE on the words of unaltered text"
            )

        # Byte-level vocabularies keep printable Latin-1 bytes and map the rest to U+0100 and up.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        codepoint_to_byte = dict(
            enumerate(sorted(set(range(256)) - set(printable)), 0x100)
        )
        added_tokens = tokenizer.get_added_tokens_decoder()
        vocab_bytes = [
            (
                token.encode()
                if token_id in added_tokens
                else token.translate(codepoint_to_byte).encode("latin-1")
            )
            for token_id, token in enumerate(
                map(tokenizer.id_to_token, range(self.size))
            )
        ]
        self._spellings = pa.array(vocab_bytes, pa.large_binary())
        self._token_bytes = byte_sizes(self._spellings)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
        """Decode token id lists to text. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= self.size))
        data, token_offsets = to_utf8_buffers(
            self._spellings.take(valid_ids).fill_null(b"")
        )
        raw_texts = to_binary_array(data, token_offsets[offsets]).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in raw_texts], pa.string()
        )

    def repair_joins(
        self, chunks: Chunks, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert the token ids of separately encoded chunks to full-text ids and per-text offsets.

        A window of words around each chunk boundary is re-encoded and replaces the existing ids.
        Where the ids change, the window size doubles, until every window matches the existing ids.
        No token can span a window edge, so a match is never coincidental.
        """
        word_bounds = self.word_bounds(chunks.data, chunks.text_bounds)
        cut_points = np.setdiff1d(chunks.bounds, chunks.text_bounds)
        token_offsets = sizes_to_offsets(self._token_bytes.take(ids))
        context_words = 1
        while len(cut_points):
            # Odd-indexed segments are windows; even-indexed segments are the gaps between them.
            edges = _boundary_windows(
                cut_points, context_words, word_bounds, chunks.text_bounds
            )
            segment_indices = np.arange(len(edges) - 1)
            window_indices = segment_indices[1::2].copy()
            segments = to_binary_array(ids, np.searchsorted(token_offsets, edges))
            reencoded = self.encode(
                to_binary_array(chunks.data, edges).take(window_indices)
            )
            has_changed = np.asarray(
                pc.not_equal(reencoded, segments.take(window_indices))
            )
            if not has_changed.any():
                break
            segment_indices[window_indices] = len(segments) + np.arange(len(reencoded))
            ids, _ = self.unpack(
                pa.concat_arrays([segments, reencoded]).take(segment_indices)
            )
            token_offsets = sizes_to_offsets(self._token_bytes.take(ids))
            cut_points = cut_points[
                has_changed[np.searchsorted(edges, cut_points) // 2 - 1]
            ]
            context_words *= 2
        return ids, np.searchsorted(token_offsets, chunks.text_bounds)


def _boundary_windows(
    cut_points: np.ndarray,
    context_words: int,
    word_bounds: np.ndarray,
    text_bounds: np.ndarray,
) -> np.ndarray:
    """Return segment offsets: zero, each merged window's start and end, and the end of the data.

    A window extends ``context_words`` words to either side of a cut point. Word boundaries adjacent
    to a cut point are skipped, because they depend on context that the chunk lacked.
    """
    text_indices = np.searchsorted(text_bounds, cut_points, "right") - 1
    starts = word_bounds.take(
        np.searchsorted(word_bounds, cut_points - 1) - context_words, mode="clip"
    )
    ends = word_bounds.take(
        np.searchsorted(word_bounds, cut_points + 2) + context_words - 1, mode="clip"
    )
    starts = np.maximum(starts, text_bounds[text_indices])
    ends = np.minimum(ends, text_bounds[text_indices + 1])
    is_disjoint = starts[1:] >= ends[:-1]
    merged = np.column_stack(
        [starts[np.append(True, is_disjoint)], ends[np.append(is_disjoint, True)]]
    )
    return np.concatenate([[0], merged.ravel(), text_bounds[-1:]])
