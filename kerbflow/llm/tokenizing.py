"""Run a tokenizer from the ``tokenizers`` library inside a Spark task."""

import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from kerbflow.llm.batches import sizes_to_offsets, to_binary_array, to_utf8_buffers

REMEMBERED_WORDS = 400_000
REMEMBERED_BYTES = 16 << 20
WORDS_PER_CALL = 200

# Delimits words in a batched call. No word contains it, as texts are split before such a newline.
_SEPARATOR = "\x00\n\x7f"
# Latin, Greek and Cyrillic letters, none of which combines with the preceding character.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))
_PROBE = "It's a b, c. 12 3 . ,  d\n\ne.\nf\tg é 's"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_json(path: str) -> str:
    """Read a tokenizer's JSON definition."""
    return Path(path).read_text(encoding="utf-8")


class Encoder:
    """Encode texts as ``tokenizers`` does, without adding special tokens, truncating or padding.

    Most tokenizers split texts into words before applying merges. For those, each distinct word is
    encoded once and cached, which is several times faster. Other tokenizers encode whole texts.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.size = self.tokenizer.get_vocab_size()
        self.id_type = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")

        # Bytes that may begin a Unicode space or a special token don't count as word starts.
        special_tokens = list(self.tokenizer.get_added_tokens_decoder().values())
        self._opens_word = np.arange(256) > 0x20
        self._opens_word[[0xC2, 0xE1, 0xE2, 0xE3]] = False
        self._opens_word[[token.content.encode()[0] for token in special_tokens]] = (
            False
        )

        self.splits_words = self._survives_cutting(special_tokens)
        self._letters = self._spell_letters(special_tokens)
        if self.splits_words:
            self.tokenizer.add_special_tokens(
                [AddedToken(_SEPARATOR, normalized=False)]
            )
        self._known_words = self._known_ids = pa.array([], pa.large_binary())

    def word_bounds(self, data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        """Return the byte offsets at which texts can be split without changing their token ids.

        Only valid if ``splits_words`` is true. Splits occur at text boundaries, before the
        whitespace preceding a word, after a single newline, and between a letter and a full stop
        or comma.
        """
        prev_bytes = data[:-2]
        curr_bytes = data[1:-1]
        next_bytes = data[2:]
        spaces = np.flatnonzero((curr_bytes == ord(" ")) | (curr_bytes == ord("\n")))
        punctuation = np.flatnonzero(
            (curr_bytes == ord(".")) | (curr_bytes == ord(","))
        )

        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_bounds] = True
        spaces = spaces[self._opens_word[next_bytes[spaces]] & ~is_boundary[spaces + 2]]
        newlines = spaces[
            (curr_bytes[spaces] == ord("\n"))
            & (prev_bytes[spaces] > 0x20)
            & (prev_bytes[spaces] < 0x7F)
        ]
        prev_lower = prev_bytes[punctuation] | 0x20
        is_boundary[spaces + 1] = is_boundary[newlines + 2] = True
        is_boundary[
            punctuation[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))] + 1
        ] = True
        return np.flatnonzero(is_boundary)

    def encode(self, texts: pa.Array) -> pa.LargeBinaryArray:
        """Return the token ids of each text, packed as ``id_type``."""
        data, text_bounds = to_utf8_buffers(texts)
        if not self.splits_words:
            ids, bounds = self._ask_library(
                to_binary_array(data, text_bounds).to_pylist()
            )
            return to_binary_array(ids.astype(self.id_type), bounds)
        bounds = self.word_bounds(data, text_bounds)
        packed, packed_bounds = to_utf8_buffers(
            self._look_up(to_binary_array(data, bounds))
        )
        return to_binary_array(
            packed, packed_bounds[np.searchsorted(bounds, text_bounds)]
        )

    def unpack(self, packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Unpack the output of :meth:`encode` into flat token ids and per-text offsets."""
        data, bounds = to_utf8_buffers(packed)
        return data.view(self.id_type), bounds // self.id_type.itemsize

    def _split(self, text: str) -> list[str]:
        """Normalize and pre-tokenize a text into the pieces passed to the tokenizer model."""
        if normalizer := self.tokenizer.normalizer:
            text = normalizer.normalize_str(text)
        pre_tokenizer = self.tokenizer.pre_tokenizer
        return (
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )

    def _spell_letters(self, special_tokens: list[AddedToken]) -> dict[int, str]:
        """Build a translation table from letters and a leading space to their pre-tokenized forms.

        The table is empty if a run of letters doesn't pre-tokenize to a single piece, or if any
        special token is purely alphabetic.
        """
        letter_pieces = {letter: self._split(letter) for letter in _LETTERS}
        letter_map = {
            letter: pieces[0]
            for letter, pieces in letter_pieces.items()
            if len(pieces) == 1
        }
        letters = "".join(letter_map)
        expected = "".join(letter_map.values())
        space = "".join(self._split(f" {letters}")).removesuffix(expected)
        is_one_piece = self._split(letters) + self._split(f" {letters}") == [
            expected,
            space + expected,
        ]
        if not is_one_piece or any(
            token.content.strip().isalpha() for token in special_tokens
        ):
            return {}
        return str.maketrans(letter_map | {" ": space})

    def _survives_cutting(self, special_tokens: list[AddedToken]) -> bool:
        def split_words(text: str) -> list[str]:
            data, bounds = to_utf8_buffers(pa.array([text]))
            return (
                to_binary_array(data, self.word_bounds(data, bounds))
                .cast(pa.string())
                .to_pylist()
            )

        def needs_context(token: AddedToken) -> bool:
            is_split = len(split_words(token.content + "a")) > 1
            return is_split or token.lstrip or token.rstrip or token.single_word

        per_word_pieces = [*chain.from_iterable(map(self._split, split_words(_PROBE)))]
        return self._split(_PROBE) == per_word_pieces and not any(
            map(needs_context, special_tokens)
        )

    def _look_up(self, words: pa.Array) -> pa.LargeBinaryArray:
        cached_words = self._known_words
        while (
            len(cached_words) > REMEMBERED_WORDS
            or cached_words.nbytes > REMEMBERED_BYTES
        ):
            # Evict the newer half of the cache, since frequent words tend to appear first.
            cached_words = cached_words[: len(cached_words) // 2]
        dict_array = words.dictionary_encode()
        # Look up cached words in the batch's dictionary, not vice versa, for a smaller hash table.
        matches = pc.index_in(cached_words, dict_array.dictionary)
        cache_indices = np.full(len(dict_array.dictionary), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(cached_words) + np.arange(len(cache_misses))

        new_words = dict_array.dictionary.take(cache_misses)
        self._known_words = pa.concat_arrays([cached_words, new_words])
        self._known_ids = pa.concat_arrays(
            [self._known_ids[: len(cached_words)], self._encode_words(new_words)]
        )
        return self._known_ids.take(cache_indices).take(dict_array.indices)

    def _encode_words(self, words: pa.Array) -> pa.LargeBinaryArray:
        """Encode words, passing alphabetic ones directly to the model to skip most overhead."""
        if not (letters := "".join(map(chr, self._letters)).strip()):
            return self._ask_in_groups(words)
        texts = words.cast(pa.large_string())
        is_alpha = np.asarray(pc.match_substring_regex(texts, rf"\A ?[{letters}]+\z"))
        ids = self._ask_model(texts.filter(is_alpha)), self._ask_in_groups(
            words.filter(~is_alpha)
        )
        return pa.concat_arrays(ids).take(
            np.argsort(np.argsort(~is_alpha, kind="stable"))
        )

    def _ask_model(self, words: pa.Array) -> pa.LargeBinaryArray:
        tokenize = self.tokenizer.model.tokenize
        ids = []
        bounds = [0]
        for word in np.asarray(words):
            ids += [token.id for token in tokenize(word.translate(self._letters))]
            bounds.append(len(ids))
        return to_binary_array(np.array(ids, self.id_type), np.array(bounds))

    def _ask_in_groups(self, words: pa.Array) -> pa.LargeBinaryArray:
        words, separator = np.asarray(words), _SEPARATOR.encode()
        batch_starts = range(0, len(words), WORDS_PER_CALL)
        ids, _ = self._ask_library(
            [
                separator.join([*words[start : start + WORDS_PER_CALL], b""])
                for start in batch_starts
            ]
        )
        word_ends = np.flatnonzero(ids == self.tokenizer.token_to_id(_SEPARATOR))
        sizes = np.diff(word_ends, prepend=-1) - 1
        return to_binary_array(
            np.delete(ids, word_ends).astype(self.id_type), sizes_to_offsets(sizes)
        )

    def _ask_library(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        id_arrays = [
            np.array(encoding.ids, np.uint32)
            for text in texts
            for encoding in self.tokenizer.encode_batch_fast(
                [text.decode()], add_special_tokens=False
            )
        ]
        return np.concatenate([np.empty(0, np.uint32), *id_arrays]), sizes_to_offsets(
            list(map(len, id_arrays))
        )


def make_cached_encoder_factory(
    spark: SparkSession, path: str, kind: type[Encoder] = Encoder
) -> Callable[[], Encoder]:
    """Return a factory that caches one encoder per worker. Executors need no copy of the file.

    Building an encoder per task would discard the word cache and fragment the worker's heap. It is
    stored in the broadcast value, which a worker evicts on the first task that doesn't use it.
    """
    broadcast = spark.sparkContext.broadcast({"definition": read_tokenizer_json(path)})

    def get_encoder() -> Encoder:
        cache = broadcast.value
        if "encoder" not in cache:
            cache["encoder"] = kind(cache.pop("definition"))
        return cache["encoder"]

    return get_encoder
