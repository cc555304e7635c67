"""Tokenize a batch of texts into single-script words and hash their character n-grams."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbflow.llm.batches import sizes_to_offsets, to_binary_array, to_utf8_buffers

# The main Unicode blocks of each script, as inclusive code point ranges.
SCRIPT_RANGES = {
    "Latin": [(0x41, 0x2FF), (0x1E00, 0x1EFF), (0xA720, 0xA7FF), (0xFF21, 0xFF5A)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F), (0xA640, 0xA69F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF), (0xFB1D, 0xFB4F)],
    "Arabic": [
        (0x600, 0x6FF),
        (0x750, 0x77F),
        (0x8A0, 0x8FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Gurmukhi": [(0xA00, 0xA7F)],
    "Gujarati": [(0xA80, 0xAFF)],
    "Oriya": [(0xB00, 0xB7F)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Kannada": [(0xC80, 0xCFF)],
    "Malayalam": [(0xD00, 0xD7F)],
    "Sinhala": [(0xD80, 0xDFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Lao": [(0xE80, 0xEFF)],
    "Tibetan": [(0xF00, 0xFFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3005, 0x3006), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

# Character classes. The scripts in SCRIPT_RANGES are numbered after OTHER_SCRIPT.
NO_LETTER, MARK, OTHER_SCRIPT = range(3)
NUM_CHAR_CLASSES = OTHER_SCRIPT + 1 + len(SCRIPT_RANGES)

MAX_NGRAM_LENGTH = 4
NGRAM_HASH_BITS = 17

_NUM_CODE_POINTS = 0x110000
_CASE_AND_MARK_LIMIT = 0x20000
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class Alphabet(NamedTuple):
    """Lookup tables for each code point's character class and, where applicable, lowercase form."""

    kinds: np.ndarray
    lower: np.ndarray


class Words(NamedTuple):
    """The word tokens of a batch of texts. Positions are code point offsets from the batch start."""

    text_starts: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    scripts: np.ndarray
    spellings: pa.DictionaryArray


def load_alphabet() -> Alphabet:
    """Build the lookup tables from Python's Unicode database."""
    is_letter = np.strings.isalpha(
        np.arange(_NUM_CODE_POINTS, dtype=np.uint32).view("U1")
    )
    classes = np.full(_NUM_CODE_POINTS, OTHER_SCRIPT, np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), OTHER_SCRIPT + 1):
        for first, last in blocks:
            classes[first : last + 1] = script_id
    classes[~is_letter] = NO_LETTER
    characters = list(map(chr, range(_CASE_AND_MARK_LIMIT)))
    classes[[ord(c) for c in characters if unicodedata.category(c)[0] == "M"]] = MARK
    return Alphabet(
        classes, np.array([ord(c.lower()[0]) for c in characters], np.uint32)
    )


def split_words(texts: pa.Array, alphabet: Alphabet) -> Words:
    """Split texts into runs of same-script letters. Combining marks join the preceding character."""
    data, _ = to_utf8_buffers(texts)
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)
    text_offsets = sizes_to_offsets(pc.utf8_length(texts).to_numpy())

    classes = np.append(alphabet.kinds.take(code_points), np.uint8(NO_LETTER))
    classes[text_offsets[classes[text_offsets] == MARK]] = NO_LETTER
    marks = np.flatnonzero(classes == MARK)
    classes[marks] = classes[
        np.maximum.accumulate(np.where(classes[marks - 1] == MARK, 0, marks - 1))
    ]

    is_boundary = np.append(True, classes[1:] != classes[:-1])
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(classes[boundaries])
    starts = boundaries[word_runs]
    return Words(
        text_starts=text_offsets[:-1],
        bounds=np.searchsorted(starts, text_offsets),
        starts=starts,
        ends=boundaries[word_runs + 1],
        scripts=classes[starts],
        spellings=to_binary_array(code_points, boundaries)
        .take(word_runs)
        .dictionary_encode(),
    )


def hash_ngrams(
    spellings: pa.Array, alphabet: Alphabet
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of the n-grams ending at each letter and word end, one row per n.

    Also returns each word's column offsets. N-grams that would start before a word are padded
    instead, which marks the start of the word.
    """
    data, byte_offsets = to_utf8_buffers(spellings)
    code_points = data.view(np.uint32)
    offsets = byte_offsets // 4
    lowercased = np.where(
        code_points < _CASE_AND_MARK_LIMIT,
        alphabet.lower.take(code_points, mode="clip"),
        code_points,
    )
    letters = np.insert(lowercased, offsets[1:], ord(" "))
    offsets = offsets + np.arange(len(offsets))

    hashes = np.empty((MAX_NGRAM_LENGTH, len(letters)), np.uint32)
    prefix_hashes = np.zeros_like(letters)
    for prefix_length in range(MAX_NGRAM_LENGTH):
        hashes[prefix_length] = (prefix_hashes + letters) * _HASH_MULTIPLIER
        prefix_hashes = np.roll(hashes[prefix_length] ^ hashes[prefix_length] >> 15, 1)
        prefix_hashes[offsets[:-1]] = (prefix_length + 1) * _NUM_CODE_POINTS
    return hashes >> (32 - NGRAM_HASH_BITS), offsets
