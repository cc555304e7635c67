"""Language identification with span detection for mixed-language texts.

A word's script restricts its candidates to the languages written in that script. Each candidate
scores the word by its character n-grams, and Viterbi decoding picks the best language sequence,
with a penalty for every switch. A text's language is the one whose spans contain the most letters.

Training counts n-grams over all labelled texts. They are hashed into a fixed number of buckets, so
the per-task counts and the broadcast model don't grow with the corpus.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.batches import (
    SLICE_BYTES,
    to_list_array,
    byte_sizes,
    parent_indices,
    slice_by_size,
)
from kerbflow.llm.corpus import select_texts, sanitized_text
from kerbflow.llm.scripts import (
    NGRAM_HASH_BITS,
    NUM_CHAR_CLASSES,
    Alphabet,
    hash_ngrams,
    load_alphabet,
    split_words,
)
from kerbflow.llm.viterbi import decode_spans

UNDETERMINED = "und"
SWITCH_PENALTY = 12.0
MAX_LANGUAGES = 256
# A language uses a script if that script accounts for at least this fraction of its letters.
MIN_SCRIPT_SHARE = 0.01
# Fraction of a language's probability mass that is spread uniformly over all n-grams.
SMOOTHING = 0.02

_NUM_BUCKETS = 1 << NGRAM_HASH_BITS
_EXCLUDED_SCORE = np.float32(-1e30)
_SPANS_SCHEMA = "array<struct<start: bigint, stop: bigint, lang: string>>"


class LanguageModel(NamedTuple):
    """Sorted languages, each with a row of n-gram log-probabilities and a mask of allowed scripts."""

    languages: list[str]
    log_probabilities: np.ndarray
    is_candidate: np.ndarray
    alphabet: Alphabet


def fit_language_model(documents: DataFrame) -> LanguageModel:
    """Fit a model on the ``text`` of all rows with a non-null ``lang``, including duplicate rows."""
    labelled = documents.filter("lang IS NOT NULL").select(
        F.col("lang").cast("string"), sanitized_text().alias("text")
    )
    distinct_langs = (
        labelled.select("lang")
        .distinct()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(distinct_langs) > MAX_LANGUAGES:
        raise ValueError(f"A model holds at most {MAX_LANGUAGES} languages")
    languages = [lang for (lang,) in distinct_langs]
    alphabet = load_alphabet()

    lang_ids, feature_ids, totals = (
        labelled.mapInArrow(
            partial(_count_ngrams, languages, alphabet),
            "row bigint, slot bigint, count double",
        )
        .groupBy("row", "slot")
        .sum("count")
        .toArrow()
        .columns
    )
    counts = np.zeros((len(languages), _NUM_BUCKETS + NUM_CHAR_CLASSES), np.float32)
    counts[lang_ids.to_numpy(), feature_ids.to_numpy()] = totals.to_numpy()
    ngram_freqs, script_freqs = (
        part / np.maximum(part.sum(axis=1, keepdims=True), 1)
        for part in np.hsplit(counts, [_NUM_BUCKETS])
    )
    # If no language uses a script, every language remains a candidate for it.
    uses_script = script_freqs >= MIN_SCRIPT_SHARE
    is_candidate = uses_script | ~uses_script.any(axis=0)
    log_probabilities = np.log((1 - SMOOTHING) * ngram_freqs + SMOOTHING / _NUM_BUCKETS)
    return LanguageModel(languages, log_probabilities, is_candidate, alphabet)


def identify_languages(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Return each document's ``lang``, a ``score`` from 0 to 1, and its ``spans`` in code points.

    The score is the fraction of letters in that language's spans, with each span weighted by the
    posterior probability of its label. Ties go to the language that sorts first. A text without
    letters gets ``und``, score 0 and no spans, as does every text if the model has no languages.
    """
    if not model.languages:
        return select_texts(documents).select(
            "doc_id",
            F.lit(UNDETERMINED).alias("lang"),
            F.lit(0.0).alias("score"),
            F.array().cast(_SPANS_SCHEMA).alias("spans"),
        )
    # Broadcast the model as plain tuples because broadcasts don't serialize class definitions.
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        (model[:-1], tuple(model.alphabet))
    )
    # The score matrix has an entry per word and language, so more languages need smaller slices.
    max_slice_bytes = SLICE_BYTES * 8 // max(len(model.languages), 8)

    def identify_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_model = LanguageModel(
            *broadcast_model.value[0], Alphabet(*broadcast_model.value[1])
        )
        for batch in batches:
            # Group texts of similar length, since Viterbi runs a step per word of the longest one.
            sizes = byte_sizes(batch["text"])
            size_order = np.argsort(sizes)
            for chunk in slice_by_size(sizes[size_order], max_slice_bytes):
                yield _identify_batch(
                    batch.take(size_order[chunk]), local_model, switch_penalty
                )

    schema = f"doc_id bigint, lang string, score double, spans {_SPANS_SCHEMA}"
    return select_texts(documents).mapInArrow(identify_partition, schema)


def _count_ngrams(
    languages: list[str], alphabet: Alphabet, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's counts per language: n-grams by bucket, then letters by script."""
    counts = defaultdict(partial(np.zeros, _NUM_BUCKETS + NUM_CHAR_CLASSES))
    for batch in batches:
        sizes = byte_sizes(batch["text"])
        lang_ids = pc.index_in(
            batch["lang"], pa.array(languages, batch["lang"].type)
        ).to_numpy()
        for lang_id in np.unique(lang_ids):
            text_indices = np.flatnonzero(lang_ids == lang_id)
            bucket_counts, script_counts = np.split(counts[lang_id], [_NUM_BUCKETS])
            for chunk in slice_by_size(sizes[text_indices]):
                words = split_words(batch["text"].take(text_indices[chunk]), alphabet)
                ngrams, offsets = hash_ngrams(words.spellings.dictionary, alphabet)
                weights = np.bincount(words.spellings.indices.to_numpy())[
                    parent_indices(offsets)
                ]
                for buckets in ngrams:
                    bucket_counts += np.bincount(buckets, weights, _NUM_BUCKETS)
                script_counts += np.bincount(
                    words.scripts, words.ends - words.starts, NUM_CHAR_CLASSES
                )
    for lang_id, lang_counts in counts.items():
        feature_ids = np.flatnonzero(lang_counts)
        yield pa.record_batch(
            {
                "row": np.full(len(feature_ids), lang_id, np.int64),
                "slot": feature_ids,
                "count": lang_counts[feature_ids],
            }
        )


def _identify_batch(
    batch: pa.RecordBatch, model: LanguageModel, switch_penalty: float
) -> pa.RecordBatch:
    words = split_words(batch["text"], model.alphabet)
    ngrams, offsets = hash_ngrams(words.spellings.dictionary, model.alphabet)
    # N-grams ending at the same letter overlap, so average them into one observation.
    letter_scores = sum(
        model.log_probabilities.take(buckets, axis=1) for buckets in ngrams
    )
    spelling_scores = np.add.reduceat(letter_scores, offsets[:-1], axis=1) / len(ngrams)
    scores = spelling_scores.take(words.spellings.indices.to_numpy(), axis=1)
    scores[~model.is_candidate.take(words.scripts, axis=1)] = _EXCLUDED_SCORE
    scores -= scores.max(axis=0)

    first_words, labels = decode_spans(scores, words.bounds, switch_penalty)
    last_words = np.append(first_words, len(words.starts))[1:] - 1
    span_offsets = np.searchsorted(first_words, words.bounds)
    text_indices = parent_indices(span_offsets)

    span_scores = np.add.reduceat(scores, first_words, axis=1, dtype=float)
    likelihoods = np.exp(span_scores - span_scores.max(axis=0))
    posterior = likelihoods[labels, np.arange(len(labels))] / likelihoods.sum(axis=0)
    letters_per_span = np.add.reduceat(words.ends - words.starts, first_words)
    letter_counts, weighted_counts = np.zeros((2, len(batch), len(model.languages)))
    np.add.at(letter_counts, (text_indices, labels), letters_per_span)
    np.add.at(weighted_counts, (text_indices, labels), letters_per_span * posterior)

    lang_codes = pa.array([*model.languages, UNDETERMINED])
    top_lang_ids = letter_counts.argmax(axis=1)
    total_letters = letter_counts.sum(axis=1)
    text_starts = words.text_starts[text_indices]
    spans = pa.StructArray.from_arrays(
        [
            words.starts[first_words] - text_starts,
            words.ends[last_words] - text_starts,
            lang_codes.take(labels),
        ],
        ["start", "stop", "lang"],
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "lang": lang_codes.take(
                np.where(total_letters > 0, top_lang_ids, len(model.languages))
            ),
            "score": weighted_counts[np.arange(len(batch)), top_lang_ids]
            / np.maximum(total_letters, 1),
            "spans": to_list_array(spans, span_offsets),
        }
    )
