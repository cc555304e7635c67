"""Score toxicity with k-nearest neighbours, using exact TF-IDF cosine similarity.

A few insults barely change the direction of a long text's vector, so with the full vocabulary the
nearest examples would be those on the same topic. As is usual in text classification (Yang and
Pedersen, 1997), feature selection therefore keeps only terms associated with the toxic label.

Spark counts terms, selects the vocabulary, computes document frequencies over the whole corpus and
scores every text without a shuffle. The labelled examples are broadcast as a block-max index of
bounded size. Neighbour votes are weighted by similarity, and a logistic curve fitted on
cross-validated votes converts the result to a probability.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    byte_sizes,
    iter_with_memory_release,
    parent_indices,
    slice_by_size,
    split_batches,
)
from kerbflow.llm.block_max import BlockMaxIndex, Vectors, build_index
from kerbflow.llm.corpus import materialize_for_join, select_texts, sanitized_text
from kerbflow.llm.terms import count_terms
from kerbflow.workspace import release_staged, stage

NUM_NEIGHBOURS = 15
MAX_EXAMPLES = 200_000
MAX_POSTINGS = 4_000_000
# A selected term must occur in at least this many examples, with more than this share toxic.
MIN_TERM_EXAMPLES = 2
MIN_TOXIC_SHARE = 0.5

# Non-toxic weight added to each vote, so that a few distant neighbours can't decide it.
VOTE_SMOOTHING = 0.5
NUM_FOLDS = 5
CALIBRATION_EXAMPLES = 20_000
# Initial coefficients for _calibration_features. With few examples, the fit stays close to them.
CALIBRATION_PRIOR = (8.0, 0.0, -4.0)

TEXT_BATCH_BYTES = 4 << 20

_PREDICTION_SCHEMA = (
    "struct<score: double, terms: array<string>, "
    "neighbours: array<struct<doc_id: bigint, similarity: double, toxic: double>>>"
)


class ToxicityModel(NamedTuple):
    """The vocabulary with its IDF weights, the indexed examples, and the calibration curve."""

    vocabulary: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    curve: np.ndarray


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    neighbours: int = NUM_NEIGHBOURS,
    max_examples: int = MAX_EXAMPLES,
    max_postings: int = MAX_POSTINGS,
    select_terms: bool = True,
) -> ToxicityModel:
    """Fit a model on the documents listed in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Other label values and null ids are ignored. Above ``max_examples`` labels, a deterministic
    sample of that size is used. Identical texts are deduplicated and their labels averaged.
    Terms are added, most discriminative first, while the index stays within ``max_postings``;
    ``select_terms=False`` also allows non-discriminative terms. Unless both classes are present,
    every document scores low.
    """
    examples = stage(_sample_examples(documents, labels, max_examples))
    vocabulary, min_term_score = _select_vocabulary(
        examples, max_postings, select_terms
    )
    idf = _compute_idf(documents, vocabulary)

    table = (
        examples.mapInArrow(
            partial(_count_known_terms, vocabulary),
            "doc_id bigint, toxic double, draw bigint, terms array<bigint>, counts array<bigint>",
        )
        .toArrow()
        .sort_by("draw")
    )
    release_staged(examples)
    terms, counts = (table[name].combine_chunks() for name in ("terms", "counts"))
    bounds = sizes_to_offsets(terms.value_lengths().to_numpy())
    vectors = Vectors(bounds, terms.flatten().to_numpy(), counts.flatten().to_numpy())
    example_ids = table["doc_id"].to_numpy()
    example_labels = table["toxic"].to_numpy()

    features = _out_of_fold_features(
        vectors, example_labels, idf, min_term_score, neighbours
    )
    index = build_index(tf_idf(vectors, idf), len(vocabulary))
    coefs = _fit_platt_scaling(features, example_labels[: len(features)])
    return ToxicityModel(
        vocabulary, idf, index, example_ids, example_labels, neighbours, coefs
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's ``score``, matched vocabulary ``terms`` and nearest ``neighbours``.

    The score depends only on the text. A text with no vocabulary terms, including an empty one, has
    no neighbours and gets the same score as a unanimous non-toxic vote.
    """
    prediction = _prediction_column(documents, model).alias("verdict")
    return documents.select(F.col("doc_id").cast("long"), prediction).select(
        "doc_id", "verdict.*"
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score below ``threshold``, preserving all columns."""
    return documents.filter(_prediction_column(documents, model)["score"] < threshold)


def tf_idf(counts: Vectors, idf: np.ndarray) -> Vectors:
    """Compute L2-normalized TF-IDF vectors with sublinear term frequency (1 + log count)."""
    return counts._replace(weights=1 + np.log(counts.weights)).scaled_to_unit(idf)


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    sampled_labels = (
        labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("double"))
        .filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    return (
        select_texts(documents)
        .join(materialize_for_join(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), F.avg("toxic").alias("toxic"))
        .withColumn("draw", F.xxhash64("text"))
    )


def _chernoff_score(toxic_count, doc_freq, base_rate: float, log):
    """Return the negative log Chernoff bound for ``toxic_count`` of ``doc_freq`` examples.

    Accepts Spark columns or NumPy arrays, with the matching ``log`` function.
    """

    def relative_entropy(observed, expected):
        return observed * log((observed + 1e-9) / (expected + 1e-9))

    return relative_entropy(toxic_count, doc_freq * base_rate) + relative_entropy(
        doc_freq - toxic_count, doc_freq * (1 - base_rate)
    )


def _select_vocabulary(
    examples: DataFrame, max_postings: int, select_terms: bool
) -> tuple[pa.Array, float | None]:
    """Return the terms to index and their score threshold, corrected for multiple comparisons."""
    term_stats = stage(
        examples.select("text", "toxic")
        .mapInArrow(_compute_term_stats, "term string, seen bigint, toxic double")
        .groupBy("term")
        .agg(F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic"))
        .filter(F.col("seen") >= (MIN_TERM_EXAMPLES if select_terms else 1))
    )
    base_rate = examples.agg(F.avg("toxic")).first()[0] or 0.0
    toxic_count = F.col("toxic")
    doc_freq = F.col("seen")
    is_toxic_term = toxic_count > doc_freq * max(base_rate, MIN_TOXIC_SHARE)
    term_score = F.when(
        is_toxic_term, _chernoff_score(toxic_count, doc_freq, base_rate, F.log)
    )
    candidates = term_stats.withColumn("evidence", term_score)
    min_term_score = None
    if select_terms:
        min_term_score = math.log(max(term_stats.count(), 2))
        candidates = candidates.filter(F.col("evidence") >= min_term_score)

    ranked = (
        candidates.orderBy(F.desc("evidence"), "term").limit(max_postings).toArrow()
    )
    release_staged(term_stats)
    vocab_size = np.searchsorted(
        np.cumsum(ranked["seen"].to_numpy()), max_postings, "right"
    )
    return (
        ranked["term"].combine_chunks().cast(pa.string()).take(np.arange(vocab_size)),
        min_term_score,
    )


def _compute_idf(documents: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute smoothed IDF over the corpus. An extra final slot holds the document count."""

    def count_doc_freq(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freq = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in split_batches(batches, limit=TEXT_BATCH_BYTES):
            _, counts = count_terms(batch["text"], vocabulary)
            doc_freq += np.bincount(counts.terms, minlength=len(doc_freq))
            doc_freq[-1] += len(batch)
        yield pa.record_batch(
            {"slot": np.flatnonzero(doc_freq), "seen": doc_freq[doc_freq > 0]}
        )

    partial_counts = (
        select_texts(documents)
        .select("text")
        .mapInArrow(count_doc_freq, "slot bigint, seen bigint")
    )
    slots, totals = partial_counts.groupBy("slot").sum("seen").toArrow().columns
    doc_freq = np.zeros(len(vocabulary) + 1)
    doc_freq[slots.to_numpy()] = totals.to_numpy()
    return 1 + np.log((1 + doc_freq[-1]) / (1 + doc_freq[:-1]))


def _compute_term_stats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, limit=TEXT_BATCH_BYTES):
        vocabulary, counts = count_terms(batch["text"])
        toxic_count = np.bincount(
            counts.terms, batch["toxic"].to_numpy()[parent_indices(counts.bounds)]
        )
        yield pa.record_batch(
            {
                "term": vocabulary,
                "seen": np.bincount(counts.terms),
                "toxic": toxic_count.astype(float),
            }
        )


def _count_known_terms(
    vocabulary: pa.Array, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, limit=TEXT_BATCH_BYTES):
        _, counts = count_terms(batch["text"], vocabulary)
        yield (
            batch.drop_columns("text")
            .append_column("terms", to_list_array(counts.terms, counts.bounds))
            .append_column("counts", to_list_array(counts.weights, counts.bounds))
        )


def _find_nearest_neighbours(index: BlockMaxIndex, queries: Vectors, k: int) -> Vectors:
    """Return each query's nearest example indices as ``terms`` and similarities as ``weights``."""
    sizes = np.zeros(len(queries.bounds) - 1, np.int64)
    results = [(np.empty(0, np.int64), np.empty(0))]
    for row in np.flatnonzero(np.diff(queries.bounds)):
        query_slice = slice(*queries.bounds[row : row + 2])
        results.append(
            index.nearest(queries.terms[query_slice], queries.weights[query_slice], k)
        )
        sizes[row] = len(results[-1][0])
    return Vectors(sizes_to_offsets(sizes), *map(np.concatenate, zip(*results)))


def _calibration_features(
    queries: Vectors, nearest: Vectors, labels: np.ndarray
) -> np.ndarray:
    """Build each query's calibration features: vote, vote * log(term count) and an intercept.

    The vote is the toxic share of the neighbours, weighted by squared cosine similarity. Similarity
    can't distinguish one incidental term from many, so the second feature lets the vote's weight
    grow with the number of matched terms.
    """
    sum_by_query = partial(
        np.bincount, parent_indices(nearest.bounds), minlength=len(nearest.bounds) - 1
    )
    weights = nearest.weights**2
    votes = sum_by_query(weights * labels[nearest.terms]) / (
        sum_by_query(weights) + VOTE_SMOOTHING
    )
    log_term_counts = np.log(np.maximum(np.diff(queries.bounds), 1))
    return np.column_stack([votes, votes * log_term_counts, np.ones(len(votes))])


def _out_of_fold_features(
    counts: Vectors,
    labels: np.ndarray,
    idf: np.ndarray,
    min_term_score: float | None,
    neighbours: int,
) -> np.ndarray:
    """Compute calibration features for the first ``CALIBRATION_EXAMPLES`` examples.

    Each example is scored with a vocabulary and an index built without its fold.
    """
    folds = np.arange(len(labels)) % NUM_FOLDS
    features = np.zeros(
        (min(len(labels), CALIBRATION_EXAMPLES), len(CALIBRATION_PRIOR))
    )
    for fold in range(NUM_FOLDS if len(np.unique(labels)) > 1 else 0):
        train_idx = np.flatnonzero(folds != fold)
        test_idx = np.flatnonzero(folds[: len(features)] == fold)
        train_counts = counts.take(train_idx)
        train_labels = labels[train_idx]
        weights = idf
        if min_term_score is not None:
            doc_freq = np.bincount(train_counts.terms, minlength=len(idf))
            toxic_count = np.bincount(
                train_counts.terms,
                train_labels[parent_indices(train_counts.bounds)],
                len(idf),
            )
            is_significant = (
                _chernoff_score(toxic_count, doc_freq, train_labels.mean(), np.log)
                >= min_term_score
            )
            weights = idf * (
                is_significant
                & (toxic_count > doc_freq * max(train_labels.mean(), MIN_TOXIC_SHARE))
            )
        index = build_index(tf_idf(train_counts, weights), len(idf))
        queries = tf_idf(counts.take(test_idx), weights)
        features[test_idx] = _calibration_features(
            queries, _find_nearest_neighbours(index, queries, neighbours), train_labels
        )
    return features


def _calibrated_probability(features: np.ndarray, coefs: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-(features * coefs).sum(axis=1)))


def _fit_platt_scaling(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.1
) -> np.ndarray:
    """Fit a logistic regression by damped Newton steps, regularized towards CALIBRATION_PRIOR."""
    coefs = np.array(CALIBRATION_PRIOR)
    for _ in range(100):
        predicted = _calibrated_probability(features, coefs)
        gradient = features.T @ (predicted - labels) + l2_penalty * (
            coefs - CALIBRATION_PRIOR
        )
        hessian = features.T * predicted * (
            1 - predicted
        ) @ features + l2_penalty * np.eye(len(coefs))
        step = np.linalg.solve(hessian, gradient)
        coefs -= step / max(1.0, np.abs(step).max())
    return coefs


def _prediction_column(documents: DataFrame, model: ToxicityModel) -> Column:
    # Broadcasts don't include class definitions, so serialize the model as plain tuples.
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        tuple(model._replace(index=tuple(model.index)))
    )

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = ToxicityModel(*broadcast_model.value)
        local_model = local_model._replace(index=BlockMaxIndex(*local_model.index))
        for batch in iter_with_memory_release(batches):
            slices = slice_by_size(byte_sizes(batch), TEXT_BATCH_BYTES)
            yield pa.concat_arrays(
                [_score_batch(batch[row_slice], local_model) for row_slice in slices]
            )

    return score(sanitized_text())


def _score_batch(batch: pa.Array, model: ToxicityModel) -> pa.StructArray:
    _, counts = count_terms(batch, model.vocabulary)
    nearest = _find_nearest_neighbours(
        model.index, tf_idf(counts, model.idf), model.neighbours
    )
    neighbours = pa.StructArray.from_arrays(
        [
            model.example_ids[nearest.terms],
            nearest.weights,
            model.labels[nearest.terms],
        ],
        ["doc_id", "similarity", "toxic"],
    )
    return pa.StructArray.from_arrays(
        [
            _calibrated_probability(
                _calibration_features(counts, nearest, model.labels), model.curve
            ),
            to_list_array(model.vocabulary.take(counts.terms), counts.bounds),
            to_list_array(neighbours, nearest.bounds),
        ],
        ["score", "terms", "neighbours"],
    )
