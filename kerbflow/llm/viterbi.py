"""Batched Viterbi decoding with a constant penalty for every label transition."""

from itertools import pairwise

import numpy as np

from kerbflow.llm.batches import sizes_to_offsets, parent_indices


def decode_spans(
    scores: np.ndarray, bounds: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Segment sequences into labelled spans, maximizing the score minus ``penalty`` per transition.

    ``scores`` has a row per label and a column per item, and ``bounds`` delimits the sequences.
    Returns the start index and the label of each span, in order. Ties go to the lowest label.
    """
    path_scores = _forward(scores, bounds, penalty)

    # If a path trails the best one by more than the penalty, start a new span from the best path.
    is_span_start = np.ones(path_scores.shape, bool)
    is_span_start[:, 1:] = (path_scores - path_scores.max(axis=0) < -penalty)[:, :-1]
    non_empty = np.flatnonzero(np.diff(bounds))
    is_span_start[:, bounds[non_empty]] = True
    span_start = np.maximum.accumulate(
        is_span_start * np.arange(path_scores.shape[1], dtype=np.int32), axis=1
    )

    span_batches = [np.empty((2, 0), np.int64)]
    first = bounds[non_empty]
    last = bounds[non_empty + 1] - 1
    while len(last):
        labels = path_scores[:, last].argmax(axis=0)
        starts = span_start[labels, last]
        span_batches.append(np.stack([starts, labels]))
        first, last = first[starts > first], starts[starts > first] - 1
    spans = np.concatenate(span_batches, axis=1)
    return tuple(spans[:, np.argsort(spans[0])])


def _forward(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """Compute the best path score for each item and label, relative to the previous item's maximum.

    Items are packed in time-major order, longest sequence first, so each step is vectorized.
    """
    lengths = np.diff(bounds)
    sequence_ids = parent_indices(bounds)
    step = np.arange(len(sequence_ids)) - bounds[sequence_ids]
    step_bounds = sizes_to_offsets(np.bincount(step))
    packed_indices = step_bounds[step] + np.argsort(np.argsort(-lengths))[sequence_ids]
    order = np.empty_like(packed_indices)
    order[packed_indices] = np.arange(len(packed_indices))

    packed = scores.take(order, axis=1)
    for (prev_start, start), (_, end) in pairwise(pairwise(step_bounds.tolist())):
        prev_scores = packed[:, prev_start : prev_start + end - start]
        packed[:, start:end] += np.maximum(
            prev_scores - prev_scores.max(axis=0), -penalty
        )
    return packed.take(packed_indices, axis=1)
