"""Exact nearest-neighbour search by dot product using a block-max inverted index.

Examples are grouped into blocks. The index stores each term's maximum weight per block, giving a
cheap upper bound on the scores in that block (Ding and Suel, 2011; Mallia, Suel and Tonellotto,
2024). Blocks are scored by descending upper bound until no bound reaches the k-th best score.
"""

from typing import NamedTuple

import numpy as np

from kerbflow.llm.batches import sizes_to_offsets, parent_indices, ranges

BLOCK_EXAMPLES = 64
FIRST_BLOCKS = 8


class Vectors(NamedTuple):
    """CSR sparse vectors: ``bounds`` holds row offsets into ``terms`` and positive ``weights``."""

    bounds: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def take(self, rows: np.ndarray) -> "Vectors":
        """Return the vectors at the given row indices."""
        sizes = np.diff(self.bounds)[rows]
        indices = ranges(self.bounds[rows], sizes)
        return Vectors(
            sizes_to_offsets(sizes), self.terms[indices], self.weights[indices]
        )

    def scaled_to_unit(self, term_weights: np.ndarray) -> "Vectors":
        """Apply term weights, drop zero-weight terms and L2-normalize each vector."""
        weights = self.weights * term_weights[self.terms]
        is_positive = weights > 0
        offsets = sizes_to_offsets(is_positive)[self.bounds]
        weights = weights[is_positive]
        rows = parent_indices(offsets)
        norms = np.sqrt(np.bincount(rows, weights**2))
        return Vectors(offsets, self.terms[is_positive], weights / norms[rows])


class BlockMaxIndex(NamedTuple):
    """Postings sorted by term and example. A *segment* holds one term's postings in one block."""

    examples: np.ndarray
    term_bounds: np.ndarray
    segment_block: np.ndarray
    segment_max: np.ndarray
    segment_bounds: np.ndarray
    posting_place: np.ndarray
    posting_weight: np.ndarray

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return up to ``count`` examples that share a term with the query, and their scores.

        Results are sorted by descending score, with ties broken by earliest position in the index.
        """
        segment_counts = self.term_bounds[terms + 1] - self.term_bounds[terms]
        segments = ranges(self.term_bounds[terms], segment_counts)
        query_weights = np.repeat(weights, segment_counts)
        blocks = self.segment_block[segments]
        upper_bounds = np.bincount(blocks, query_weights * self.segment_max[segments])
        pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]

        top_ids = np.empty(0, np.int64)
        top_scores = np.empty(0)
        batch_size = FIRST_BLOCKS
        while len(pending_blocks):
            batch_blocks = pending_blocks[:batch_size]
            pending_blocks = pending_blocks[batch_size:]
            block_to_slot = np.full(len(upper_bounds), -1)
            block_to_slot[batch_blocks] = np.arange(len(batch_blocks))
            selected = np.flatnonzero(block_to_slot[blocks] >= 0)
            starts = self.segment_bounds[segments[selected]]
            lengths = self.segment_bounds[segments[selected] + 1] - starts
            postings = ranges(starts, lengths)
            scores = np.bincount(
                np.repeat(block_to_slot[blocks[selected]] * BLOCK_EXAMPLES, lengths)
                + self.posting_place[postings],
                np.repeat(query_weights[selected], lengths)
                * self.posting_weight[postings],
            )
            hits = np.flatnonzero(
                scores >= top_scores[-1] if len(top_scores) == count else scores
            )
            hit_ids = (
                batch_blocks[hits // BLOCK_EXAMPLES] * BLOCK_EXAMPLES
                + hits % BLOCK_EXAMPLES
            )
            top_ids = np.append(top_ids, hit_ids)
            top_scores = np.append(top_scores, scores[hits])
            top_indices = np.lexsort((top_ids, -top_scores))[:count]
            top_ids = top_ids[top_indices]
            top_scores = top_scores[top_indices]
            if len(top_ids) == count:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= top_scores[-1]
                ]
            batch_size *= 4
        return self.examples[top_ids], top_scores


def build_index(vectors: Vectors, vocab_size: int) -> BlockMaxIndex:
    """Build the index, clustering vectors by highest-weight term to keep upper bounds tight."""
    rows = parent_indices(vectors.bounds)
    nonempty_rows = np.flatnonzero(np.diff(vectors.bounds))
    row_argmax = np.lexsort((-vectors.weights, rows))[vectors.bounds[nonempty_rows]]
    examples = nonempty_rows[
        np.lexsort((-vectors.weights[row_argmax], vectors.terms[row_argmax]))
    ]

    sorted_vectors = vectors.take(examples)
    term_order = np.argsort(sorted_vectors.terms, kind="stable")
    terms = sorted_vectors.terms[term_order]
    weights = sorted_vectors.weights[term_order]
    blocks, positions = np.divmod(
        parent_indices(sorted_vectors.bounds)[term_order], BLOCK_EXAMPLES
    )
    segment_starts = np.flatnonzero(
        np.diff(terms, prepend=-1) | np.diff(blocks, prepend=-1)
    )
    return BlockMaxIndex(
        examples=examples,
        term_bounds=np.searchsorted(terms[segment_starts], np.arange(vocab_size + 1)),
        segment_block=blocks[segment_starts],
        segment_max=np.maximum.reduceat(weights, segment_starts),
        segment_bounds=np.append(segment_starts, len(terms)),
        posting_place=positions.astype(np.uint8),
        posting_weight=weights,
    )
