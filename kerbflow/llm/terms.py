"""Compute term frequencies for a batch of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbflow.llm.batches import to_list_array, sizes_to_offsets, parent_indices
from kerbflow.llm.block_max import Vectors

SEPARATORS = r"[^\pL\pM\pN]+"


def count_terms(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[pa.Array, Vectors]:
    """Return the vocabulary and a sparse term frequency vector for each text.

    A term is a lowercased run of letters and digits. Without a ``vocabulary``, all are counted.
    """
    # Split on whitespace first so that the expensive steps only run on distinct tokens.
    tokens = pc.ascii_split_whitespace(texts.cast(pa.string()))
    encoded_tokens = tokens.flatten().dictionary_encode()
    terms = pc.split_pattern_regex(pc.utf8_lower(encoded_tokens.dictionary), SEPARATORS)
    if vocabulary is None:
        vocabulary = terms.flatten().unique()
        vocabulary = vocabulary.filter(pc.not_equal(vocabulary, ""))

    term_ids = pc.index_in(terms.flatten(), vocabulary)
    in_vocab_offsets = sizes_to_offsets(np.asarray(term_ids.is_valid()))[
        terms.offsets.to_numpy()
    ]
    token_term_ids = to_list_array(term_ids.drop_null(), in_vocab_offsets).take(
        encoded_tokens.indices
    )
    text_indices = parent_indices(
        token_term_ids.offsets.to_numpy()[tokens.offsets.to_numpy()]
    )
    packed_pairs, counts = np.unique(
        text_indices << 32 | token_term_ids.flatten().to_numpy(), return_counts=True
    )
    offsets = np.searchsorted(packed_pairs >> 32, np.arange(len(texts) + 1))
    return vocabulary, Vectors(offsets, packed_pairs & 0xFFFFFFFF, counts)
