"""Graph algorithms that run within a single task on a bounded subset of the links."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def label_local_components(
    batches: Iterable[pa.RecordBatch], links_at_once: int
) -> Iterator[pa.RecordBatch]:
    """Label each node with the lowest-priority node of its connected component in each chunk."""
    for links in _iter_chunks(batches, links_at_once):
        endpoints = pa.chunked_array(
            links["src"].chunks + links["dst"].chunks
        ).combine_chunks()
        encoded = endpoints.dictionary_encode()
        codes = encoded.indices.to_numpy()
        priority = np.empty(len(encoded.dictionary), np.int64)
        priority[codes] = np.concatenate([links["src_priority"], links["dst_priority"]])

        priority_order = np.argsort(priority)
        nodes = encoded.dictionary.take(priority_order)
        roots = find_component_roots(
            *np.split(np.argsort(priority_order)[codes], 2), len(nodes)
        )
        yield pa.record_batch(
            {
                "node": nodes,
                "label": nodes.take(roots),
                "priority": priority[priority_order][roots],
            }
        )


def _iter_chunks(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of at most ``size`` rows."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        while buffered_rows >= size:
            table = pa.Table.from_batches(buffer)
            yield table.slice(0, size)
            buffer = table.slice(size).to_batches()
            buffered_rows = buffered_rows - size
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def find_component_roots(src: np.ndarray, dst: np.ndarray, count: int) -> np.ndarray:
    """Return the smallest node index in the component of each of ``count`` nodes.

    Uses hooking and pointer jumping.
    """
    root = np.arange(count)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, root[root]):
            root = root[root]
        roots_differ = root[src] != root[dst]
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
    return root


def improved_distances(links: pa.Table, given: pa.Table) -> pa.Table:
    """Relax one block's links from new (node, distance, source) rows and return the improved rows.

    Rows in ``given`` where ``is_new`` is false are the block's previous results.
    """
    nodes = pa.chunked_array(links["src"].chunks + links["dst"].chunks).unique()
    sources = given["source"].unique().sort()
    node_cols = links["src"], links["dst"], given["node"]
    src, dst, node_indices = (
        pc.index_in(column, nodes).to_numpy() for column in node_cols
    )
    src_order = np.argsort(src)
    dst = dst[src_order]
    lengths = links["length"].to_numpy()[src_order]
    link_offsets = np.searchsorted(src[src_order], np.arange(len(nodes) + 1))

    # Complex numbers compare by real part first, so each encodes a distance and its tie-breaker.
    labels = (
        given["distance"].to_numpy()
        + 1j * pc.index_in(given["source"], sources).to_numpy()
    )
    is_new = given["is_new"].to_numpy()
    best = np.full(len(nodes), complex(np.inf, np.inf))
    np.minimum.at(best, node_indices[~is_new], labels[~is_new])
    previous_best = best.copy()

    while (is_better := labels < best[node_indices]).any():
        np.minimum.at(best, node_indices[is_better], labels[is_better])
        frontier = np.unique(node_indices[is_better])
        out_degrees = link_offsets[frontier + 1] - link_offsets[frontier]
        out_links = np.repeat(
            link_offsets[frontier + 1] - out_degrees.cumsum(), out_degrees
        )
        out_links += np.arange(len(out_links))
        node_indices = dst[out_links]
        labels = np.repeat(best[frontier], out_degrees) + lengths[out_links]

    improved = np.flatnonzero(best != previous_best)
    return pa.table(
        {
            "node": nodes.take(improved),
            "distance": best.real[improved],
            "source": sources.take(best.imag[improved].astype(int)),
            "block": pa.repeat(given["block"][0], len(improved)),
        }
    )
