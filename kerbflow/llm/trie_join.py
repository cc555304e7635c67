"""Self-join 64-bit values within a maximum Hamming distance, using binary tries.

Pairs of nodes at the same depth are traversed together. Each step adds at most one differing bit,
and a pair is pruned as soon as its distance exceeds the maximum.

Near the root almost no pairs can be pruned, so a single trie would pair each node with thousands of
others. However, values that differ in at most ``k`` bits match in all but ``k`` of their blocks.
One trie is therefore built per choice of matching blocks, with those blocks as an exact-match
prefix (Manku, Jain and Das Sarma, 2007). Larger inputs use more, narrower blocks to keep the
subtrees small. This affects performance but not the result.

Node pairs too large for one task are expanded with Spark joins, so even a heavily skewed prefix is
split. Tasks traverse the remaining pairs and emit only enough links to preserve connectivity.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.batches import sizes_to_offsets, slice_by_size
from kerbflow.operators import graph_tasks
from kerbflow.operators.graph_tasks import find_component_roots
from kerbflow.session import register_pickle_by_value, get_shuffle_partitions
from kerbflow.workspace import release_staged, stage

BITS = 64
MEAN_LEAVES = 1_000
MAX_LEAVES = 20_000
MAX_TRIES = 40
STRIDE_BITS = 6
PAIRS_AT_ONCE = 100_000

_NODE_PAIR = ("trie", "depth", "low", "high")

register_pickle_by_value(graph_tasks)


def hamming_links(
    values: DataFrame, max_distance: int, max_leaves: int = MAX_LEAVES
) -> DataFrame:
    """Return (src, dst) links that connect values within ``max_distance`` bits of each other.

    The links have the same connected components as the full set of matching pairs. ``values`` must
    have one column of distinct longs and is read several times. No task holds a node pair with more
    than ``max_leaves`` leaves.
    """
    if not (0 <= max_distance < BITS and max_leaves >= 2):
        raise ValueError("max_distance must be from 0 to 63, and max_leaves at least 2")
    depth, paths = _plan_tries(values.count(), max_distance)
    leaves = values.toDF("value").select(
        "*", F.posexplode(F.array(*paths)).alias("trie", "path")
    )
    pairs = _trie_node_sizes(leaves, depth).selectExpr(
        "trie", "node AS low", "node AS high", "size"
    )

    task_inputs, staged = [], []
    while True:
        pairs = stage(pairs.filter("size > 1"))
        staged += [pairs, leaves]
        keyed_leaves = leaves.withColumn("node", _prefix(depth))
        small_pairs = pairs.filter(f"size <= {max_leaves}")
        large_pairs = pairs.filter(f"size > {max_leaves}")
        task_inputs.append(
            keyed_leaves.join(
                _explode_pair_nodes(small_pairs), ["trie", "node"]
            ).withColumn("depth", F.lit(depth))
        )
        if large_pairs.isEmpty():
            break
        leaves = stage(
            keyed_leaves.join(
                _explode_pair_nodes(large_pairs), ["trie", "node"], "left_semi"
            ).drop("node")
        )
        stride = min(STRIDE_BITS, BITS - depth)
        depth += stride
        pairs = _expand_node_pairs(
            large_pairs, _trie_node_sizes(leaves, depth), stride, max_distance
        )

    links = stage(
        reduce(DataFrame.unionByName, task_inputs)
        .select(*_NODE_PAIR, "node", "path", "value")
        .repartition(get_shuffle_partitions(values.sparkSession), *_NODE_PAIR)
        .sortWithinPartitions(*_NODE_PAIR)
        .mapInArrow(
            partial(_link_pairs, max_distance, max_leaves), "src bigint, dst bigint"
        )
    )
    release_staged(*staged)
    return links


def _plan_tries(count: int, max_distance: int) -> tuple[int, list[Column]]:
    """Return the exact-match prefix depth and each trie's block permutation of ``value``."""
    for num_blocks in range(max_distance + 1, BITS + 1):
        width = BITS // num_blocks
        depth = width * (num_blocks - max_distance)
        if (
            count <= MEAN_LEAVES << depth
            or math.comb(num_blocks + 1, max_distance) > MAX_TRIES
        ):
            break

    def permute_blocks(prefix_blocks: tuple[int, ...]) -> Column:
        order = sorted(range(num_blocks), key=lambda block: block not in prefix_blocks)
        shift_exprs = [
            f"(value << {width * block} >>> {BITS - width} << {BITS - width * (position + 1)})"
            for position, block in enumerate(order)
        ]
        return F.expr(
            " | ".join([*shift_exprs, f"(value & {2 ** (BITS % num_blocks) - 1})"])
        )

    return depth, list(
        map(permute_blocks, combinations(range(num_blocks), num_blocks - max_distance))
    )


def _prefix(depth: int) -> Column:
    return F.shiftrightunsigned("path", BITS - depth)


def _trie_node_sizes(leaves: DataFrame, depth: int) -> DataFrame:
    return leaves.groupBy("trie", _prefix(depth).alias("node")).agg(
        F.count("*").alias("size")
    )


def _explode_pair_nodes(pairs: DataFrame) -> DataFrame:
    node_expr = "explode(array_distinct(array(low, high))) AS node"
    return pairs.selectExpr("trie", "low", "high", node_expr)


def _expand_node_pairs(
    pairs: DataFrame, children: DataFrame, stride: int, max_distance: int
) -> DataFrame:
    """Expand node pairs by ``stride`` levels, keeping those still within ``max_distance``."""
    for side in ("low", "high"):
        side_children = children.selectExpr(
            "trie",
            f"node >>> {stride} AS {side}",
            f"node AS {side}_child",
            f"size AS {side}_size",
        )
        pairs = pairs.join(side_children, ["trie", side])
    return (
        pairs.filter("low != high OR low_child <= high_child")
        .filter(f"bit_count(low_child ^ high_child) <= {max_distance}")
        .selectExpr(
            "trie",
            "low_child AS low",
            "high_child AS high",
            "low_size + IF(low_child = high_child, 0, high_size) AS size",
        )
    )


def _group_start_mask(rows: pa.Table, columns: Iterable[str]) -> np.ndarray:
    """Mark the first row and each row that differs from the previous one in any of ``columns``."""
    values = np.stack([rows[name].to_numpy() for name in columns])
    return np.append(True, (values[:, 1:] != values[:, :-1]).any(axis=0))


def _link_pairs(
    max_distance: int, max_leaves: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield links from rows sorted by node pair, processing complete pairs in batches."""
    pending_batches = []
    for batch in batches:
        rows = pa.Table.from_batches([*pending_batches, batch])
        pair_starts = np.flatnonzero(_group_start_mask(rows, _NODE_PAIR))
        for pair_slice in slice_by_size(np.diff(pair_starts), max_leaves):
            yield _spanning_links(
                rows[pair_starts[pair_slice.start] : pair_starts[pair_slice.stop]],
                max_distance,
            )
        pending_batches = rows[pair_starts[-1] :].to_batches()
    if pending_batches:
        yield _spanning_links(pa.Table.from_batches(pending_batches), max_distance)


def _spanning_links(rows: pa.Table, max_distance: int) -> pa.RecordBatch:
    """Link each value to the root of its connected component within these node pairs."""
    is_pair_start = _group_start_mask(rows, _NODE_PAIR)
    paths = rows["path"].to_numpy().view(np.uint64)
    order = np.lexsort((paths, np.cumsum(is_pair_start)))
    rows, paths = rows.take(order), paths[order]

    # Each node is a range of sorted paths. A pair has two distinct nodes, or the same node twice.
    node_bounds = np.append(
        np.flatnonzero(is_pair_start | _group_start_mask(rows, ["node"])), len(rows)
    )
    first_node = np.searchsorted(
        node_bounds, np.append(np.flatnonzero(is_pair_start), len(rows))
    )
    low, high = first_node[:-1], first_node[1:] - 1
    roots = node_bounds[np.stack([low, low + 1, high, high + 1])]

    component = np.arange(len(rows))
    for a, b in _find_leaf_pairs(
        paths, roots, int(rows["depth"].to_numpy().min()), max_distance
    ):
        component = find_component_roots(component[a], component[b], len(rows))[
            component
        ]
    values = rows["value"].to_numpy()
    is_non_root = component != np.arange(len(rows))
    return pa.record_batch(
        {"src": values[is_non_root], "dst": values[component[is_non_root]]}
    )


def _find_leaf_pairs(
    paths: np.ndarray, roots: np.ndarray, depth: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse node pairs from ``depth`` and yield indices of leaf pairs within ``max_distance``.

    Each column of ``roots`` holds the start and end offsets of both nodes in ``paths``.
    """
    distance = np.bitwise_count((paths[roots[0]] ^ paths[roots[2]]) >> (BITS - depth))
    stack = [(depth, np.vstack([roots, distance]).astype(np.int32))]
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > PAIRS_AT_ONCE:
            stack.extend(
                (depth, half.copy()) for half in np.array_split(pairs, 2, axis=1)
            )
            continue

        # Two single-leaf nodes can't branch further, so compare their remaining bits directly.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a = pairs[0, is_leaf_pair]
        b = pairs[2, is_leaf_pair]
        is_match = (a != b) & (np.bitwise_count(paths[a] ^ paths[b]) <= max_distance)
        if is_match.any():
            yield a[is_match], b[is_match]
        if is_leaf_pair.all():
            continue

        a_start, a_end, b_start, b_end, distance = pairs.compress(~is_leaf_pair, axis=1)
        cumulative_zeros = sizes_to_offsets(
            (paths >> (BITS - 1 - depth)) & 1 == 0
        ).astype(np.int32)
        a_split = a_start + cumulative_zeros[a_end] - cumulative_zeros[a_start]
        b_split = b_start + cumulative_zeros[b_end] - cumulative_zeros[b_start]
        children = np.hstack(
            [
                [a_start, a_split, b_start, b_split, distance],
                [a_split, a_end, b_split, b_end, distance],
                [a_start, a_split, b_split, b_end, distance + 1],
                [a_split, a_end, b_start, b_split, distance + 1],
            ]
        )
        a_start, a_end, b_start, b_end, distance = children
        is_candidate = (
            (distance <= max_distance) & (a_start < a_end) & (b_start < b_end)
        )
        # A self-pair produces its two children in both orders, so drop the symmetric duplicate.
        stack.append(
            (depth + 1, children.compress(is_candidate & (a_start <= b_start), axis=1))
        )
