"""Partition the training data into balanced blocks of bounded size.

Sensors are sorted along a Z-order curve, each with its parts from oldest to newest, and then
range-partitioned by *load*: time steps plus links. A very long history spans consecutive blocks.

A cross-block link is assigned to its lower-degree endpoint. No matter how many links a hub has into
a block, that block sends it only one partial sum and receives one vector.

If the k-hop neighbourhoods used by the graph layers are small, they are replicated into each block
instead. The results are identical, but no data needs to be exchanged between blocks.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.geo import z_order
from kerbflow.functions.vocabulary import iri_coordinates
from kerbflow.model import tasks
from kerbflow.operators.graphs import join_endpoints
from kerbflow.operators.ordering import with_cumulative_offsets
from kerbflow.operators.sequences import PART_KEY, get_latest_parts
from kerbflow.operators.skew import skew_join
from kerbflow.workspace import checkpoint


@dataclass(frozen=True)
class BlockLimits:
    """Bounds on a block's own load and on the extra load allowed for replicated sensors."""

    min_load: int = 5_000
    max_load: int = 150_000
    max_copied: int = 100_000

    def block_count(self, load: int, cores: int) -> int:
        """Return a multiple of ``cores`` to avoid idle cores, unless blocks would be too small."""
        waves = math.ceil(load / self.max_load / cores)
        return min(waves * cores, math.ceil(load / self.min_load))


class Blocks(NamedTuple):
    """One packed row per block, with flags for links or sequences that cross block boundaries."""

    rows: DataFrame
    count: int
    links_cross: bool
    sequences_cross: bool


def partition_into_blocks(
    examples: DataFrame,
    edges: DataFrame,
    hops: int,
    limits: BlockLimits = BlockLimits(),
) -> Blocks:
    """Pack all example parts into blocks. ``edges`` must contain both directions of every link."""
    degrees = edges.groupBy("src").count().toDF("sensor", "degree")
    loads = skew_join(
        examples.selectExpr(*PART_KEY, "size(inputs) AS steps"), degrees, "sensor"
    )
    load = F.expr(f"steps + IF(part = 0, least(degree, {limits.max_load}), 0)")
    # Precompute the Z-order key as a column: a sort re-evaluates expressions on every comparison.
    loads = loads.withColumns(
        {"load": load, "curve": z_order(*iri_coordinates("sensor"))}
    )
    layout, total_load = with_cumulative_offsets(
        loads, "load", "curve", "sensor", F.desc("part")
    )
    count = limits.block_count(
        total_load, examples.sparkSession.sparkContext.defaultParallelism
    )
    block_load = math.ceil(total_load / count)
    layout = layout.withColumn(
        "block", F.expr(f"int(position div {block_load})")
    ).withColumn("next_block", F.expr(f"int((position + load) div {block_load})"))

    members = _with_k_hop_neighbours(
        layout, edges, hops, block_load + limits.max_copied, total_load
    )
    if members is None:
        assignments = layout.withColumn("is_owned", F.lit(True))
        links = _links_with_peers(layout, edges)
        sequences_cross = not layout.filter(
            "part > 0 AND block != next_block"
        ).isEmpty()
    else:
        assignments = members.join(layout.withColumnRenamed("block", "owner"), "sensor")
        assignments = assignments.withColumn("is_owned", F.expr("block = owner"))
        links = _intra_block_links(members, edges)
        sequences_cross = False

    # Replicas get zero weight, so each sensor contributes to the loss in exactly one block.
    parts = assignments.join(examples, PART_KEY).select(
        *PART_KEY,
        *["block", "next_block", "position", "inputs", "target"],
        F.xxhash64(*PART_KEY).alias("key"),
        F.expr("IF(is_owned, train_weight, 0D) AS train_weight"),
        F.expr("IF(is_owned, validation_weight, 0D) AS validation_weight"),
    )
    rows = (
        parts.groupBy("block")
        .cogroup(links.toDF(*links.columns).groupBy("block"))
        .applyInArrow(tasks.pack_block, tasks.BLOCK_SCHEMA)
    )
    return Blocks(rows, count, members is None, sequences_cross)


def _with_k_hop_neighbours(
    layout: DataFrame, edges: DataFrame, hops: int, max_load: int, total_load: int
) -> DataFrame | None:
    """Return (block, sensor) pairs within ``hops`` of each block, or None if any is overloaded."""
    members = get_latest_parts(layout).select("block", "sensor")
    loads = layout.groupBy("sensor").agg(F.expr("sum(steps) + max(degree) AS load"))
    for hop in range(hops + 1):
        if hop:
            members = (
                _intra_block_links(members, edges)
                .selectExpr("block", "pivot AS sensor")
                .distinct()
            )
        # Check the load before each expansion to avoid replicating a hub's neighbours everywhere.
        if total_load > max_load:
            members = checkpoint(members)
            block_loads = (
                members.join(loads, "sensor")
                .groupBy("block")
                .agg(F.sum("load").alias("load"))
            )
            if not block_loads.filter(F.col("load") > max_load).isEmpty():
                return None
    return members if total_load > max_load else checkpoint(members)


def _intra_block_links(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the members' outgoing edges, including self-loops, as intra-block links."""
    outgoing = members.toDF("block", "src").join(edges, "src")
    return outgoing.selectExpr(
        "block", "block AS peer", "dst AS pivot", "src AS own", "weight"
    )


def _links_with_peers(layout: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each block's links. Links to a ``peer`` block use the higher-degree end as ``pivot``."""
    endpoints = join_endpoints(
        edges, get_latest_parts(layout).select("sensor", "block", "degree")
    )
    is_pivot = F.expr(
        "src_block != dst_block AND (src_degree, src) > (dst_degree, dst)"
    )
    weighted = endpoints.filter(~is_pivot).select(
        "src_block", "dst_block", "dst", "src", "weight"
    )
    relayed = (
        endpoints.filter(is_pivot).select("src_block", "dst_block", "src").distinct()
    )
    return weighted.union(relayed.selectExpr("*", "src AS own", "1D")).toDF(
        "block", "peer", "pivot", "own", "weight"
    )
