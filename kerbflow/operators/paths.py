"""Multi-source shortest paths.

Relaxing one link per shuffle takes as many shuffles as the longest path has links. Instead, links
are partitioned into spatially local blocks of bounded size. Each task receives its block's known
distances and incoming candidate distances, relaxes whole frontiers with array operations, and
returns only the distances it improved. Those updates are propagated to adjacent blocks, so a
shuffle is needed only when a path crosses a block boundary, and inactive blocks aren't read.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.operators import graph_tasks
from kerbflow.operators.ordering import rank_rows
from kerbflow.session import register_pickle_by_value
from kerbflow.workspace import release_staged, stage

MIN_BLOCK_LINKS = 2_000
MAX_BLOCK_LINKS = 500_000
# Number of iterations after which the accumulated updates are compacted into one table.
MERGE_INTERVAL = 8

register_pickle_by_value(graph_tasks)


def find_nearest_sources(
    links: DataFrame, sources: DataFrame, block_links: int = MAX_BLOCK_LINKS
) -> DataFrame:
    """Return (node, distance, source) for each reachable node, breaking ties by smallest source.

    ``sources`` has a unique ``node`` column. ``links`` has ``src``, ``dst``, a non-negative
    ``length``, and ``locality``, a sort key that co-locates nearby links and affects only
    performance. Blocks are assigned by rank, so a high-degree node's links can span several blocks.
    """
    ranked = rank_rows(links, "locality", "src")
    links_per_core = math.ceil(
        ranked.size / links.sparkSession.sparkContext.defaultParallelism
    )
    block_size = min(max(links_per_core, MIN_BLOCK_LINKS), block_links)
    links_with_block = ranked.rows.withColumn("block", F.expr(f"rank div {block_size}"))
    blocks = stage(
        links_with_block.selectExpr("src", "dst", "double(length) AS length", "block")
    )
    node_blocks = stage(blocks.selectExpr("src AS node", "block").distinct())

    initial_distances = sources.selectExpr(
        "node", "0D AS distance", "node AS source", "-1L AS block"
    )
    distance_tables = [initial_distances]
    updates = initial_distances
    while True:
        candidates = stage(
            _min_row_per_key(updates, "node")
            .withColumnRenamed("block", "found_in")
            .join(node_blocks, "node")
            .filter("block != found_in")
            .select(*initial_distances.columns)
        )
        # Collects at most one ID per block to the driver.
        active_blocks = [
            block for (block,) in candidates.select("block").distinct().collect()
        ]
        known_distances = reduce(DataFrame.unionByName, distance_tables)
        if not active_blocks:
            release_staged(candidates, blocks, node_blocks)
            return _min_row_per_key(known_distances, "node").drop("block")

        is_active = F.col("block").isin(active_blocks)
        input_distances = candidates.withColumn("is_new", F.lit(True)).unionByName(
            known_distances.filter(is_active).withColumn("is_new", F.lit(False))
        )
        updates = stage(
            blocks.filter(is_active)
            .repartition(len(active_blocks), "block")
            .groupBy("block")
            .cogroup(
                input_distances.repartition(len(active_blocks), "block").groupBy(
                    "block"
                )
            )
            .applyInArrow(graph_tasks.improved_distances, candidates.schema)
        )
        release_staged(candidates)
        if len(distance_tables) >= MERGE_INTERVAL:
            superseded = distance_tables
            distance_tables = [
                stage(_min_row_per_key(known_distances, "node", "block"))
            ]
            release_staged(*superseded)
        distance_tables.append(updates)


def _min_row_per_key(df: DataFrame, *keys: str) -> DataFrame:
    value_columns = [
        column for column in ("distance", "source", "block") if column not in keys
    ]
    return (
        df.groupBy(*keys)
        .agg(F.min(F.struct(*value_columns)).alias("best"))
        .select(*keys, "best.*")
    )
