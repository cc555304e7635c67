"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many points (virtual nodes) on a hash ring, and a key maps to the first point at or
after its hash. If that shard is full, the key overflows clockwise to the next one with capacity.

All keys between two points probe the same shards, so assignment is planned from one count per point
rather than from individual keys. Rows are ranked along the ring once, and the plan maps rank ranges
to shards. No shard or hot key has to fit in a single task, and no Python runs on the executors.
"""

import json
import math
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from kerbflow.operators.ordering import rank_rows
from kerbflow.workspace import release_staged, stage

VIRTUAL_NODES = 256
MAX_POINTS = 1_000_000

_RING_BITS = 63
_LAST_POSITION = 2**_RING_BITS - 1


class ShardRange(NamedTuple):
    """A contiguous range of rows in the arc ending at a ring point, and its shard assignment."""

    arc: int
    first_rank: int
    size: int
    shard: int
    first_slot: int
    overflowed: bool


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Add each row's ``shard``, its ``slot`` in it (consecutive from 0), and an ``overflowed`` flag.

    No shard gets more than ``1 + slack`` times the mean row count, rounded up. With zero slack,
    shard sizes differ by at most one; with more, fewer rows move when ``num_shards`` changes.
    Null is a valid key. Rows with the same key are adjacent on the ring, in no fixed order, and
    are split across shards when theirs is full. Existing columns with the three names are replaced.
    """
    if not (
        num_shards > 0 and 0 < num_shards * virtual_nodes <= MAX_POINTS and slack >= 0
    ):
        raise ValueError(
            f"A ring has 1 to {MAX_POINTS} points, and slack can't be negative"
        )
    spark = df.sparkSession
    points = ring_points(spark, num_shards, virtual_nodes)
    cell_bits = _RING_BITS - (num_shards * virtual_nodes).bit_length()

    # Staging makes the tie-breakers stable, which lets the sort split a hot key across partitions.
    positioned = stage(
        df.select(F.struct("*").alias("row"), ring_position(key).alias("position"))
        .withColumn("cell", F.shiftright("position", cell_bits))
        .join(F.broadcast(_arcs_by_cell(points, cell_bits)), "cell")
        .filter("position > after AND position <= until")
        .select("row", "arc", "position", F.monotonically_increasing_id().alias("tie"))
    )
    ranked = rank_rows(positioned, "arc", "position", "tie")
    arc_sizes = dict(positioned.groupBy("arc").count().collect())
    release_staged(positioned)

    ring = sorted(points.select("arc", "replica", "shard").collect())
    shard_ranges = _plan_shard_ranges(
        ring, arc_sizes, _shard_capacities(ranked.size, num_shards, slack)
    )
    shard_columns = {
        "shard": F.col("shard").cast("int"),
        "slot": F.expr("first_slot + rank - first_rank"),
        "overflowed": F.col("overflowed"),
    }
    input_columns = [
        F.col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in shard_columns
    ]
    return (
        ranked.rows.join(F.broadcast(_shard_ranges_to_df(spark, shard_ranges)), "arc")
        .filter("rank >= first_rank AND rank < first_rank + size")
        .select(
            *input_columns,
            *(column.alias(name) for name, column in shard_columns.items()),
        )
    )


def ring_position(*key_columns: str) -> Column:
    """Hash the key columns to a position on the ring."""
    return F.shiftrightunsigned(F.xxhash64(*key_columns), 64 - _RING_BITS)


def ring_points(spark: SparkSession, num_shards: int, virtual_nodes: int) -> DataFrame:
    """Return each point's ``shard``, ``replica``, position ``until`` and clockwise index ``arc``."""
    return (
        spark.range(0, num_shards * virtual_nodes, numPartitions=1)
        .selectExpr(
            f"id div {virtual_nodes} AS shard", f"id % {virtual_nodes} AS replica"
        )
        .withColumn("until", ring_position("shard", "replica"))
        .withColumn("arc", F.row_number().over(Window.orderBy("until", "shard")) - 1)
    )


def _arcs_by_cell(points: DataFrame, cell_bits: int) -> DataFrame:
    """Explode each arc ``(after, until]`` into one row per ring cell that it overlaps."""
    arc_window = Window.orderBy("arc")
    # Positions after the last point wrap around to the first point.
    return (
        points.withColumn("after", F.lag("until", 1, -1).over(arc_window))
        .withColumn("is_last", F.lead("arc").over(arc_window).isNull())
        .selectExpr(
            f"stack(2, arc, after, until, IF(is_last, 0, NULL), until, {_LAST_POSITION})"
            " AS (arc, after, until)"
        )
        .filter("arc IS NOT NULL")
        .selectExpr(
            "*",
            f"explode(sequence(after >> {cell_bits}, until >> {cell_bits})) AS cell",
        )
    )


def _shard_capacities(num_rows: int, num_shards: int, slack: float) -> list[int]:
    base_capacity, remainder = divmod(
        num_rows + math.ceil(num_rows * slack), num_shards
    )
    return [base_capacity + (shard < remainder) for shard in range(num_shards)]


def _plan_shard_ranges(
    ring: list[Row], arc_sizes: dict[int, int], capacities: list[int]
) -> list[ShardRange]:
    """Assign each arc's keys to its own shard up to capacity, then assign the overflow clockwise.

    Arcs are processed by replica number, which doesn't depend on the other shards, so mostly the
    same keys overflow when a shard is added.
    """
    unassigned = [arc_sizes.get(point.arc, 0) for point in ring]
    arc_ends = list(accumulate(unassigned))
    loads = [0] * len(capacities)
    shard_ranges = []

    def assign_range(arc: int, shard: int, overflowed: bool) -> None:
        if size := min(unassigned[arc], capacities[shard] - loads[shard]):
            first_rank = arc_ends[arc] - unassigned[arc]
            shard_ranges.append(
                ShardRange(arc, first_rank, size, shard, loads[shard], overflowed)
            )
            unassigned[arc] -= size
            loads[shard] += size

    ordered_points = sorted(ring, key=lambda point: (point.replica, point.shard))
    for point in ordered_points:
        assign_range(point.arc, point.shard, overflowed=False)
    for point in ordered_points:
        probe_arc = point.arc
        while unassigned[point.arc]:
            probe_arc = (probe_arc + 1) % len(ring)
            assign_range(point.arc, ring[probe_arc].shard, overflowed=True)
    return shard_ranges


def _shard_ranges_to_df(
    spark: SparkSession, shard_ranges: list[ShardRange]
) -> DataFrame:
    """Convert ranges to a DataFrame. Each ends an arc or fills a shard, which bounds their count."""
    ranges_json = json.dumps(
        [list(map(int, shard_range)) for shard_range in shard_ranges]
    )
    exploded = F.explode(F.from_json(F.lit(ranges_json), "array<array<bigint>>")).alias(
        "run"
    )
    return (
        spark.range(0, 1, numPartitions=1)
        .select(exploded)
        .select(
            *(
                F.col("run")[index].alias(name)
                for index, name in enumerate(ShardRange._fields)
            )
        )
        .withColumn("overflowed", F.col("overflowed") == 1)
    )
